"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to repeat or thin out
its documents that meet the target, entropy balancing takes the one nearest to
the source as it is: the rates are exponentials of document size, capped at
:data:`MOST_COPIES`. One number a source, the tilt, fixes them, and Newton's
method finds it from sums that Spark takes over a histogram of sizes. Rates
then become whole copies, with the rounding errors evened out by size.

Everything is DataFrame code; sources meet their documents in joins, and no
step needs all documents of a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.session import shared_dir
from shopstream.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: Documents whose copies are rounded together, at most on average.
GROUP_DOCS = 4000
TOLERANCE = 1e-6
STEPS = 40


def word_count(text: str = "text") -> Column:
    """Words in the text; none if it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, source_docs, least, target)`` from documents ``(source, size)``.

    Sources in code point order, null last, weigh as :data:`WEIGHTS` says, over
    and over. They share the words of all documents by weight. A source gets
    :data:`MOST_COPIES` times its own words at most, and the others share the
    excess: every target is the smaller of that cap and ``level * weight``.
    The table has one row a source, so it is ordered as a whole.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_docs"), F.min(F.expr("nullif(size, 0)")).alias("least")
    )
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((rank - 1) % len(WEIGHTS) + 1).cast("int"))
    cap = MOST_COPIES * F.col("source_size")
    sources = sources.withColumn("weight", weight).withColumn("cap", cap)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
    sources = sources.withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight"))
    return sources.select("source", "source_size", "source_docs", "least", target.alias("target"))


def _relative_size() -> Column:
    return F.try_divide(F.col("size") * F.col("source_docs"), F.col("source_size"))


def _rate() -> Column:
    """Copies of a document on average, not rounded."""
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    tilted = F.least(F.lit(float(MOST_COPIES)), F.exp(F.col("tilt") * _relative_size()))
    return F.when(F.col("size") == 0, 0.0).when(full, float(MOST_COPIES)).otherwise(tilted)


def _same_source(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["_source"])


def fit_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` whose rates meet each source's target.

    Newton's method runs for all sources at once on the logarithm of the words
    taken, which is close to a straight line in the tilt. A step that leaves
    the bracket known to hold the solution is replaced by the bracket's middle.
    """
    counts = sizes.where("size > 0").groupBy(F.col("source").alias("_source"), "size").count().checkpoint()
    change = F.log(F.try_divide("target", "source_size"))
    unit = F.try_divide(F.col("source_size"), F.col("source_docs") * F.col("least"))
    state = targets.withColumn("tilt", F.coalesce(change, F.lit(0.0)))
    highest = F.when(change > 0, F.log(F.lit(float(MOST_COPIES))) * unit).otherwise(0.0)
    state = state.withColumns({"low": F.least(F.lit(0.0), change * unit), "high": highest}).checkpoint()
    for _ in range(STEPS):
        rows = counts.join(state, _same_source(state, counts))
        words = F.col("count") * F.col("size") * _rate()
        slope = F.when(_rate() < MOST_COPIES, words * _relative_size()).otherwise(0.0)
        sums = rows.groupBy("_source").agg(F.sum(words).alias("taken"), F.sum(slope).alias("slope"))
        state = state.join(sums, _same_source(state, sums), "left").drop("_source")
        above = F.col("taken") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.log(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
        state = state.withColumns({"low": low, "high": high, "newton": newton, "miss": F.abs(F.try_divide("taken", "target") - 1)})
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        tilt = F.when(F.col("miss") <= TOLERANCE, F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = state.withColumn("tilt", F.coalesce(tilt, F.lit(0.0))).drop("newton", "taken", "slope").checkpoint()
        if (state.agg(F.max("miss")).first()[0] or 0) <= TOLERANCE:
            break
        state = state.drop("miss")
    # Spark adds in any order, so the last bits of the sums may differ between runs.
    return state.select(*targets.columns, F.round("tilt", 9).alias("tilt"))


def with_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, size and any more) with source_size, target, rate and copies (replaced if present).

    Documents of a source are rounded in groups of bounded size. In order of
    size, a document gets an extra copy whenever the fractions so far fill one.
    What the group's words then miss is made up with its smallest documents.
    The order depends on the rows alone, so reruns agree. Documents without
    words get no copy, and equal rows may get different ones.
    """
    shared_dir(docs.sparkSession)
    docs = docs.drop("source_size", "target", "rate", "copies")
    sizes = docs.select("source", "size")
    fitted = fit_tilts(sizes, source_targets(sizes).checkpoint()).withColumnRenamed("source", "_source")
    docs = docs.join(fitted, _same_source(docs, fitted)).withColumn("rate", _rate())
    group = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_docs") / GROUP_DOCS))
    docs = docs.withColumn("_group", group)
    whole = Window.partitionBy("_source", "_group")
    upward = whole.orderBy("size", F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.col("rate") - F.floor("rate")
    docs = docs.withColumn("_part", part).withColumn("_parts", F.sum("_part").over(upward))
    extra = F.floor(F.col("_parts") + 0.5) - F.floor(F.col("_parts") - F.col("_part") + 0.5)
    copies = F.least(F.lit(MOST_COPIES), F.floor("rate") + extra)
    docs = docs.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    docs = docs.withColumn("_missing", F.round(F.sum((F.col("rate") - F.col("copies")) * F.col("size")).over(whole), 6))
    free = F.when(F.col("_missing") > 0, F.col("copies") < MOST_COPIES).otherwise(F.col("copies") > 0)
    docs = docs.withColumn("_change", F.when(free & (F.col("size") > 0), F.col("size")).otherwise(0))
    docs = docs.withColumn("_changed", F.sum("_change").over(upward))
    chosen = (F.col("_change") > 0) & (F.col("_changed") - F.col("_change") / 2 <= F.abs("_missing"))
    docs = docs.withColumn("copies", (F.col("copies") + F.when(chosen, F.signum("_missing")).otherwise(0)).cast("int"))
    return docs.drop("_source", "_group", "_part", "_parts", "_missing", "_change", "_changed", "source_docs", "least", "tilt")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they were given copies, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count().alias("size"))
    rows = with_copies(rows).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    shared_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size")).checkpoint()
    mix = with_copies(docs).withColumn("taken", F.col("copies") * F.col("size"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "rate")
