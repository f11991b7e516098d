"""Visits and paths of users, from events that carry their own time.

One user can hold a large share of all views. So views are first reduced per
user and half hour (or hour), over many tasks, and only those few rows are put
in time order per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import shared_dir

VIEW = "product_view"
ORDER = "order_completed"
PAUSE_SECONDS = 1800
PATH_SLOT_SECONDS = 3600

DAMPING = 0.85
#: Largest relative error of a score that the walk is stopped at.
TOLERANCE = 2e-4
MOST_STEPS = 200


def _slot(seconds: int):
    return F.floor(F.unix_micros("event_time") / (seconds * 1_000_000)).alias("slot")


def view_sessions(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Each user's visits: start, end, views, products, and whether an order followed.

    A visit ends with the last view before a pause of more than
    ``pause_seconds``; an order counts up to that long after it. All views of a
    user within a slot of that length belong to one visit, so a slot needs no
    more than its first and last view and its first and last order.
    """
    known = events.where(F.col("userid").isNotNull() & F.col("event").isin(VIEW, ORDER)).select(
        "userid", "event", "event_time", "productid", _slot(pause_seconds)
    )
    viewed, ordered = (F.when(F.col("event") == event, F.col("event_time")) for event in (VIEW, ORDER))
    slots = known.groupBy("userid", "slot").agg(
        F.min(viewed).alias("first_view"), F.max(viewed).alias("last_view"), F.count(viewed).alias("views"),
        F.min(ordered).alias("first_order"), F.max(ordered).alias("last_order"),
    )
    in_time = Window.partitionBy("userid").orderBy("slot")
    before, so_far = in_time.rowsBetween(Window.unboundedPreceding, -1), in_time.rowsBetween(Window.unboundedPreceding, 0)
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    seen = slots.withColumn("seen", F.last("last_view", ignorenulls=True).over(before))
    opens = F.col("first_view").isNotNull() & (F.col("seen").isNull() | (F.col("first_view") > F.col("seen") + pause))
    placed = (
        seen.withColumn("opened", F.when(opens, F.col("first_view")))
        .withColumn("started_at", F.last("opened", ignorenulls=True).over(so_far))
        .withColumn("earlier", F.last("opened", ignorenulls=True).over(before))
    )
    # An order can follow the visit before this slot as well as the views inside it.
    parts = placed.select("userid", F.inline(F.array(
        F.struct(F.when(F.col("views") > 0, F.col("started_at")).alias("started_at"), "last_view", "views",
                 (F.col("last_order") >= F.col("started_at")).alias("ordered")),
        F.struct(F.col("earlier").alias("started_at"), F.lit(None).cast("timestamp").alias("last_view"), F.lit(0).cast("long").alias("views"),
                 (F.col("first_order") <= F.col("seen") + pause).alias("ordered")),
    ))).where("started_at is not null")
    sessions = parts.groupBy("userid", "started_at").agg(
        F.max("last_view").alias("ended_at"), F.sum("views").alias("view_count"),
        F.coalesce(F.bool_or("ordered"), F.lit(False)).alias("ordered"),
    )
    products = known.where((F.col("event") == VIEW) & F.col("productid").isNotNull()).select("userid", "slot", "productid").distinct()
    visited = placed.where("views > 0").select("userid", "slot", "started_at")
    counts = products.join(visited, ["userid", "slot"]).select("userid", "started_at", "productid").distinct().groupBy(
        "userid", "started_at"
    ).agg(F.count(F.lit(1)).alias("product_count"))
    return sessions.join(counts, ["userid", "started_at"], "left").select(
        "userid", "started_at", "ended_at", "view_count",
        F.coalesce("product_count", F.lit(0).cast("long")).alias("product_count"), "ordered",
    )


def view_steps(events: DataFrame) -> DataFrame:
    """(source, target, steps): how often users went from one product to another one next."""
    views = events.where((F.col("event") == VIEW) & F.col("userid").isNotNull() & F.col("productid").isNotNull()).select(
        "userid", "productid", F.struct("event_time", "seq").alias("at"), _slot(PATH_SLOT_SECONDS)
    )
    inside = views.select(
        F.lag("productid").over(Window.partitionBy("userid", "slot").orderBy("at")).alias("source"), F.col("productid").alias("target")
    )
    ends = views.groupBy("userid", "slot").agg(F.min_by("productid", "at").alias("target"), F.max_by("productid", "at").alias("last"))
    between = ends.select(F.lag("last").over(Window.partitionBy("userid").orderBy("slot")).alias("source"), "target")
    steps = inside.unionByName(between).where("source != target")
    return steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps"))


def product_walk_rank(events: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Chance to find a random walk along users' successive views at each product.

    The walk follows a step in 85 of 100 cases, and else starts anew at any
    product; from products that no step leaves it always starts anew. Scores
    are improved until what further rounds can still change, judged by how fast
    the changes shrink, is below ``tolerance`` of every score. Tables that are
    read in each round are as large as the catalog and its steps, not the views.
    """
    shared_dir(events.sparkSession)
    products = events.where((F.col("event") == VIEW) & F.col("productid").isNotNull()).select("productid").distinct().checkpoint()
    count = products.count()
    steps = view_steps(events)
    leaving = steps.groupBy("source").agg(F.sum("steps").alias("leaving"))
    shares = steps.join(leaving, "source").select("source", "target", (F.col("steps") / F.col("leaving")).alias("share")).checkpoint()
    scores = products.withColumn("score", F.lit(1.0 / max(count, 1)))
    change = last_change = 1.0
    for _ in range(MOST_STEPS):
        passed = shares.join(scores.withColumnRenamed("productid", "source"), "source").groupBy(F.col("target").alias("productid")).agg(
            F.sum(F.col("share") * F.col("score")).alias("passed")
        )
        reached = scores.withColumnRenamed("score", "before").join(passed, "productid", "left").checkpoint()
        # What is not passed on is spread over all products.
        total = reached.agg(F.sum("passed")).first()[0] or 0.0
        score = F.lit((1 - DAMPING * total) / max(count, 1)) + DAMPING * F.coalesce("passed", F.lit(0.0))
        scores = reached.select("productid", score.alias("score"))
        change = reached.agg(F.max(F.abs(score - F.col("before")) / score)).first()[0] or 0.0
        shrinks = min(change / last_change, 0.99) if last_change else 0.0
        if change * shrinks / (1 - shrinks) < tolerance and change < 0.01:
            break
        last_change = change
    return scores
