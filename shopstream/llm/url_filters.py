"""URL filters whose entries change over time.

A list is a log of dated entries: at some time a key is blocked or released.
Each entry holds until the next one for its key, which makes the log a table of
validity intervals. A capture is judged by the interval that holds its fetch
time, for its page or the longest listed domain that its host belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What an entry's key names. A page is one address; a host or a site is a domain with all domains below it.
SCOPES = ("page", "host", "site")


def url_keys(url: Column) -> Column:
    """Keys of a URL, with its host in lower case and without a final dot, from the narrowest to the widest: host and path without query, host, and each parent domain.

    Only the first has a slash. A URL without host has null instead of keys.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    host = F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))
    labels = F.size(F.split(host, r"\."))
    domains = F.transform(F.sequence(labels, F.lit(1), F.lit(-1)), lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    return F.concat(F.array(F.concat(host, F.when(path == "", "/").otherwise(path))), F.when(host.isNotNull(), domains))


def plain_key(key: Column) -> Column:
    """An entry's key written like those of :func:`url_keys`."""
    domain = F.substring_index(key, "/", 1)
    return F.concat(F.lower(F.rtrim(domain, F.lit("."))), F.substring(key, F.length(domain) + 1, F.length(key)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(scope, key, blocked, since, until)`` from entries ``(scope, key, blocked, listed_at)``.

    The last entry has no end. Of entries for one key at one time, blocking
    wins. Keys are read like URLs: ``Example.COM.`` is ``example.com``. Entries with a null in any of these columns say nothing and are left out.
    """
    entries = entries.dropna(subset=["scope", "key", "blocked", "listed_at"]).withColumn("key", plain_key(F.col("key")))
    entries = entries.groupBy("scope", "key", F.col("listed_at").alias("since")).agg(F.max("blocked").alias("blocked"))
    until = F.lead("since").over(Window.partitionBy("scope", "key").orderBy("since"))
    return entries.select("scope", "key", "blocked", "since", until.alias("until"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and the ``rule`` scope that decided it (both replaced if present).

    An entry for the page decides first, then the longest domain with an entry,
    and of two for one domain the host's. Every capture stays exactly once,
    repeated rows too. A domain with very many captures is a skewed join key,
    which Spark splits. A capture without URL or time, or that no entry names,
    is not blocked and has no rule.
    """
    page = F.col("key").contains("/")
    intervals = validity_intervals(entries).where(F.col("scope").isin(*SCOPES) & ((F.col("scope") == "page") == page))
    columns = [c for c in captures.columns if c not in ("blocked", "rule")]
    asked = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).dropna().distinct()
    named = asked.select("_url", "_at", F.explode(url_keys(F.col("_url"))).alias("key"))
    in_force = (F.col("since") <= F.col("_at")) & (F.col("until").isNull() | (F.col("_at") < F.col("until")))
    narrowest = F.max(F.struct(page.alias("page"), F.length("key").alias("length"), (F.col("scope") == "host").alias("host"), "scope", "blocked"))
    judged = named.join(intervals, "key").where(in_force).groupBy("_url", "_at").agg(narrowest.alias("_best"))
    judged = judged.select(F.struct("*").alias("judged")).alias("j")
    same = (F.col(f"c.`{url}`") == F.col("j.judged._url")) & (F.col(f"c.`{fetched_at}`") == F.col("j.judged._at"))
    found = captures.select(*columns).alias("c").join(judged, same, "left")
    best = F.col("j.judged._best")
    return found.select(*(F.col(f"c.`{c}`") for c in columns), F.coalesce(best["blocked"], F.lit(False)).alias("blocked"), best["scope"].alias("rule"))
