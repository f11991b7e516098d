"""Buyers over time: who comes back, and what will be ordered next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.visits import ORDER

AHEAD = 7
#: A product's usual demand is its mean over up to this many days. Most products
#: sell rarely, so a short time says little.
LEVEL_DAYS = 84
COMPARED_DAYS = 28
#: Lines per weekday that the usual share of a weekday is worth against those observed.
STEADY_LINES = 50.0


def _day() -> Column:
    return F.to_date("event_time").alias("day")


def buyer_retention(events: DataFrame) -> DataFrame:
    """For buyers by week of their first order, how many order in each week from then on."""
    week = F.to_date(F.date_trunc("week", "event_time")).alias("week")
    active = events.where((F.col("event") == ORDER) & F.col("userid").isNotNull()).select("userid", week).distinct()
    first = active.groupBy("userid").agg(F.min("week").alias("cohort_week"))
    returned = active.join(first, "userid").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("buyer_count"))
    # From here on there is one row for each pair of weeks.
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max("week").alias("last"))
    weeks = sizes.join(F.broadcast(last)).select(
        "cohort_week", "cohort_size", F.explode(F.sequence("cohort_week", "last", F.expr("interval 7 days"))).alias("week")
    )
    buyers = F.coalesce("buyer_count", F.lit(0).cast("long"))
    return weeks.join(returned, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "cohort_size",
        buyers.alias("buyer_count"),
        (buyers / F.col("cohort_size")).alias("retention"),
    )


def daily_lines(events: DataFrame) -> DataFrame:
    """(productid, day, lines): order lines of known buyers and products per day."""
    items = events.where((F.col("event") == ORDER) & F.col("userid").isNotNull()).select(_day(), F.explode("lineitems").alias("item"))
    return items.where("item.productid is not null").groupBy(F.col("item.productid").alias("productid"), "day").agg(
        F.count(F.lit(1)).alias("lines")
    )


def forecast_demand(lines: DataFrame) -> DataFrame:
    """(run, productid, day, expected_lines) for the seven days after each run's last day.

    ``lines`` has run, last_day and a row of ``daily_lines`` up to that day. A
    product is expected to sell as on average until now, more or less by how
    much the weekday differs from others over all products.
    """
    recent = lines.where(F.col("day") > F.date_sub("last_day", LEVEL_DAYS))
    known = recent.groupBy("run").agg((F.datediff(F.max("last_day"), F.min("day")) + 1).alias("days"))
    sold = recent.groupBy("run", "productid").agg(F.sum("lines").alias("lines"))
    level = lines.select("run", "last_day", "productid").distinct().join(sold, ["run", "productid"], "left").join(
        F.broadcast(known), "run"
    ).withColumn("level", F.coalesce("lines", F.lit(0)) / F.col("days"))
    weekdays = recent.groupBy("run", F.weekday("day").alias("weekday")).agg(F.sum("lines").alias("lines"))
    usual = weekdays.groupBy("run").agg((F.sum("lines") / 7).alias("usual"))
    share = weekdays.join(usual, "run").select(
        "run", "weekday", ((F.col("lines") + STEADY_LINES) / (F.col("usual") + STEADY_LINES)).alias("share")
    )
    days = level.withColumn("day", F.explode(F.expr(f"sequence(date_add(last_day, 1), date_add(last_day, {AHEAD}))")))
    return days.withColumn("weekday", F.weekday("day")).join(F.broadcast(share), ["run", "weekday"], "left").select(
        "run", "productid", "day", (F.col("level") * F.coalesce("share", F.lit(1.0))).alias("expected_lines")
    )


def demand_runs(lines: DataFrame) -> DataFrame:
    """Daily lines of the run ``live``, and of ``test``, which ends a week earlier."""
    last = lines.agg(F.max("day").alias("last"))
    ends = F.inline(F.array(F.struct(F.lit("live").alias("run"), F.col("last").alias("last_day")),
                            F.struct(F.lit("test").alias("run"), F.date_sub("last", AHEAD).alias("last_day"))))
    return lines.join(F.broadcast(last.select(ends))).where("day <= last_day")


def forecast_errors(lines: DataFrame, forecast: DataFrame) -> DataFrame:
    """(squared_error, mean_error): of the run ``test``, and of each product's 28-day mean over the same days."""
    test = demand_runs(lines).where("run = 'test'")
    recent = F.col("day") > F.date_sub("last_day", COMPARED_DAYS)
    mean = test.groupBy("productid").agg((F.coalesce(F.sum(F.when(recent, F.col("lines"))), F.lit(0)) / COMPARED_DAYS).alias("mean"))
    rows = forecast.where("run = 'test'").join(lines, ["productid", "day"], "left").join(mean, "productid")
    actual = F.coalesce("lines", F.lit(0))
    return rows.agg(
        F.sum(F.pow(F.col("expected_lines") - actual, F.lit(2))).alias("squared_error"),
        F.sum(F.pow(F.col("mean") - actual, F.lit(2))).alias("mean_error"),
    )
