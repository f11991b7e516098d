"""Column helpers for file names, ratios and text ranking keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of dropped file names, which tell the record type.
VIEW_FILE_PREFIX = "product-views_"
ORDER_FILE_PREFIX = "orders_"
MAP_FILE_PREFIX = "product-category-map_"

# Archive name stamp: <prefix>yyyyMMdd_HHmmss<extension>, in UTC.
ARCHIVE_STAMP = "yyyyMMdd_HHmmss"


def base_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def utc_wall_time(ts: Column) -> Column:
    """UTC date and time of a timestamp, also in an hour that the session's zone repeats."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def utc_stamp(ts: Column, pattern: str = ARCHIVE_STAMP) -> Column:
    """Render a timestamp in UTC whatever the session time zone."""
    return F.date_format(utc_wall_time(ts), pattern)


def archive_name(prefix: str | Column, ts: Column, extension: str) -> Column:
    """``<prefix><UTC yyyyMMdd_HHmmss><extension>``, the name a consumed file is archived under."""
    head = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(head, utc_stamp(ts), F.lit(extension))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Unrounded double ratio; null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def decimal_text(number: str | Column) -> Column:
    """Decimal text of an integer: no padding, leading minus for negatives."""
    col = F.col(number) if isinstance(number, str) else number
    return col.cast("string")
