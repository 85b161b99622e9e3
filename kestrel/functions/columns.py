"""Column expressions used across jobs: text, URL, time, array, map and vector helpers.
All are built-in Spark SQL functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


# text
def field(line: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of a line split on the literal ``sep``."""
    quoted = "".join("\\" + c if c in r".^$*+?()[]{}|\/" else c for c in sep)
    return F.get(F.split(line, quoted, -1), index)


def text_before(line: Column, sep: str) -> Column:
    return F.substring_index(line, sep, 1)


def matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike("^(?:" + pattern + r")\z")


# URLs
def url_host(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("HOST"))


def url_first_label(url: Column) -> Column:
    return F.substring_index(url_host(url), ".", 1)


def url_path(url: Column) -> Column:
    """The path without its leading '/', without query or fragment."""
    return F.regexp_replace(F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit("")), "^/", "")


# time
def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse text without a zone as UTC, whatever the session's time zone; null if it does
    not match the pattern."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_time(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss", default_ms: int | None = 0
               ) -> Column:
    """Parse text as a UTC timestamp; unparsable text gives ``default_ms`` (or null)."""
    ts = utc_timestamp(text, pattern)
    if default_ms is None:
        return ts
    return F.coalesce(ts, F.timestamp_millis(F.lit(default_ms)))


def whole_days_between(later_ms: Column, earlier_ms: Column) -> Column:
    """Whole days elapsed, from millisecond times (floor division, not calendar days)."""
    return F.floor((later_ms - earlier_ms) / F.lit(DAY_MS)).cast("long")


def utc_day(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(DAY_MS)).cast("int"))


def start_of_day_ms(epoch_ms: Column) -> Column:
    return epoch_ms - F.pmod(epoch_ms, F.lit(DAY_MS))


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


# arrays and maps
def distinct_union(a: Column, b: Column) -> Column:
    return F.array_sort(F.array_union(a, b))


def top_n(values: Column, n: int) -> Column:
    """The ``n`` largest elements, largest first."""
    return F.slice(F.sort_array(values, asc=False), 1, n)


def lookup(map_col: Column, key: Column, default) -> Column:
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


# vectors held as arrays of doubles
def scale(vec: Column, factor: Column) -> Column:
    return F.transform(vec, lambda x: x * factor)


def mean(vec: Column) -> Column:
    return F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x) / F.size(vec)


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def norm(vec: Column) -> Column:
    return F.sqrt(dot(vec, vec))
