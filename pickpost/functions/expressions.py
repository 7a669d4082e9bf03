"""Expressions for ranking keys, ordered lists, buckets and instants.

Each takes and returns SQL text. A whole expression then reaches the JVM in one call, where column
objects would need a dozen calls for every operator in it.
"""

from datetime import datetime, timedelta

# Scores that agree in this many decimals are tied, so summation order cannot reorder a list.
SCORE_DECIMALS = 6


def double(value: float) -> str:
    """A literal with exactly this value. A bare ``0.1`` would be a decimal."""
    return f"double('{float(value)!r}')"


def timestamp(instant: datetime) -> str:
    return f"TIMESTAMP '{instant.isoformat()}'"


def is_finite(value: str) -> str:
    return f"abs({value}) < double('inf')"


def score_key(score: str, decimals: int = SCORE_DECIMALS) -> str:
    """A whole number that orders like the score rounded half away from zero.

    ``round`` would order the same way, but builds a decimal object for every value.
    """
    scaled = f"({score}) * 1e{decimals}"
    return f"if(abs({scaled} - rint({scaled})) = 0.5D, {scaled} + sign({scaled}) / 2, rint({scaled}))"


def struct(*fields: str) -> str:
    """Several values as one, which compares field by field with nulls lowest."""
    return f"struct({', '.join(fields)})"


def collect_sorted_list(value: str, by: str) -> str:
    """Aggregate a group of bounded size into an array of ``value`` in ascending ``by`` order."""
    return f"sort_array(collect_list(struct({by} AS place, {value} AS value))).value"


def fingerprint(*columns: str) -> str:
    return f"xxhash64({', '.join(columns)})"


def hash_bucket(count: int | str, *columns: str) -> str:
    """A number below ``count`` that depends only on the columns, so a retried task agrees."""
    return f"int(pmod({fingerprint(*columns)}, {count}))"


def explode_buckets(count: int | str) -> str:
    """Repeat a row once for each number below ``count``."""
    return f"explode(sequence(0, {count} - 1))"


def to_microseconds(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def time_bucket(instant: str, length: timedelta) -> str:
    """Number of the fixed-length slot since the epoch that holds an instant."""
    elapsed = f"unix_micros({instant})"
    return f"(({elapsed} - pmod({elapsed}, {to_microseconds(length)})) DIV {to_microseconds(length)})"


def utc_day(instant: str) -> str:
    """The UTC date of an instant, whatever the session's time zone."""
    return f"date_from_unix_date(int({time_bucket(instant, timedelta(days=1))}))"
