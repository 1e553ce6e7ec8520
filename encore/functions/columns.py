"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of an instant's UTC calendar date.

    Independent of the session time zone: it works on the epoch microseconds.
    """
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def track_key_of(mbid, msid) -> Column:
    """Canonical key: the mbid when it is not NULL (empty text included), else the msid."""
    return F.coalesce(_col(mbid), _col(msid))


def md5_bucket(parts, buckets: int) -> Column:
    """Seeded hash bucket: the first 8 hex digits of the MD5 of ``parts``
    joined with '|', read as an unsigned integer, modulo ``buckets``.

    MD5 is used because its value is the same in every engine and language,
    unlike Spark's native hashes.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(buckets)).cast("int")


def tie_rounded(score, digits: int = 9) -> Column:
    """``score`` rounded to ``digits`` decimals of its base-10 mantissa.

    Ordering on it makes scores that differ only by floating-point noise (a
    relative 1e-9 or less, as sums in a different order produce) tie, so the
    tie-break decides their order the same way in every run and layout.
    """
    s = _col(score)
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(s))))
    return F.when(s == 0, F.lit(0.0)).otherwise(F.round(s / scale, digits) * scale)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
