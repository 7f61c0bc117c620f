"""Column expressions used by the models.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_upper(c: str | Column) -> Column:
    """Upper-case without trimming: ``'shipped '`` becomes ``'SHIPPED '``."""
    return F.upper(_col(c))


def first_name(name: str | Column) -> Column:
    """Text before the first space, case kept.

    A name without a space, or one that starts with a space, gives an empty
    string; a NULL name gives NULL.
    """
    n = _col(name)
    pos = F.instr(n, " ")
    return F.when(n.isNull(), F.lit(None).cast("string")).when(pos <= 1, F.lit("")).otherwise(
        F.substring(n, F.lit(1), pos - 1)
    )


def last_name(name: str | Column) -> Column:
    """Everything after the first space, upper-cased; the whole name when there is no space."""
    n = _col(name)
    pos = F.instr(n, " ")
    return F.upper(F.when(pos == 0, n).otherwise(F.substring(n, pos + 1, F.length(n))))


def recode_gender(gender: str | Column) -> Column:
    """Exact, case-sensitive ``Male`` to ``M`` and ``Female`` to ``F``; anything else, NULL too, to ``U``."""
    g = _col(gender)
    return F.when(g == "Male", "M").when(g == "Female", "F").otherwise("U")


def spend_tier(amount: str | Column, gold: float = 500, silver: float = 200) -> Column:
    """Loyalty tier of a lifetime spend; first match wins, zero, negative and NULL are new members."""
    a = _col(amount)
    return (
        F.when(a >= gold, "GOLD")
        .when(a >= silver, "SILVER")
        .when(a > 0, "BRONZE")
        .otherwise("NEW MEMBER")
    )


def current_flag(valid_to: str | Column) -> Column:
    """True while a version has no end; never NULL."""
    return _col(valid_to).isNull()


def floor_rating(rating: str | Column) -> Column:
    """Round a rating down to whole stars: 3.97 gives 3, -0.5 gives -1."""
    return F.floor(_col(rating))


def line_total(price: str | Column, quantity: str | Column) -> Column:
    """Exact product of unit price and quantity (decimal(31,2) for decimal(10,2) times bigint)."""
    return _col(price) * _col(quantity)


def render_utc(ts: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """Render an instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def surrogate_key(key: str | Column, valid_from: str | Column) -> Column:
    """Lower-case hex MD5 of the key followed by the UTC start time, without a separator.

    NULL when either part is NULL.
    """
    return F.md5(F.concat(_col(key).cast("string"), render_utc(valid_from)))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (23:59 to 00:01 is one day)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def utc_hour_start(ts: str | Column) -> Column:
    """Instant truncated to the whole UTC hour, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
