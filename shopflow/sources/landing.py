"""Landing files: positional CSV fields, declared types, whole-file acceptance.

A landing file arrives as its lines: ``(object_id, line_no, line)``.  Line 1
is a header.  Fields split on every comma (quotes are data, there is no
escaping), bind by position, missing trailing fields are NULL and extra ones
are ignored; an empty field or ``\\N`` is NULL.  A value that does not convert
to its declared type, or text longer than its declared length, rejects the
whole file, which then appends nothing.

Everything is a column expression over the lines, so parsing runs inside
whole-stage code generation and scales with the number of lines; the whole-
file decision is an aggregate per file followed by an anti-join, so no file
is ever gathered into one group.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schemas import FEED_PREFIXES

MAX_FIELDS = 7

# Declared fields of each feed in file order: (name, type, maximum length of text).
FEED_FIELDS = {
    "products": [
        ("product_id", "string", 10),
        ("product_name", "string", 255),
        ("category", "string", 100),
        ("brand", "string", 100),
        ("price", "decimal(10,2)", None),
        ("rating", "decimal(3,2)", None),
    ],
    "users": [
        ("user_id", "string", 10),
        ("name", "string", 255),
        ("email", "string", 100),
        ("gender", "string", 20),
        ("city", "string", 50),
        ("signup_date", "date", None),
    ],
    "orders": [
        ("order_id", "string", 10),
        ("user_id", "string", 10),
        ("order_date", "timestamp_ntz", None),
        ("order_status", "string", 30),
        ("total_amount", "decimal(10,2)", None),
    ],
    "order_items": [
        ("order_item_id", "string", 10),
        ("order_id", "string", 10),
        ("product_id", "string", 10),
        ("user_id", "string", 10),
        ("quantity", "bigint", None),
        ("item_price", "decimal(10,2)", None),
    ],
}

# The end is \z, as $ would also accept a line break after the value.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
TIMESTAMP_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def feed_of(object_id: Column) -> Column:
    """Feed named by an object's path prefix (case-sensitive); NULL for any other path."""
    expr = F.lit(None).cast("string")
    for feed, prefix in reversed(list(FEED_PREFIXES.items())):
        expr = F.when(object_id.startswith(prefix), F.lit(feed)).otherwise(expr)
    return expr


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _null_marker(field: Column) -> Column:
    return F.when(field.isin("", "\\N"), F.lit(None).cast("string")).otherwise(field)


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines split into positional text fields ``f1``..``f7`` and their count ``n_fields``.

    Drops line 1 of every file and lines that are empty once one trailing CR is removed.
    """
    text = _strip_cr(F.col("line"))
    parts = F.split(F.col("_text"), ",", -1)
    return (
        lines.filter(F.col("line_no") != 1)
        .withColumn("_text", text)
        .filter(F.col("_text") != "")
        .select(
            "object_id",
            "line_no",
            F.size(parts).alias("n_fields"),
            *[_null_marker(F.get(parts, i)).alias(f"f{i + 1}") for i in range(MAX_FIELDS)],
        )
    )


def _typed(text: Column, dtype: str, max_len: int | None) -> tuple[Column, Column]:
    """The typed value of a text field and whether it is acceptable (NULL text is acceptable)."""
    if dtype == "string":
        return text, text.isNull() | (F.length(text) <= max_len)
    if dtype.startswith("decimal"):
        value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))
    elif dtype == "bigint":
        value = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    elif dtype == "date":
        y, m, d = (F.regexp_extract(text, DATE_TEXT, i).cast("int") for i in (1, 2, 3))
        value = F.when(
            text.rlike(DATE_TEXT),
            F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))),
        )
    elif dtype == "timestamp_ntz":
        y, mo, d, h, mi, s = (F.regexp_extract(text, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7))
        value = F.when(text.rlike(TIMESTAMP_TEXT), F.try_make_timestamp_ntz(y, mo, d, h, mi, s))
    else:
        raise ValueError(f"unsupported type {dtype}")
    return value, text.isNull() | value.isNotNull()


@cache
def _feed_columns(context: SparkContext, feed: str) -> tuple[list[Column], Column]:
    """The typed columns of a feed's text fields, and whether all of a line's values are acceptable.

    Putting them together takes longer than to judge a small file, so a context keeps them.
    """
    typed = [(name, *_typed(F.col(f"f{i + 1}"), dtype, n)) for i, (name, dtype, n) in enumerate(FEED_FIELDS[feed])]
    return [value.alias(name) for name, value, _ in typed], reduce(and_, [ok for _, _, ok in typed])


def typed_lines(fields: DataFrame, feed: str) -> DataFrame:
    """Typed columns of one feed plus ``_ok``: every value of the line converts and fits."""
    cols, ok = _feed_columns(SparkContext.getOrCreate(), feed)
    keep = [c for c in ("object_id", "line_no") if c in fields.columns]
    return fields.select(*keep, *cols, ok.alias("_ok"))


def line_ok(feed_col: Column) -> Column:
    """Whether a split data line converts under the rules of the feed named in ``feed_col``."""
    expr = F.lit(None).cast("boolean")
    for feed in FEED_FIELDS:
        expr = F.when(feed_col == feed, _feed_columns(SparkContext.getOrCreate(), feed)[1]).otherwise(expr)
    return expr


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed's files only (the prefix filter reaches the Parquet scan)."""
    return lines.filter(F.col("object_id").startswith(FEED_PREFIXES[feed]))


def load_feed(lines: DataFrame, feed: str, stamp: Column) -> DataFrame:
    """Raw rows of every accepted file of one feed, stamped with ``stamp``.

    Output columns follow the raw table; for items, ``item_total`` copies
    field 6, the unit price, exactly as the raw item loader has always done.
    """
    return load_feed_with_source(lines, feed, stamp).drop("object_id")


def load_feed_with_source(lines: DataFrame, feed: str, stamp: Column) -> DataFrame:
    """As :func:`load_feed`, keeping ``object_id`` so each row can be traced to its file."""
    return load_fields(split_fields(feed_lines(lines, feed)), feed, stamp)


def load_fields(fields: DataFrame, feed: str, stamp: Column) -> DataFrame:
    """Typed raw rows of the files of ``fields`` (object_id, f1..f7) whose every value converts."""
    typed = typed_lines(fields, feed)
    rejected = typed.filter(~F.col("_ok")).select("object_id").distinct()
    return typed_rows(typed.join(rejected, "object_id", "left_anti"), feed, stamp)


def typed_rows(accepted: DataFrame, feed: str, stamp: Column) -> DataFrame:
    """The raw rows of one feed from the typed lines of its accepted files."""
    names = [name for name, _, _ in FEED_FIELDS[feed]]
    out = [F.col(n) for n in names]
    if feed == "order_items":
        out.append(F.col("item_price").alias("item_total"))
    return accepted.select("object_id", *out, stamp.cast("timestamp").alias("loaded_at"))


def validate_files(lines: DataFrame) -> DataFrame:
    """Per landing file of the four feeds: data lines, bad lines, first bad line, accepted.

    A file with only a header has no data lines and is accepted.
    """
    feed = feed_of(F.col("object_id"))
    known = lines.filter(feed.isNotNull())
    data = split_fields(known).select("object_id", "line_no", (~line_ok(feed)).alias("_bad"))
    # Every file has a row here, also one without data lines; none of these is counted.
    files = known.select("object_id", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("boolean").alias("_bad"))
    stats = data.unionByName(files).groupBy("object_id").agg(
        F.count("_bad").alias("data_lines"),
        F.count_if(F.col("_bad")).alias("bad_lines"),
        F.min(F.when(F.col("_bad"), F.col("line_no"))).cast("int").alias("first_bad_line"),
    )
    return stats.select(
        feed.alias("feed"), "object_id", "data_lines", "bad_lines", "first_bad_line", (F.col("bad_lines") == 0).alias("accepted")
    )


def quarantine(validation: DataFrame) -> DataFrame:
    """The rejected files of a validation report, with where their first bad value is."""
    return validation.filter(~F.col("accepted")).select("feed", "object_id", "data_lines", "bad_lines", "first_bad_line")
