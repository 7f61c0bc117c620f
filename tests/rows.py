"""Builders for small raw feeds written by the tests themselves; every row built here is made up."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from shopflow.schemas import RAW_ORDER_ITEMS, RAW_ORDERS, RAW_PRODUCTS, RAW_USERS


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def ntz(text: str) -> datetime:
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(text, fmt)


def _frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def users(spark, rows):
    return _frame(spark, RAW_USERS, rows)


def products(spark, rows):
    return _frame(spark, RAW_PRODUCTS, rows)


def orders(spark, rows):
    return _frame(spark, RAW_ORDERS, rows)


def items(spark, rows):
    return _frame(spark, RAW_ORDER_ITEMS, rows)


def dec(x) -> Decimal:
    return Decimal(str(x))


def day(text: str) -> date:
    return date.fromisoformat(text)
