"""Column functions on rows the test builds (made up), including a session that is not on UTC."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.functions import columns as c


def test_gender_codes_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("Male",), ("Female",), ("male",), ("FEMALE",), ("M",), ("",), (None,), ("Other",)], "g string")
    assert [r[0] for r in df.select(c.recode_gender("g")).collect()] == ["M", "F", "U", "U", "U", "U", "U", "U"]


def test_spend_tiers_first_match_wins(spark):
    amounts = [Decimal("500"), Decimal("499.99"), Decimal("200"), Decimal("0.01"), Decimal("0"), Decimal("-3"), None]
    df = spark.createDataFrame([(a,) for a in amounts], "a decimal(20,2)")
    assert [r[0] for r in df.select(c.spend_tier("a")).collect()] == [
        "GOLD", "SILVER", "SILVER", "BRONZE", "NEW MEMBER", "NEW MEMBER", "NEW MEMBER"]


def test_rating_floor_and_line_total_types(spark):
    df = spark.createDataFrame([(Decimal("3.97"), Decimal("2.50"), 3), (Decimal("-0.50"), None, 2)],
                               "r decimal(3,2), p decimal(10,2), q bigint")
    out = df.select(c.floor_rating("r").alias("f"), c.line_total("p", "q").alias("t"))
    assert out.schema["f"].dataType.simpleString() == "decimal(2,0)"
    assert out.schema["t"].dataType.simpleString() == "decimal(31,2)"
    assert [(r.f, r.t) for r in out.collect()] == [(Decimal("3"), Decimal("7.50")), (Decimal("-1"), None)]


def test_calendar_days_count_midnights(spark):
    df = spark.createDataFrame([(datetime(2026, 1, 1, 23, 59), datetime(2026, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(c.days_between("a", "b")).first()[0] == 1


def test_utc_expressions_do_not_follow_the_session_zone(spark):
    instant = datetime(2026, 1, 1, 10, 30, tzinfo=timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(
                c.surrogate_key(F.lit("P000001"), F.lit(datetime(2026, 1, 1, 10, tzinfo=timezone.utc))).alias("h"),
                c.render_utc(F.lit(instant)).alias("text"),
                F.unix_seconds(c.utc_hour_start(F.lit(instant))).alias("hour"),
                c.utc_date(F.lit(datetime(2026, 1, 1, 23, 30, tzinfo=timezone.utc))).cast("string").alias("day"),
            ).first()
            assert row.h == "6de7f89bde3c588f888a8b722227b0f1", zone
            assert row.text == "2026-01-01 10:30:00.000000", zone
            assert row.hour == int(datetime(2026, 1, 1, 10, tzinfo=timezone.utc).timestamp()), zone
            assert row.day == "2026-01-01", zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
