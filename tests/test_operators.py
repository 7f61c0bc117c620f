"""Generic operators against brute-force versions on rows the tests build."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators.dedup import latest_per_key
from shopflow.operators.sequence import next_value, day_chunk
from shopflow.operators.temporal import point_in_time_join


def test_next_value_matches_a_plain_window_with_a_hot_group(spark):
    rnd = random.Random(7)
    base = datetime(2025, 9, 1)
    rows = []
    for i in range(3000):
        user = "HOT" if i % 3 == 0 else (None if i % 97 == 0 else f"U{rnd.randrange(50)}")
        when = None if i % 41 == 0 else base + timedelta(hours=rnd.randrange(24 * 200))
        rows.append((user, f"O{i:05d}", when))
    df = spark.createDataFrame(rows, "user_id string, order_id string, order_date timestamp_ntz")
    got = next_value(df, ["user_id"], [("order_date", True), ("order_id", True)], "order_date", "nxt",
                     day_chunk("order_date"))
    w = Window.partitionBy("user_id").orderBy(F.col("order_date").asc_nulls_last(), "order_id")
    expected = df.withColumn("nxt", F.lead("order_date").over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    # All rows are shuffled once, and the last ones of the chunks once more.
    ran = got._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("- Exchange hashpartitioning") == 2


def test_latest_per_key_treats_null_as_lowest_and_null_key_as_a_key(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 1, None), ("k", 2, None), ("k", 2, "b"), ("k", 1, "z")],
        "key string, ts int, v string",
    )
    got = {(r.key, r.ts, r.v) for r in latest_per_key(df, ["key"], ["ts"]).collect()}
    assert got == {(None, 1, "a"), ("k", 2, "b")}


def test_point_in_time_join_matches_a_range_join(spark):
    rnd = random.Random(3)
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    versions, events = [], []
    for p in range(20):
        key = "HOT" if p == 0 else f"P{p}"
        starts = sorted({t0 + timedelta(hours=rnd.randrange(24 * 60)) for _ in range(rnd.randrange(1, 8))})
        for j, s in enumerate(starts):
            versions.append((key, s, starts[j + 1] if j + 1 < len(starts) else None, j))
        for _ in range(200 if p == 0 else 20):
            events.append((key, t0 + timedelta(hours=rnd.randrange(-24, 24 * 70))))
    events.append((None, t0))
    v = spark.createDataFrame(versions, "product_id string, valid_from timestamp, valid_to timestamp, version int")
    e = spark.createDataFrame(events, "product_id string, at timestamp").withColumn("eid", F.monotonically_increasing_id())
    got = point_in_time_join(e, v, "product_id", "at", ["version"])
    gated = point_in_time_join(e, v, "product_id", "at", ["version"], broadcast_rows=10)
    hashed = point_in_time_join(e, v, "product_id", "at", ["version"], few_versions=True)
    brute = e.alias("e").join(
        v.alias("v"),
        (F.col("e.product_id") == F.col("v.product_id")) & (F.col("v.valid_from") <= F.col("e.at"))
        & (F.col("v.valid_to").isNull() | (F.col("e.at") < F.col("v.valid_to"))),
        "left",
    ).select("e.product_id", "e.at", "e.eid", "v.version")
    expected = sorted(map(tuple, brute.collect()), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert sorted(map(tuple, gated.collect()), key=str) == expected
    assert sorted(map(tuple, hashed.collect()), key=str) == expected


def test_versions_are_held_once_however_long_they_are_valid(spark):
    day = lambda n: datetime(1990, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)
    # A hundred versions of 100 days each, with a gap after every tenth, and one that has stayed open for decades.
    versions = [("A", day(100 * i), None if i == 99 else day(100 * i + (50 if i % 10 == 9 else 100)), i) for i in range(100)]
    v = spark.createDataFrame([*versions, ("B", day(0), None, 0)], "k string, valid_from timestamp, valid_to timestamp, version int")
    e = spark.createDataFrame([(k, day(n)) for k in "AB" for n in range(-10, 10_100, 10)], "k string, at timestamp")
    joined = point_in_time_join(e, v, "k", "at", ["version"], few_versions=True)
    of_a = {n: None if n < 0 or n < 9900 and n % 1000 >= 950 else min(n // 100, 99) for n in range(-10, 10_100, 10)}
    assert {(r.k, r.at.replace(tzinfo=None), r.version) for r in joined.collect()} == {
        *((("A", day(n).replace(tzinfo=None), version)) for n, version in of_a.items()),
        *((("B", day(n).replace(tzinfo=None), None if n < 0 else 0)) for n in of_a),
    }
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "explode" not in plan and "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_are_dealt_out_before_one_is_kept_per_key(spark):
    df = spark.createDataFrame([("a", "x", 1, "v")], "item string, parent string, ts int, v string")
    plan = latest_per_key(df, ["item", "parent"], ["ts"], together=["parent"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
