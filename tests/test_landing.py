"""Landing-file parsing, typing and whole-file rejection on lines the test writes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from shopflow.sources import landing

STAMP_AT = datetime(2026, 4, 1, tzinfo=timezone.utc)


def lines(spark, files: dict[str, list[str]]):
    rows = [(oid, i + 1, text) for oid, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "object_id string, line_no int, line string")


def test_field_split_keeps_quotes_and_nulls(spark):
    df = lines(spark, {"products/a.csv": ["h", '"a",,\\N', "x,y\r", "\r", ""]})
    got = [(r.line_no, r.n_fields, r.f1, r.f2, r.f3) for r in landing.split_fields(df).orderBy("line_no").collect()]
    assert got == [(2, 3, '"a"', None, None), (3, 2, "x", "y", None)]


def test_item_total_copies_unit_price(spark):
    df = lines(spark, {"order_items/a.csv": ["h", "I001,O1,P1,U1,3,2.50,99"]})
    row = landing.load_feed(df, "order_items", F.lit(STAMP_AT)).collect()[0]
    assert (row.quantity, str(row.item_price), str(row.item_total)) == (3, "2.50", "2.50")


def test_bad_value_rejects_the_whole_file(spark):
    df = lines(spark, {
        "products/good.csv": ["h", "P1,n,c,b,1.005,4.5"],
        "products/bad.csv": ["h", "P2,n,c,b,1.00,4.5", "P3,n,c,b,1.00,10.0"],
        "products/long.csv": ["h", "P12345678901,n,c,b,1,1"],
        "products/header_only.csv": ["﻿product_id,x"],
    })
    loaded = landing.load_feed(df, "products", F.lit(STAMP_AT)).collect()
    assert [(r.product_id, str(r.price)) for r in loaded] == [("P1", "1.01")]
    report = {r.object_id: (r.data_lines, r.bad_lines, r.first_bad_line, r.accepted)
              for r in landing.validate_files(df).collect()}
    assert report == {
        "products/good.csv": (1, 0, None, True),
        "products/bad.csv": (2, 1, 3, False),
        "products/long.csv": (1, 1, 2, False),
        "products/header_only.csv": (0, 0, None, True),
    }


def test_dates_and_timestamps(spark):
    df = lines(spark, {
        "users/ok.csv": ["h", "U1,n,e,g,c,2025-1-5"],
        "users/bad.csv": ["h", "U2,n,e,g,c,2025-02-30"],
        "orders/ok.csv": ["h", "O1,U1,2026-03-07T21:14:23,completed,1.00", "O2,U1,2026-03-07 21:14:23,x,"],
        "orders/bad.csv": ["h", "O3,U1,03/15/2026 09:12,x,1"],
        "orders/money.csv": ["h", "O4,U1,2026-03-07 21:14:23,x,$12.00"],
    })
    assert [str(r.signup_date) for r in landing.load_feed(df, "users", F.lit(STAMP_AT)).collect()] == ["2025-01-05"]
    got = sorted((r.order_id, str(r.order_date)) for r in landing.load_feed(df, "orders", F.lit(STAMP_AT)).collect())
    assert got == [("O1", "2026-03-07 21:14:23"), ("O2", "2026-03-07 21:14:23")]


def test_file_loader_names_files_by_itself_and_keeps_odd_lines(spark):
    import os
    import tempfile

    from shopflow.sources.csv_files import load_feed_files

    # Made-up user file: a blank first line in place of the header and a line of blanks.
    root = tempfile.mkdtemp()
    os.makedirs(os.path.join(root, "users", "2026"))
    with open(os.path.join(root, "users", "2026", "a.csv"), "w", newline="") as handle:
        handle.write("\nU1,Ann\r Lee,a@example.com,F,Rome,2026-01-02\n   \nU2,Bo,b@example.com,M,Oslo,2026-01-03\n")
    rows = load_feed_files(spark, root, "users", F.lit(STAMP_AT)).collect()
    assert sorted((r.user_id, r.name) for r in rows) == [("   ", None), ("U1", "Ann\r Lee"), ("U2", "Bo")]


def test_values_with_second_60_or_an_inner_line_break_reject_the_file(spark):
    # Made-up lines, each with one value that does not fit its type.
    good = "O1,U1,2026-03-07 23:59:59,x,1.50"
    bad = ["O1,U1,2026-03-07 23:59:60,x,1.50", "O1,U1,2026-03-07 23:59:59\r,x,1.50", "O1,U1,2026-03-07 23:59:59,x,1.50\r,"]
    files = {f"orders/{i}.csv": ["h", line] for i, line in enumerate([good, *bad])}
    files["order_items/4.csv"] = ["h", "I1,O1,P1,U1,2\r,1.5,1.5"]
    files["users/5.csv"] = ["h", "U1,Ann,a,F,Rome,2026-01-02\r,"]
    accepted = {r.object_id for r in landing.validate_files(lines(spark, files)).collect() if r.accepted}
    assert accepted == {"orders/0.csv"}


def test_files_are_validated_in_one_aggregation(spark):
    # Made-up files; a stream validates a few small ones at a time, for which every further join counts.
    df = lines(spark, {"users/a.csv": ["h", "U1,A B,e,Male,c,2025-1-5"], "orders/b.csv": ["h"], "orders/c.csv": ["h", "O1,U1,x,y,$1"], "tmp/d.csv": ["h"]})
    report = landing.validate_files(df)
    assert sorted(map(tuple, report.collect())) == [
        ("orders", "orders/b.csv", 0, 0, None, True),
        ("orders", "orders/c.csv", 1, 1, 2, False),
        ("users", "users/a.csv", 1, 0, None, True),
    ]
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
