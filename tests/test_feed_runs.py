"""A scheduled run leaves the tables as a rebuild over old and new raw rows would."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException

from shopflow.operators.incremental import merge_upsert
from shopflow.plans.warehouse import Warehouse

STAMP = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _rows(df):
    return sorted(map(lambda r: tuple(map(str, r)), df.collect()))


def test_a_missing_folder_is_an_error_and_a_missing_feed_is_empty(spark):
    folder = tempfile.mkdtemp()
    assert Warehouse(spark, folder).raw("raw_orders").isEmpty()
    with pytest.raises(AnalysisException):
        Warehouse(spark, f"{folder}/missing").raw("raw_orders")
