"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ids and whole texts of a folder's ``documents`` table; its other columns play no part."""
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is the empty text.

    ``bytes.split()`` then cuts at exactly the ASCII white space, whatever other
    spaces Unicode knows.
    """
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def runs_of_rows(batches: Iterator[pa.RecordBatch], run_bytes: int, row_overhead: int = 16) -> Iterator[pa.Table]:
    """A task's rows as tables that reach ``run_bytes`` of text (column ``text``) with their last row."""
    size, rows = 0, []
    for batch in batches:
        start = 0
        for at, length in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist(), 1):
            size += length + row_overhead
            if size >= run_bytes:
                yield pa.Table.from_batches([*rows, batch.slice(start, at - start)])
                size, rows, start = 0, [], at
        if start < batch.num_rows:
            rows.append(batch.slice(start))
    if rows:
        yield pa.Table.from_batches(rows)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """A stable split of the documents: the CRC-32 of the id as text, modulo ``divisor``; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor
