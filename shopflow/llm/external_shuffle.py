"""A uniform random order for a table larger than memory, cut into shards.

First pass: a seeded hash scatters the rows over buckets that fit in memory.
Second pass: each bucket is put into random order by Fisher and Yates's method
and written.  The buckets one after the other are the shuffled table, and its
shards are equal runs of it: their row counts differ by one at most.

Rows are scattered by their place in the input, so copies and repeated ids
spread like any other rows.  The input must therefore return its rows in a
stable order when it is read again, as files and checkpoints do; then a lost
task reproduces the same bucket.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
SEED = 29
BUCKET, PLACE = "shuffle_bucket", "shuffle_place"


def fisher_yates(n: int, seed: list[int]) -> np.ndarray:
    """A uniform permutation of 0 to n - 1."""
    order = list(range(n))
    draws = np.random.default_rng(seed).integers(0, np.arange(n, 1, -1)).tolist()
    for last, draw in zip(range(n - 1, 0, -1), draws):
        order[last], order[draw] = order[draw], order[last]
    return np.array(order, dtype=np.int64)


def shuffle_to_shards(
    rows: DataFrame, size: str, path: str, shards: int, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> DataFrame:
    """Write the rows in random order to ``path`` and read them back with their shard and slot.

    ``size`` is an expression for a row's bytes.  The result has the columns of
    ``rows`` and ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the
    shard, from 0; columns that had these names are replaced.
    """
    total = rows.agg(F.sum(F.expr(size))).first()[0] or 0
    n_buckets = int(total // bucket_bytes) + 1
    rows = rows.drop("shard", "slot", BUCKET, PLACE)
    scattered = rows.withColumn(PLACE, F.xxhash64(F.lit(seed), F.monotonically_increasing_id())).withColumn(
        BUCKET, F.pmod(PLACE, F.lit(n_buckets))
    )

    def shuffle_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        stable = np.argsort(bucket[PLACE].to_numpy(), kind="stable")  # whatever order the shuffle delivered
        order = stable[fisher_yates(bucket.num_rows, [seed, key[0].as_py()])]
        places = bucket.schema.get_field_index(PLACE)
        return bucket.take(pa.array(order)).set_column(places, PLACE, pa.array(np.arange(len(order))))

    scattered.groupBy(BUCKET).applyInArrow(shuffle_bucket, scattered.schema).write.parquet(path)

    written = rows.sparkSession.read.schema(scattered.schema).parquet(path)
    counts = written.groupBy(BUCKET).agg(F.count("*").alias("n"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(BUCKET, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    n_rows = written.count()
    each, longer = divmod(n_rows, shards)  # the first shards hold one row more
    position = F.col("start") + F.col(PLACE)
    rest = position - longer * (each + 1)
    shard = F.when(rest < 0, F.floor(position / (each + 1))).otherwise(longer + F.floor(rest / max(each, 1)))
    slot = F.when(rest < 0, position % (each + 1)).otherwise(rest % max(each, 1))
    # One small row for each bucket of bucket_bytes, so this broadcast is a tiny share of the table.
    return written.join(F.broadcast(starts), BUCKET).select(
        *rows.columns, shard.cast("int").alias("shard"), slot.alias("slot")
    )
