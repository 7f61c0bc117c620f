"""Reading raw feeds and publishing built relations.

A raw feed is a Parquet table ``<folder>/<name>.parquet``.  A feed that has
not arrived yet reads as an empty table with its declared schema, so a model
that joins two feeds works on a cold start.  A folder that does not exist is an
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import RAW_SCHEMAS
from shopflow.session import prepare_writes


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever storage Spark reads the path from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder; a table may be one file or a folder of files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(path) and system.getFileStatus(path).isDirectory()


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Size of a table's files; 0 if the folder lacks it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getContentSummary(path).getLength() if system.exists(path) else 0


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; a raw feed that the folder lacks reads as empty with its declared schema."""
    path = table_path(folder, name)
    if name in RAW_SCHEMAS and not path_exists(spark, path) and path_exists(spark, folder):
        return spark.createDataFrame([], RAW_SCHEMAS[name])
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw feed with exactly its declared columns, in declared order."""
    df = read_table(spark, folder, name)
    schema = RAW_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


LAYERS = ("staging", "reporting", "mart")


def publish(df: DataFrame, root: str, layer: str, name: str, kind: str) -> DataFrame:
    """Publish a relation in its layer: a table is written as Parquet, a view is registered lazily.

    Returns the published relation (the written table read back, or the view).
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    spark = df.sparkSession
    prepare_writes(spark)
    if kind == "table":
        path = f"{root.rstrip('/')}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        out = spark.read.parquet(path)
    elif kind == "view":
        out = df
    else:
        raise ValueError(f"unknown kind {kind!r}")
    out.createOrReplaceTempView(f"{layer}_{name}")
    return out
