"""Prepares a corpus for training a language model, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one returns them as token ids.  Stages
are written as they finish, so a failed run loses one stage at most.

Null, empty and very short texts go with the first stage.  Of wholly equal rows
one stays.  An empty table passes through all stages and stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.byte_bpe import encode_and_decode, read_ranks
from shopflow.llm.decontamination import without_passages
from shopflow.llm.quality_rules import language_references, quality_verdict
from shopflow.llm.secret_scan import redact, secret_spans, train_secret_network
from shopflow.llm.simhash import one_of_each_group
from shopflow.session import run_folder
from shopflow.sources.tables import table_path


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.where(quality_verdict(language_references(docs))("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    spans = secret_spans(train_secret_network(docs))
    cleaned = docs.withColumn("text", redact("text", spans("text")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts by their token ids, each checked to decode to its text again (``decodes``)."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = encode_and_decode(ranks)("text")
    decodes = coded["decoded"] == F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumns({"token_ids": coded["ids"], "decodes": decodes}).drop("text")


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", remove_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
