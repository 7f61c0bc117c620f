"""One function per job over a folder of tables: ``(spark, folder) -> DataFrame``.

Each applies an operator of this package, with its production settings, to the
whole of its table and returns what identifies the outcome: ids, measures and
digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.byte_bpe import encode_and_decode, read_ranks
from shopflow.llm.decontamination import contaminated_passages
from shopflow.llm.embedding_duplicates import near_duplicate_vectors
from shopflow.llm.external_shuffle import shuffle_to_shards
from shopflow.llm.language_model import language_model_scores
from shopflow.llm.lexical_index import build_index
from shopflow.llm.license_scan import scan_licenses
from shopflow.llm.quality_classifier import document_statistics, fit_quality_model, quality_score
from shopflow.llm.quality_rules import language_references, quality_verdict
from shopflow.llm.ranked_search import search
from shopflow.llm.secret_scan import secret_spans, train_secret_network
from shopflow.llm.simhash import near_duplicates
from shopflow.llm.texts import id_remainder, read_documents
from shopflow.llm.vectors import usable_vectors
from shopflow.llm.whitening import fit_whitening, whiten
from shopflow.session import run_folder
from shopflow.sources.tables import table_path

SHARDS = 40
ROW_OVERHEAD = 16
GOOD_QUALITY = 0.7
WHITENED_AXES = 8
BEST_DOCUMENTS = 50


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learned from three quarters of the labelled ones."""
    path = run_folder(spark, "quality-scores")
    read_documents(spark, folder).select("doc_id", document_statistics("text").alias("statistics")).write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = (
        spark.read.parquet(table_path(folder, "labels"))
        .where("quality is not null")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    part = id_remainder(F.col("doc_id"), 4)
    model = fit_quality_model(
        statistics.join(labels, "doc_id").where(part != 2).select("statistics", "label", (part == 3).alias("calibrates"))
    )
    return statistics.select(
        "doc_id", (part == 2).alias("held_out"), quality_score(model)("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order, dealt to forty shards whose row counts differ by one at most."""
    shards = shuffle_to_shards(
        read_documents(spark, folder),
        f"coalesce(octet_length(text), 0) + {ROW_OVERHEAD}",
        run_folder(spark, "shards"),
        SHARDS,
    )
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the 50k byte-level vocabulary and decoded again, as digests."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return (
        read_documents(spark, folder)
        .select("doc_id", encode_and_decode(ranks)("text").alias("coded"))
        .select(
            "doc_id",
            (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("coded.ids", 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    verdict = quality_verdict(language_references(documents))
    return documents.select("doc_id", verdict("text").alias("verdict")).select("doc_id", "verdict.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence statements of every document."""
    found = read_documents(spark, folder).select("doc_id", scan_licenses(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def language_model_document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    documents = read_documents(spark, folder)
    return language_model_scores(documents.withColumn("held_out", id_remainder(F.col("doc_id"), 10) == 0))


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return contaminated_passages(
        read_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark"))
    )


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has passwords, keys or tokens."""
    documents = read_documents(spark, folder)
    spans = secret_spans(train_secret_network(documents))
    found = documents.select("doc_id", spans("text").alias("spans"))
    patterned = F.filter("spans", lambda span: span["kind"] != "model")

    def listed(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(patterned), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the eight main axes of all of them, in fixed-point steps of 1/1024.

    ``deviation`` is the exact squared distance from the mean, times the square
    of the row count; it is null where a long can't hold it.
    """
    embeddings = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    steps = usable_vectors(embeddings, "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000).alias("steps")
    )
    fitted, identity_error = fit_whitening(steps, "steps", WHITENED_AXES)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], schema)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in fitted.sums])
    shares = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    from_mean = F.zip_with("steps", sums, lambda x, total: F.try_subtract(F.try_multiply(F.lit(fitted.n).cast("long"), x), total))
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    placed = steps.select("vec_id", deviation.alias("deviation"), F.posexplode(whiten(fitted)("steps")).alias("axis", "whitened"))
    return placed.select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("axis") + 1).alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )


def documents_ranked_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by its words."""
    index = build_index(read_documents(spark, folder), run_folder(spark, "lexical-index"))
    return search(index, spark.read.parquet(table_path(folder, "benchmark")), BEST_DOCUMENTS)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, whatever its label."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings"))
    return near_duplicate_vectors(embeddings.select("vec_id", F.col("embedding").alias("vector")))
