"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

Documents with one fingerprint are collapsed first, however many they are.
Candidate pairs of different fingerprints come from the general pigeonhole
principle: the 64 bits are grouped into parts, each part gets its own
threshold, and if the thresholds plus one add up to the distance plus one,
two fingerprints within that distance must agree within the threshold of at
least one part.  Bits that flip together go to one part, and dynamic
programming picks the thresholds with the fewest expected candidates.
Candidates are verified on all 64 bits.

A bucket of candidates returns links that connect its near-duplicates, not
all pairs.  A bucket beyond ``CELL_ROWS`` fingerprints is cut into blocks, and
each pair of blocks is compared on its own, so that no task holds it whole.

Null, empty and blank texts have fingerprint zero and are linked like others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.texts import utf8
from shopflow.session import run_folder

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CELL_ROWS = 4096
PLAN_SAMPLE = 2048
PART_COUNTS = (2, 3, 4)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of a text's shingles (lower-case words, repeats included)."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 20):
        part = np.frombuffer(hashes[start : start + (1 << 20)], np.uint8).reshape(-1, BITS // 8)
        bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    n = len(hashes) // (BITS // 8)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A function of a text column that returns the SimHash as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def of_texts(text: pa.Array) -> pa.Array:
        marks = np.array([simhash(body, shingle_words) for body in utf8(text)], dtype=np.uint64)
        return pa.array(marks.view(np.int64))

    return of_texts


@dataclass(frozen=True)
class PigeonholePlan:
    """Masks of the parts that are probed, each with the number of its bits that may differ."""

    parts: tuple[tuple[int, int], ...]


def _bit_rows(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def group_bits(bits: np.ndarray, n_parts: int) -> list[list[int]]:
    """Parts of near-equal size; each grows by the free bit that correlates most with those it has."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0))
    related = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    free, parts = set(range(BITS)), []
    for left in range(n_parts, 0, -1):
        part = [min(free)]
        free.discard(part[0])
        while len(part) < (len(free) + len(part)) // left:
            best = max(sorted(free), key=lambda bit: related[bit, part].sum())
            part.append(best)
            free.discard(best)
        parts.append(sorted(part))
    return parts


def _expected_agreement(bits: np.ndarray, part: list[int], threshold: int) -> float:
    """Chance that two fingerprints differ in at most ``threshold`` bits of a part.

    The larger of what pairs of the sample show and what independent bits would give.
    """
    half = len(bits) // 2
    seen = float(np.mean((bits[:half, part] != bits[half : 2 * half, part]).sum(axis=1) <= threshold)) if half else 0.0
    ones = bits[:, part].mean(axis=0)
    chances = np.zeros(len(part) + 1)
    chances[0] = 1.0
    for differ in 2 * ones * (1 - ones):
        chances[1:] = chances[1:] * (1 - differ) + chances[:-1] * differ
        chances[0] *= 1 - differ
    return max(seen, float(chances[: threshold + 1].sum()))


def plan_pigeonhole(sample: np.ndarray, n_rows: int, max_distance: int = MAX_DISTANCE) -> PigeonholePlan:
    """Choose parts and thresholds for ``n_rows`` fingerprints from a sample of them.

    The sample decides only what the search costs; any plan finds every pair.
    """
    bits = _bit_rows(sample).astype(np.float64)
    best: tuple[float, PigeonholePlan] | None = None
    for n_parts in PART_COUNTS:
        parts = group_bits(bits, n_parts)
        # cheapest[s]: least cost and thresholds of the parts so far whose (threshold + 1) add up to s
        cheapest: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for part in parts:
            reached: dict[int, tuple[float, tuple[int, ...]]] = {}
            for spent, (cost, thresholds) in cheapest.items():
                for threshold in range(-1, max_distance - spent + 1):
                    probes = sum(_choose(len(part), k) for k in range(threshold + 1))
                    pairs = n_rows * _expected_agreement(bits, part, threshold) if threshold >= 0 else 0.0
                    candidate = (cost + probes + pairs, (*thresholds, threshold))
                    key = spent + threshold + 1
                    if key not in reached or candidate < reached[key]:
                        reached[key] = candidate
            cheapest = reached
        cost, thresholds = cheapest[max_distance + 1]
        masks = [sum(1 << (BITS - 1 - bit) for bit in part) for part in parts]
        plan = PigeonholePlan(tuple((m, t) for m, t in zip(masks, thresholds) if t >= 0))
        if best is None or cost < best[0]:
            best = (cost, plan)
    return best[1]


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probes(plan: PigeonholePlan):
    """Buckets of a fingerprint: its own value of each part, and every value within the part's threshold."""
    rows = []
    for number, (mask, threshold) in enumerate(plan.parts):
        own = [1 << bit for bit in range(BITS) if mask >> bit & 1]
        for k in range(threshold + 1):
            for flips in combinations(own, k):
                value = F.col("mark").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(sum(flips))))
                rows.append(F.struct(F.lit(number).alias("part"), value.alias("value")))
    return F.array(*rows)


def _connect(marks: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links (positions) that join all marks within the distance into their components."""
    unseen = np.arange(len(marks))
    links = []
    while len(unseen):
        frontier, unseen = [unseen[0]], unseen[1:]
        while frontier and len(unseen):
            at = frontier.pop()
            near = np.bitwise_count(marks[unseen] ^ marks[at]) <= max_distance
            found = unseen[near]
            links.extend((at, other) for other in found)
            frontier.extend(found)
            unseen = unseen[~near]
    return links


def _links_of_cells(max_distance: int):
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(cells: pa.Array) -> pa.Array:
        out = []
        for cell in cells:
            marks = cell.values.to_numpy(zero_copy_only=False).view(np.uint64)
            signed = marks.view(np.int64)
            out.append([{"a": signed[a], "b": signed[b]} for a, b in _connect(marks, max_distance)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def near_links(marks: DataFrame, plan: PigeonholePlan, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints (column ``mark``) within the distance."""
    entries = marks.select("mark", F.explode(_probes(plan)).alias("bucket")).select("mark", "bucket.part", "bucket.value")
    sizes = entries.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is a square of blocks: a fingerprint goes to the cells of its own row and column.
    blocks = F.ceil(F.col("n") / CELL_ROWS)
    own = F.pmod(F.xxhash64("mark"), F.col("blocks"))
    placed = (
        entries.join(sizes, ["part", "value"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    cells = (
        placed.groupBy("part", "value", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
        .agg(F.collect_set("mark").alias("marks"))
        .where(F.size("marks") > 1)
    )
    return cells.select(F.explode(_links_of_cells(max_distance)("marks")).alias("link")).select("link.a", "link.b")


def _roots(marked: DataFrame, max_distance: int, folder: str) -> DataFrame:
    """Every distinct ``mark`` of a written table with the ``root`` of its group."""
    spark = marked.sparkSession
    marked.select("mark").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sample = distinct.orderBy(F.xxhash64("mark")).limit(PLAN_SAMPLE).collect()
    marks = np.array([row.mark for row in sample], np.int64).view(np.uint64)
    plan = plan_pigeonhole(marks, distinct.count(), max_distance)
    roots = connected_components(near_links(distinct, plan, max_distance))
    return distinct.join(roots, distinct["mark"] == roots["node"], "left").select(
        "mark", F.coalesce("root", "mark").alias("root")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document (``doc_id``, ``text``): its ``fingerprint`` and ``component_id``.

    Fingerprints link when they differ in at most ``max_distance`` bits, and the
    component is named by the smallest id that links lead to.  Ids may repeat; a
    null id never is the smallest while another exists.
    """
    folder = run_folder(documents.sparkSession, "near-duplicates")
    documents.select("doc_id", fingerprint(shingle_words)("text").alias("mark")).write.parquet(f"{folder}/marks")
    marked = documents.sparkSession.read.parquet(f"{folder}/marks")
    first = marked.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    rooted = _roots(marked, max_distance, folder).join(first, "mark")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("mark", "component_id"), "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents without their near-duplicates: of each group, the one with the smallest ``doc_id`` stays.

    All columns are kept.  Rows are told apart by two hashes of all their
    columns, and of wholly equal rows one stays.
    """
    folder = run_folder(documents.sparkSession, "near-duplicates")
    columns = documents.columns
    row = F.struct(F.xxhash64(*columns).alias("a"), F.hash(*columns).alias("b"))
    documents.select(
        F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", row.alias("row")).alias("rank"),
        fingerprint(shingle_words)("text").alias("mark"),
    ).write.parquet(f"{folder}/marks")
    marked = documents.sparkSession.read.parquet(f"{folder}/marks")
    first = marked.groupBy("mark").agg(F.min("rank").alias("rank"))
    kept = (
        _roots(marked, max_distance, folder)
        .join(first, "mark")
        .groupBy("root")
        .agg(F.min("rank").alias("rank"))
        .select(F.col("rank.row").alias("kept"))
    )
    whole = documents.select(F.struct("*").alias("document"), row.alias("row"))
    found = whole.join(kept, whole["row"] == kept["kept"], "left_semi").dropDuplicates(["row"])
    return found.select("document.*")
