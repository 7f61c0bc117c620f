"""Near-duplicate embeddings: vectors whose cosine reaches a threshold.

Vectors that are equal in every entry are collapsed first, however many they
are.  The rest go to inverted lists around coarse centres.  A vector is a member
of the list of its nearest centre, and its product-quantised code visits the
``PROBES`` nearest lists.  Table look-ups give the distance of every member to
every visitor; the error that a visitor's code knows of makes this test keep
all true neighbours.  Whoever passes is compared again, by exact cosines in
double precision on the original vectors.

What can be missed is a pair of which neither visits the other's list.  Two of
16 lists suffice for most pairs and ``PROBES`` for nearly all, even where the
vectors have no structure that the centres could follow.

Lists hold about ``LIST_ROWS`` members.  Where a sample shows a list to be
larger, it is cut into blocks and each pair of blocks is compared on its own, so
that no task holds it whole.  Tasks return counts and links that connect what
they found, never all pairs.

Vectors that are null, zero, not finite or of another length than most link
with nothing, as do those without an id.  Ids should be unique; rows with one
id and different vectors share their links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.product_quantiser import SUBSPACES, ProductQuantiser, fit_quantiser, nearest
from shopflow.llm.vectors import as_matrix, common_length, is_finite
from shopflow.session import run_folder

MIN_COSINE = 0.9
PROBES = 12
LIST_ROWS = 1024
MAX_LISTS = 4096
# The quantiser is fitted on about this many vectors for each list, at most MAX_LISTS times as many.
SAMPLE_PER_LIST = 32
MIN_SAMPLE = 8192
BLOCK_MEMBERS = 2048
BLOCK_VISITORS = 16384
# Members are rounded to half precision for the look-ups; the test allows for more than that.
ROUNDING = 2e-3

VISITOR = np.dtype([("node", "<i8"), ("copies", "<i8"), ("own", "<i4"), ("least", "<f4"), ("codes", "u1", SUBSPACES)])


def _member_type(dimensions: int, probes: int) -> np.dtype:
    return np.dtype([("node", "<i8"), ("copies", "<i8"), ("visits", "<i4", (probes,)), ("vector", "<f2", (dimensions,))])


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest entry first keeps the squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class ListGrid:
    """The cells of each list: its blocks of members times its blocks of visitors."""

    rows: np.ndarray
    columns: np.ndarray

    @property
    def first_cells(self) -> np.ndarray:
        cells = self.rows * self.columns
        return cells.cumsum() - cells

    def cells(self, lists: np.ndarray, nodes: np.ndarray, members: bool) -> tuple[np.ndarray, np.ndarray]:
        """Where vectors go in the given lists: their places in the input and a cell for each.

        Members have one row of a list's grid and go to all its columns; visitors have one column.
        """
        own, across = (self.rows, self.columns) if members else (self.columns, self.rows)
        repeats = across[lists]
        places = np.repeat(np.arange(len(lists)), repeats)
        other = np.arange(len(places)) - np.repeat(repeats.cumsum() - repeats, repeats)
        mixed = (nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        block = (mixed.astype(np.int64) % own[lists])[places]
        row, column = (block, other) if members else (other, block)
        lists = lists[places]
        return places, self.first_cells[lists] + row * self.columns[lists] + column


CELLS = "cell long, members binary, visitors binary"


def _route(quantiser: ProductQuantiser, grid: ListGrid, probes: int, min_cosine: float):
    """A function of batches of (node, copies, vector) that returns what each cell gets of them."""
    half_squares = np.square(quantiser.centres).sum(axis=1) / 2
    reach = np.sqrt(2 - 2 * min_cosine)

    def packed(records: np.ndarray, cells: np.ndarray, column: str) -> pa.RecordBatch:
        order = np.argsort(cells, kind="stable")
        edges = np.flatnonzero(np.diff(cells[order], prepend=-1, append=-1))
        parts = [records[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        nothing = pa.nulls(len(parts), pa.binary())
        both = {"members": nothing, "visitors": nothing} | {column: pa.array(parts, pa.binary())}
        return pa.record_batch({"cell": pa.array(cells[order[edges[:-1]]], pa.int64())} | both)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = unit_rows(as_matrix(batch["vector"])).astype(np.float32)
            closeness = vectors @ quantiser.centres.T - half_squares
            visits = np.argpartition(-closeness, probes - 1, axis=1)[:, :probes]
            own = closeness.argmax(axis=1)
            codes, decoded = quantiser.encode(vectors, own)
            error = np.linalg.norm(vectors - decoded, axis=1)
            visitors = np.zeros(len(vectors), VISITOR)
            visitors["node"], visitors["copies"] = batch["node"].to_numpy(), batch["copies"].to_numpy()
            visitors["own"], visitors["codes"] = own, codes
            # A unit vector within reach of the original has at least this inner product with the decoded one.
            visitors["least"] = (1 + np.square(decoded).sum(axis=1) - np.square(reach + error)) / 2 - ROUNDING
            members = np.zeros(len(vectors), _member_type(vectors.shape[1], probes))
            members["node"], members["copies"] = visitors["node"], visitors["copies"]
            members["visits"], members["vector"] = visits, vectors
            places, cells = grid.cells(own, members["node"], members=True)
            yield packed(members[places], cells, "members")
            places, cells = grid.cells(visits.ravel(), np.repeat(visitors["node"], probes), members=False)
            yield packed(visitors[places // probes], cells, "visitors")

    return route


CANDIDATES = "cell long, node long, copies long, own int, visits array<int>"


def _candidates(quantiser: ProductQuantiser, dimensions: int, probes: int):
    """A function of one cell that returns the members and visitors that may have a neighbour there.

    ``visits`` tells the members from the visitors, for which it is null.
    """

    def joined(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
        records = np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)
        return records[np.unique(records["node"], return_index=True)[1]]

    def candidates(cell: pa.Table) -> pa.Table:
        members = joined(cell["members"], _member_type(dimensions, probes))
        visitors = joined(cell["visitors"], VISITOR)
        passed_members, passed_visitors = np.zeros(len(members), bool), np.zeros(len(visitors), bool)
        for start in range(0, len(members), 256):
            part = members[start : start + 256]
            products = quantiser.products(part["vector"].astype(np.float32), visitors["own"], visitors["codes"])
            near = products >= visitors["least"][:, None]
            _, itself, here = np.intersect1d(visitors["node"], part["node"], assume_unique=True, return_indices=True)
            near[itself, here] = False
            passed_members[start : start + 256] = near.any(axis=0)
            passed_visitors |= near.any(axis=1)
        members, visitors = members[passed_members], visitors[passed_visitors]
        own = nearest(members["vector"].astype(np.float32), quantiser.centres) if len(members) else np.zeros(0, int)
        visits = pa.array(list(members["visits"]), pa.list_(pa.int32()))
        return pa.table(
            {
                "cell": pa.array(np.full(len(members) + len(visitors), cell["cell"][0].as_py())),
                "node": pa.array(np.concatenate([members["node"], visitors["node"]])),
                "copies": pa.array(np.concatenate([members["copies"], visitors["copies"]])),
                "own": pa.array(np.concatenate([own, visitors["own"]]), pa.int32()),
                "visits": pa.concat_arrays([visits, pa.nulls(len(visitors), visits.type)]),
            }
        )

    return candidates


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row a column that it is linked to, and the reverse, so that all linked ones stay connected; -1 for none."""
    of_row, of_column = np.full(near.shape[0], -1), np.full(near.shape[1], -1)
    free_rows, free_columns = near.any(axis=1), near.any(axis=0)
    by_column = np.ascontiguousarray(near.T)
    for root in np.flatnonzero(free_rows).tolist():
        if not free_rows[root]:
            continue
        free_rows[root], frontier = False, [root]
        while frontier:
            columns = []
            for row in frontier:
                found = np.flatnonzero(near[row] & free_columns)
                of_column[found], free_columns[found] = row, False
                columns.extend(found.tolist())
            frontier = []
            for column in columns:
                found = np.flatnonzero(by_column[column] & free_rows)
                of_row[found], free_rows[found] = column, False
                frontier.extend(found.tolist())
    return of_row, of_column


FOUND = "node long, links long, other long"


def _exact_links(min_cosine: float):
    """A function of a cell's candidates with their vectors: counted links and a connecting link for each of them."""

    def links(cell: pa.Table) -> pa.Table:
        node, copies, own = (cell[name].to_numpy() for name in ("node", "copies", "own"))
        vectors = unit_rows(as_matrix(cell["vector"].combine_chunks()))
        is_member = cell["visits"].is_valid().to_numpy()
        members, visitors = np.flatnonzero(is_member), np.flatnonzero(~is_member)
        if not len(members) or not len(visitors):
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "other")})
        near = np.zeros((len(members), len(visitors)), bool)
        for start in range(0, len(members), 256):
            near[start : start + 256] = vectors[members[start : start + 256]] @ vectors[visitors].T >= min_cosine
        near &= node[members][:, None] != node[visitors]
        of_members = near @ copies[visitors]
        # A visitor whose own list the member does not visit learns of the link here, others do so at home.
        of_visitors = np.zeros(len(visitors), np.int64)
        visits = np.stack(cell["visits"].drop_null().to_pylist())
        here = own[members[0]]
        for home in np.unique(own[visitors]):
            if home != here:
                at_home, absent = own[visitors] == home, ~(visits == home).any(axis=1)
                of_visitors[at_home] = copies[members[absent]] @ near[absent][:, at_home]
        of_row, of_column = spanning_links(near)
        others = np.concatenate([np.where(of_row >= 0, node[visitors][of_row], -1), np.where(of_column >= 0, node[members][of_column], -1)])
        linked = np.concatenate([of_row, of_column]) >= 0
        counts = np.concatenate([of_members, of_visitors])
        found = linked | (counts > 0)
        return pa.table(
            {
                "node": pa.array(np.concatenate([node[members], node[visitors]])[found]),
                "links": pa.array(counts[found], pa.int64()),
                "other": pa.array(others[found], pa.int64(), mask=~linked[found]),
            }
        )

    return links


def _fit(vectors: DataFrame, n_rows: int, probes: int) -> tuple[ProductQuantiser, ListGrid] | None:
    """The quantiser and the sizes of its lists, from a sample that a hash of the vectors picks; equal ones count once."""
    n_lists = min(max(n_rows // LIST_ROWS, 1), MAX_LISTS)
    wanted = max(MIN_SAMPLE, SAMPLE_PER_LIST * n_lists)
    scale = 1 << 30
    picked = vectors.where(F.pmod("hash_a", F.lit(scale)) < max(1, scale * wanted // max(n_rows, 1)))
    rows = picked.groupBy("hash_a", "hash_b").agg(F.first("vector").alias("vector")).select("vector").toArrow()
    if not rows.num_rows:
        return None
    sample = unit_rows(as_matrix(rows["vector"].combine_chunks())).astype(np.float32)
    quantiser = fit_quantiser(sample, n_lists)
    closeness = sample @ quantiser.centres.T - np.square(quantiser.centres).sum(axis=1) / 2
    members = np.bincount(closeness.argmax(axis=1), minlength=n_lists)
    visitors = np.bincount(np.argpartition(-closeness, probes - 1, axis=1)[:, :probes].ravel(), minlength=n_lists)
    share = n_rows / len(sample)
    blocks = [np.ceil(sizes * share / most).clip(1).astype(np.int64) for sizes, most in ((members, BLOCK_MEMBERS), (visitors, BLOCK_VISITORS))]
    return quantiser, ListGrid(*blocks)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, probes: int = PROBES) -> DataFrame:
    """One row for each row of ``vec_id`` and ``vector``: its links and the group that links lead to.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``,
    copies included, ``component_id`` is the smallest id reachable, and ``kept``
    marks the row that has that id.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "embedding-duplicates")
    length = common_length(vectors, "vector")
    usable = (
        F.col("vec_id").isNotNull()
        & is_finite(F.col("vector"))
        & (F.size("vector") == length)
        & F.exists("vector", lambda entry: entry != 0)
    )
    hashed = vectors.select(
        "vec_id",
        "vector",
        F.when(usable, F.xxhash64("vector")).alias("hash_a"),
        F.when(usable, F.xxhash64(F.lit(1), "vector")).alias("hash_b"),
    )
    groups = hashed.where("hash_a is not null").groupBy("hash_a", "hash_b")
    copied = groups.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copied.write.parquet(f"{folder}/copied")
    named = hashed.join(spark.read.parquet(f"{folder}/copied"), ["hash_a", "hash_b"], "left").select(
        "vec_id",
        "vector",
        "hash_a",
        "hash_b",
        F.coalesce("first_id", "vec_id").alias("node"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
    distinct = named.where("hash_a is not null and vec_id = node")
    n_rows = distinct.count()
    n_lists = min(max(n_rows // LIST_ROWS, 1), MAX_LISTS)
    fitted = _fit(distinct, n_rows, min(probes, n_lists))
    if fitted is None:
        found = spark.createDataFrame([], FOUND)
    else:
        quantiser, grid = fitted
        visited = min(probes, n_lists)
        cells = distinct.select("node", "copies", "vector").mapInArrow(_route(quantiser, grid, visited, min_cosine), CELLS)
        passed = cells.groupBy("cell").applyInArrow(_candidates(quantiser, length, visited), CANDIDATES)
        passed.write.parquet(f"{folder}/candidates")
        originals = distinct.select("node", "vector").join(spark.read.parquet(f"{folder}/candidates"), "node")
        once = originals.groupBy("cell", "node", F.col("visits").isNull()).agg(
            *[F.max(name).alias(name) for name in ("copies", "own", "visits", "vector")]
        )
        compared = once.select("cell", "node", "copies", "own", "visits", "vector")
        compared.groupBy("cell").applyInArrow(_exact_links(min_cosine), FOUND).write.parquet(f"{folder}/found")
        found = spark.read.parquet(f"{folder}/found")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("root", "node")
    return named.join(counts, "node", "left").join(roots, "node", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
