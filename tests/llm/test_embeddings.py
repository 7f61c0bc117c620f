"""Embedding operators against numpy over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import embedding_duplicates
from shopflow.llm.embedding_duplicates import near_duplicate_vectors, spanning_links
from shopflow.llm.product_quantiser import fit_quantiser, nearest
from shopflow.llm.vectors import usable_vectors
from shopflow.llm.whitening import fit_whitening, main_axes, whiten

NAN, INF = float("nan"), float("inf")
# Rows that no operator may compare: null, empty, partly null, not finite, and of another length.
ODD_VECTORS = [None, [], [1.0, None] + [0.0] * 10, [NAN] * 12, [INF] + [0.0] * 11, [1.0, 2.0]]


@pytest.fixture(scope="module")
def make_vectors(spark):
    def make(rows):
        schema = "vec_id long, vector array<double>, label int, node long, copies string"
        return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], 1, None, "x") for i, v in rows], schema)

    return make


def _near_groups(rng: np.random.Generator, n: int) -> np.ndarray:
    """Random directions, most of them followed by slightly turned ones."""
    vectors = [rng.standard_normal(12)]
    while len(vectors) < n:
        turned = vectors[-1] / np.linalg.norm(vectors[-1]) + 0.12 * rng.standard_normal(12)
        vectors.append(rng.standard_normal(12) if rng.random() < 0.3 else turned * rng.uniform(0.1, 9))
    return np.array(vectors)


def _links(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of other vectors with a cosine of 0.9 or more, and the first position that links lead to."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(vectors))
    while True:
        least = np.where(near, group, len(vectors)).min(axis=1)
        if (least == group).all():
            return near.sum(axis=1) - 1, group
        group = least


@pytest.mark.parametrize("list_rows, block_rows", [(10_000, 10_000), (40, 25)])
def test_near_duplicate_vectors_equal_brute_force(make_vectors, monkeypatch, list_rows, block_rows):
    monkeypatch.setattr(embedding_duplicates, "LIST_ROWS", list_rows)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_MEMBERS", block_rows)
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VISITORS", 4 * block_rows)
    vectors = _near_groups(np.random.default_rng(5), 600)
    vectors = np.concatenate([vectors, vectors[:50], np.repeat(vectors[7:8], 300, axis=0)])  # copies, one of them very often
    odd = [(10_000 + i, v) for i, v in enumerate([*ODD_VECTORS, [0.0] * 12])]
    found = near_duplicate_vectors(make_vectors([*enumerate(vectors.tolist()), *odd, (None, vectors[0].tolist())])).collect()
    assert len(found) == len(vectors) + len(odd) + 1
    by_id = {row.vec_id: row for row in found}
    counts, groups = _links(vectors)
    assert [by_id[i].n_links for i in range(len(vectors))] == counts.tolist()
    assert [by_id[i].component_id for i in range(len(vectors))] == groups.tolist()
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)
    assert all((by_id[i].n_links, by_id[i].component_id) == (0, i) for i, _ in odd)
    assert (by_id[None].n_links, by_id[None].component_id) == (0, None)


def test_near_duplicates_of_no_vectors(make_vectors):
    assert near_duplicate_vectors(make_vectors([])).collect() == []
    found = near_duplicate_vectors(make_vectors([(3, None), (4, None)])).collect()
    assert sorted(tuple(row) for row in found) == [(3, 0, 3, True), (4, 0, 4, True)]


def test_codes_give_the_inner_product_with_the_decoded_vector():
    vectors = np.random.default_rng(2).standard_normal((400, 20)).astype(np.float32)
    quantiser = fit_quantiser(vectors, 5)
    own = nearest(vectors, quantiser.centres)
    codes, decoded = quantiser.encode(vectors, own)
    assert np.allclose(quantiser.products(vectors[:30], own, codes), decoded @ vectors[:30].T, atol=1e-4)
    assert np.linalg.norm(vectors - decoded, axis=1).mean() < np.linalg.norm(vectors, axis=1).mean() / 4


def test_spanning_links_keep_everything_connected():
    near = np.random.default_rng(4).random((30, 50)) < 0.03
    of_row, of_column = spanning_links(near)
    pairs = {(int(r), c) for c, r in enumerate(of_column) if r >= 0} | {(r, int(c)) for r, c in enumerate(of_row) if c >= 0}
    assert all(near[pair] for pair in pairs)

    def groups(links):
        group = {**{("r", i): i for i in range(30)}, **{("c", i): 30 + i for i in range(50)}}
        for _ in range(80):
            for r, c in links:
                group["r", r] = group["c", c] = min(group["r", r], group["c", c])
        return group

    assert groups(pairs) == groups(set(zip(*map(np.ndarray.tolist, np.nonzero(near)))))


def test_whitened_vectors_have_the_axes_of_the_covariance(make_vectors):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((500, 12)) @ np.diag(np.linspace(1, 4, 12)) + 100
    vectors[20:30] = vectors[0]
    table = make_vectors([*enumerate(vectors.tolist()), *((1000 + i, v) for i, v in enumerate(ODD_VECTORS))])
    usable = usable_vectors(table, "vector")
    fitted, error = fit_whitening(usable, "vector", 4)
    assert fitted.n == 500 and error < 1e-9
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert np.allclose(fitted.variances, values, rtol=1e-12) and np.isclose(fitted.total_variance, vectors.var(axis=0).sum())
    got = {row.vec_id: row.white for row in usable.select("vec_id", whiten(fitted)("vector").alias("white")).collect()}
    white = np.array([got[i] for i in range(500)])
    expected = (vectors - vectors.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)


def test_main_axes_of_a_wide_flat_spectrum():
    # More dimensions than the iterated basis has columns, so the filter has to do the work.
    rng = np.random.default_rng(8)
    turn = np.linalg.qr(rng.standard_normal((150, 150)))[0]
    spectrum = np.linspace(1.5, 1, 150)
    covariance = turn * spectrum @ turn.T
    values, axes = main_axes(lambda basis: covariance @ basis, 150, 5)
    assert np.allclose(values, spectrum[:5], rtol=1e-12)
    assert np.allclose(np.abs((axes * turn[:, :5]).sum(axis=0)), 1, atol=1e-12)


def test_vectors_that_do_not_vary_have_no_axes(make_vectors):
    same = make_vectors([(i, [3.0, 4.0, 5.0]) for i in range(20)])
    fitted, error = fit_whitening(same, "vector", 2)
    assert fitted.axes.shape == (3, 0) and error == 0
    line = make_vectors([(i, [3.0, float(i), 5.0]) for i in range(20)])
    assert fit_whitening(line, "vector", 2)[0].axes.shape == (3, 1)
    assert fit_whitening(usable_vectors(same.where(F.lit(False)), "vector"), "vector", 2) == (None, 0.0)
