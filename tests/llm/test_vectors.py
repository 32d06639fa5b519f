"""Operators on vectors against plain numpy over all pairs, on rows that the tests make."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablehistory.llm import block_pairs
from tablehistory.llm.eigen_update import empty_spectrum, merged, updated, with_vector
from tablehistory.llm.hard_negatives import hard_negatives
from tablehistory.llm.near_vectors import near_groups
from tablehistory.llm.whitening import whitened

SCHEMA = "id long, label int, vector array<double>, rank string, n_links string, component string, x string"
NAN, INF = float("nan"), float("inf")


def rows(width: int = 16, seed: int = 5) -> list[tuple]:
    """Scattered vectors, a tight and a loose group, many copies of one vector, and vectors that cannot be used."""
    random = np.random.default_rng(seed)
    near = lambda centre, noise, n: centre + noise * random.normal(size=(n, width)) / np.sqrt(width)
    centres = random.normal(size=(3, width))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.concatenate([
        random.normal(size=(150, width)) / np.sqrt(width), near(centres[0], 0.08, 80), near(centres[1], 0.3, 70), np.repeat(centres[2:], 90, 0),
        3 * centres[:1],
    ])
    made = [(i, int(random.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * width, [NAN] + [1.0] * (width - 1), [INF] * width, [None] + [1.0] * (width - 1), [1.0, 2.0]]
    made += [(1000 + i, 1, v) for i, v in enumerate(odd)] + [(2000, None, vectors[0].tolist()), made[5], made[5]]
    return [(*r, "kept", "old", "old", "old") for r in made]


def usable(made: list[tuple], width: int = 16) -> list[tuple]:
    return [r for r in made if r[2] and len(r[2]) == width and all(x is not None and np.isfinite(x) for x in r[2])]


@pytest.fixture(params=[4096, 50], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(block_pairs, "BLOCK_ROWS", request.param)


def test_hard_negatives_match_a_search_of_each_window(spark, blocks):
    made = rows()
    vectors = spark.createDataFrame(made, SCHEMA)
    found = hard_negatives(vectors, vectors.where(F.col("id") % 10 == 0))
    known = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, *_ in usable(made) if label is not None]
    expected = []
    for anchor, label, vector in {r[0]: r for r in known if r[0] % 10 == 0}.values():
        scored = sorted((-int(v @ vector), i, other) for i, other, v in known)
        for score, positive, _ in [r for r in scored if r[2] == label and r[1] != anchor][:5]:
            within = [r for r in scored if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score][:10]
            expected += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(within)]
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_scores_stay_exact_beyond_the_precision_of_floats(spark):
    big = float(2**24)
    made = [(0, 0, [big, 1.0]), (1, 0, [big, 3.0]), (2, 1, [big / 2, 1.0]), (3, 1, [big / 2, 2.0])]
    vectors = spark.createDataFrame(made, "id long, label int, vector array<double>")
    found = hard_negatives(vectors, vectors.where("id = 0"), scale=1).orderBy("rank").collect()
    assert [(r["negative_id"], r["negative_score"]) for r in found] == [(3, 2**47 + 2), (2, 2**47 + 1)]


def test_spectra_of_parts_merge_to_that_of_the_whole():
    random = np.random.default_rng(1)
    for x in (random.integers(-90, 90, (120, 7)), np.repeat(random.integers(-9, 9, (3, 5)), 20, 0), np.ones((9, 3), int), np.outer(range(30), range(4))):
        parts = []
        for part in np.array_split(x, 3):
            parts.append(empty_spectrum(x.shape[1]))
            for vector in part:
                parts[-1] = with_vector(parts[-1], vector)
        n, sums, values, basis = merged(merged(parts[0], parts[1]), parts[2])
        squares = np.cov(x.T, bias=True) * len(x)
        assert n == len(x) and (sums == x.sum(0)).all()
        assert np.allclose(basis * values @ basis.T, squares, atol=1e-9 * max(1, np.abs(squares).max()))
        assert np.allclose(basis.T @ basis, np.eye(x.shape[1]), atol=1e-12)


def test_eigenvectors_stay_exact_when_a_vector_barely_touches_one():
    values = np.linspace(5e8, 1.5e9, 8)
    added = np.full(8, 30.0)
    added[2], added[5] = 1e-6, -1e-3
    found, basis = updated(values, np.eye(8), added)
    assert np.allclose(basis * found @ basis.T, np.diag(values) + np.outer(added, added), rtol=0, atol=1e-5)
    assert np.allclose(basis.T @ basis, np.eye(8), atol=1e-12)


def test_whitened_coordinates_match_numpy(spark):
    made = rows()
    found = whitened(spark.createDataFrame(made, SCHEMA).repartition(40))
    assert {"id", "label", "rank"} < set(found.columns) and "vector" not in found.columns
    known = usable(made)
    x = np.floor(256 * np.array([r[2] for r in known])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    result = sorted(found.collect(), key=lambda r: (r["id"], r["component"]))
    order = np.argsort([r[0] for r in known], kind="stable")
    assert len(result) == 4 * len(known)
    for component in range(4):
        expected = (x - sums / n) @ directions[:, -1 - component] / np.sqrt(values[-1 - component])
        of_component = [r for r in result if r["component"] == component + 1]
        got = np.array([r["whitened"] for r in of_component])
        assert np.allclose(got * np.sign(got @ expected[order]), expected[order], atol=1e-8)
        assert np.isclose(of_component[0]["explained"], values[-1 - component] / values.sum())
        assert [r["deviation"] for r in of_component] == ((n * x - sums) ** 2).sum(1)[order].tolist()
    assert {r["n"] for r in result} == {n} and max(r["identity_error"] for r in result) < 1e-9


def test_equal_vectors_have_no_direction_to_whiten(spark):
    found = whitened(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "id long, vector array<double>")).collect()
    assert len(found) == 4 and {(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in found} == {(1, 0, None, None)}


@pytest.mark.parametrize("width", [16, 2])
def test_links_and_groups_match_all_pairs(spark, blocks, width):
    made = rows(width)
    result = near_groups(spark.createDataFrame(made, SCHEMA))
    assert result.count() == len(made) and result.columns[:4] == ["id", "label", "vector", "rank"]
    known = [r for r in usable(made, width) if any(r[2])]
    ids = np.array([r[0] for r in known])
    unit = np.array([r[2] for r in known])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = ids.copy()
    for _ in ids:
        group = np.array([group[near].min() for near in linked])
    expected = {(r[0], 0, r[0]) for r in made} - {(i, 0, i) for i in ids.tolist()} | set(zip(ids.tolist(), (linked.sum(1) - 1).tolist(), group.tolist()))
    found = {(r["id"], r["n_links"], r["component"]) for r in result.collect()}
    assert found == expected


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    unusable = spark.createDataFrame([(1, 1, None, *"abcd")], SCHEMA)
    for vectors in (empty, unusable):
        assert hard_negatives(vectors, vectors).count() == 0
        assert whitened(vectors).count() == 0
    assert near_groups(empty).count() == 0
    assert [(r["n_links"], r["component"]) for r in near_groups(unusable).collect()] == [(0, 1)]
