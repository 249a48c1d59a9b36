import itertools

import numpy as np
import pytest

from eventlens.llm import neighbours, whitening
from eventlens.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<float>, rank string, place int"
# Made-up vectors for the tests: odd rows both operators must take.
ODD = [(1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [1.0, 2.0, 3.0]),
       (7, [0.0, 0.0]), (20, [1.0, 2.0]), (20, [1.0, 2.0]), (21, [1.0, 2.0]), (22, [-3.0, 1.0]), (None, [5.0, 5.0])]


@pytest.fixture
def vectors(spark):
    def build(rows):
        return spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA)
    return build


def test_hilbert_places_visit_every_cell_in_steps_of_one():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    places = neighbours.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def brute_neighbours(ids, matrix, queries, most):
    out = {}
    for q in queries:
        scores = matrix @ matrix[ids.index(q)]
        out[q] = sorted((-s, i) for s, i in zip(scores, ids) if i != q)[:most]
    return out


@pytest.mark.parametrize("kind", ["clusters", "copies", "lengths"])
def test_search_finds_the_nearest(spark, vectors, kind, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(4)
    rows = np.repeat(rng.standard_normal((40, 12)), 50, axis=0) + 0.1 * rng.standard_normal((2000, 12))
    if kind == "copies":
        rows[::3] = 3 * rows[0]
    if kind == "lengths":
        rows *= rng.random((2000, 1)) * 5
    rows = rows.astype(np.float32).astype(np.float64)
    table = vectors([(i, v.tolist()) for i, v in enumerate(rows)])
    found = neighbours.search(table, table.where("vec_id % 20 = 0"), most=10).toPandas()
    want = brute_neighbours(list(range(2000)), rows, range(0, 2000, 20), 10)
    got = {q: dict(zip(g.vec_id, g.score)) for q, g in found.groupby("query_id")}
    assert set(got) == set(want) and (found.groupby("query_id")["rank"].max() == 10).all()
    hits = [i in got[q] and abs(got[q][i] + s) < 1e-9 for q, near in want.items() for s, i in near]
    assert np.mean(hits) > 0.9
    if kind == "copies":
        assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(3, 33, 3))


def test_search_of_given_table_reaches_its_recall(spark, medium):
    found = neighbours.vector_neighbours(spark, medium).toPandas()
    table = read_table(spark, medium, "embeddings").toPandas()
    ids, matrix = table.vec_id.tolist(), np.stack(table.embedding).astype(np.float64)
    want = brute_neighbours(ids, matrix, [i for i in ids if i % 20 == 0], 20)
    got = set(zip(found.query_id, found.vec_id))
    assert np.mean([(q, i) in got for q, near in want.items() for _, i in near]) > 0.9
    assert len(found) == 20 * len(want)


def test_search_of_odd_rows(vectors):
    table = vectors(ODD)
    found = neighbours.search(table, table.where("vec_id % 20 = 0"))
    assert sorted(map(tuple, found.collect())) == [(20, 1, 21, 5.0), (20, 2, 22, -1.0)]
    assert neighbours.search(table.limit(0), table).count() == 0
    assert neighbours.search(table, table.limit(0)).count() == 0


def exact_whitening(rows):
    x = np.floor(64 * rows.astype(np.float64)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(0)
    values, axes = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    return apart, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("size, most", [(5, 32), (40, 12), (64, 32)])
def test_whitening_equals_a_dense_solution(vectors, size, most):
    rng = np.random.default_rng(size)
    rows = (rng.standard_normal((700, size)) * np.linspace(0.4, 3, size)).astype(np.float32)
    found = whitening.whiten(vectors([(i, v.tolist()) for i, v in enumerate(rows)]), most).toPandas()
    apart, values, axes = exact_whitening(rows)
    most = min(most, size)
    assert len(found) == 700 * most and (found.n == 700).all() and found.identity_error.nunique() == 1
    assert found.identity_error.max() < 1e-9
    assert (found.groupby("vec_id").deviation.first() == (apart ** 2).sum(1)).all()
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (apart / 700) @ axes[:, :most] / np.sqrt(values[:most])
    signs = np.sign((got * want).sum(0))
    assert np.abs(got * signs - want).max() < 1e-8
    assert np.allclose(found.groupby("component").explained.first(), values[:most] / values.sum(), rtol=1e-12)


def test_whitening_of_odd_rows(vectors):
    found = whitening.whiten(vectors(ODD)).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 12
    assert {r.n for r in found} == {6}
    assert whitening.whiten(vectors(ODD).limit(0)).count() == 0
    same = vectors([(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert whitening.whiten(same).count() == 0
