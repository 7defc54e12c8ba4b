"""Near-duplicate vectors against comparing all pairs."""

import numpy as np
import pytest

from indicio.llm import neighbour_graph


def test_groups_and_links_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CHUNK", 20)  # so that the large group is counted in several chunks
    rng = np.random.default_rng(3)
    rows = [v for size, n in ((50, 1), (2, 30), (1, 300)) for _ in range(n)
            for base in [rng.normal(size=32)] for v in base + rng.normal(size=(size, 32)) * 0.15]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], []]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = neighbour_graph.near_duplicates(spark.createDataFrame(table, "id long, v array<float>")).toPandas().set_index("id")
    unit = np.array(rows, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    for _ in range(20):
        group = np.array([group[n].min() for n in near])
    assert (found.loc[range(len(rows)), "n_links"] == near.sum(axis=1) - 1).all()
    assert (found.loc[range(len(rows)), "component_id"] == group).all()
    assert found.loc[1000:, "kept"].all() and (found.loc[1000:, "n_links"] == 0).all() and len(found) == len(table)


def test_empty_table(spark):
    assert neighbour_graph.near_duplicates(spark.createDataFrame([], "id long, v array<float>")).count() == 0


def _table(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "id long, v array<float>")


def test_dense_groups_with_links_between_them_are_one(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "AUDITED", 0)  # the search alone has to find the links
    rng = np.random.default_rng(4)
    one, two = np.eye(32)[0], 0.95 * np.eye(32)[0] + 0.31 * np.eye(32)[1]
    found = neighbour_graph.near_duplicates(_table(spark, np.repeat([one, two], 40, axis=0) + rng.normal(size=(80, 32)) * 0.001))
    assert {(r.n_links, r.component_id) for r in found.collect()} == {(79, 0)}


def test_missed_pairs_count_beside_a_large_group(spark, monkeypatch):
    rows = [np.eye(64)[0]] * 100 + [v for v in np.eye(64)[1:31] for _ in range(2)]
    vectors = _table(spark, rows)
    groups = spark.range(100).selectExpr("id as node", "0L as component")
    recall, missed = neighbour_graph.audit(vectors, groups, 0.9)
    assert recall == pytest.approx(100 / 160) and {tuple(sorted(r)) for r in missed.collect()} == {(i, i + 1) for i in range(100, 160, 2)}
    monkeypatch.setattr(neighbour_graph, "_sorted_neighbours", lambda good, *_: spark.createDataFrame([], "a long, b long, cosine double"))
    monkeypatch.setattr(neighbour_graph, "AUDITED", 5)
    monkeypatch.setattr(neighbour_graph, "ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="recall"):
        neighbour_graph.near_duplicates(vectors)
