"""Exact search against brute force, with odd vectors among the others."""

import numpy as np

from marquee.llm.vector_search import grid_shape, top_inner_products


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 12)) * rng.gamma(2, 1, size=(700, 1))
    vectors[5] = vectors[6] = vectors[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(700, None), (720, [None] + [1.0] * 11), (740, [float("nan")] * 12), (760, [float("inf")] * 12), (780, [1.0, 2.0])]
    got = {}
    for r in top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 20 = 0", k=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = np.zeros((701, 12), np.int64)
    whole[:700], whole[700, :2] = np.floor(vectors * 64), (64, 128)
    ids = np.array([*range(700), 780])
    assert set(got) == {*range(0, 700, 20), 780}
    for query, found in got.items():
        scores = whole @ whole[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        assert [found[rank] for rank in range(1, 8)] == [(ids[i], scores[i]) for i in order]


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-1.0])], "vec_id long, embedding array<double>")
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in top_inner_products(few, "id = 0").orderBy("rank").collect()]
    assert found == [(0, 1, 1, 64 * 128), (0, 2, 2, -64 * 64)]
    assert top_inner_products(few.limit(0), "id = 0").count() == 0


def test_many_blocks_meet_in_a_grid(spark):
    """Several blocks of vectors and of queries, with large numbers that need wide integers."""
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(9000, 6)) * 1000) * np.where(np.arange(9000) % 100 == 0, 1e5, 1)[:, None]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(table, "id % 2 = 0", k=3, scale=1).toPandas().sort_values(["query_id", "rank"])
    whole = vectors.astype(np.int64)
    assert len(found) == 4500 * 3
    for query, part in list(found.groupby("query_id"))[::9]:
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(9000), -scores)) if i != query][:3]
        assert list(part.vec_id) == order and list(part.score) == list(scores[order])


def test_grid_copies_little():
    assert grid_shape(0, 0, 200) == (1, 1)
    assert grid_shape(3, 1, 8) == (3, 1)
    for blocks, query_blocks, cells in [(500, 25, 200), (50_000, 2500, 4000), (10, 10, 7), (1, 1, 1)]:
        down, across = grid_shape(blocks, query_blocks, cells)
        assert 1 <= down * across <= cells
        assert blocks * across + query_blocks * down <= 4 * (blocks * query_blocks * cells) ** 0.5
