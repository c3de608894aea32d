"""Embeddings against all pairs, components, and dated lists. All values are made up for the test."""

import datetime as dt

import numpy as np

from seawake.llm.components import connected_components
from seawake.llm.url_lists import judge_captures
from seawake.llm.vector_links import near_duplicate_vectors, link_vectors


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(40, 16))
    x = np.concatenate([centres[draw.integers(0, 40, 300)] + draw.normal(size=(300, 16)) * 0.22, np.repeat(centres[:1], 50, 0)])
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], []]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    norm = np.linalg.norm(x, axis=1)
    near = x @ x.T / np.outer(norm, norm) >= 0.95
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([group[n].min() for n in near])
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for tile in (4096, 60):
        got = {r.vec_id: r for r in link_vectors(vectors, tile_rows=tile).collect()}
        assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
        assert [got[i].component_id for i in range(len(x))] == group.tolist()
        assert all(got[1000 + i].n_links == 0 and got[1000 + i].component_id == 1000 + i for i in range(len(odd)))
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_sample_of_vectors_is_bounded(spark, monkeypatch):
    draw = np.random.default_rng(1)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw.normal(size=(400, 4)))], "vec_id long, embedding array<double>")
    kind, sizes = type(vectors), []
    collect = kind.collect

    def counted(df):
        rows = collect(df)
        sizes.append(len(rows) if "vector" in df.columns else 0)
        return rows

    monkeypatch.setattr(kind, "collect", counted)
    tiled = link_vectors(vectors, tile_rows=40, sample_rows=50)
    assert max(sizes) == 50
    assert sorted(collect(tiled)) == sorted(collect(link_vectors(vectors)))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {100: 100, 101: 100}


def test_lists_hold_at_fetch_time(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    changes = [("l", "bad.example", "block", "add", day(10)), ("l", "bad.example", "block", "remove", day(50)),
               ("l", "bad.example/ok", "allow", "add", day(0)), ("l", None, "block", "add", day(0)),
               ("l", "late.example", "block", "add", day(90))]
    captures = [(1, "https://www.BAD.example/x?q=1", day(20)), (2, "https://bad.example/", day(9)), (3, "http://bad.example/ok/deep", day(20)),
                (4, "http://bad.example", day(50)), (5, None, day(20)), (6, "not a url", day(20)), (7, "http://notbad.example/", day(20)),
                (8, "http://bad.example/okay", None), (9, "http://u:p@bad.example:80/okay", day(49)), (10, "http://late.example/", day(91)),
                (1, "https://www.BAD.example/x?q=1", day(20))]
    got = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                         spark.createDataFrame(changes, "list_name string, entry string, verdict string, action string, changed_at timestamp"))
    rows = got.collect()
    assert len(rows) == len(captures) and {r.page_id for r in rows if r.blocked} == {1, 9, 10}
    assert {r.entry for r in rows if r.page_id == 3} == {"bad.example/ok"}
