"""Removed repeats and nearest vectors against brute force."""

import random

import numpy as np

from valora.llm import neighbours, repeats


def test_removed_bytes_equal_brute_force(spark):
    # Made up for the test: texts cut from a few passages, runs of one letter, null and short texts.
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdefgh é", k=260)) for _ in range(4)] + ["x" * 230]
    texts = [None, "", "short", passages[0], passages[0]]
    for _ in range(40):
        cuts = [(p := rng.choice(passages))[rng.randrange(60) : len(p) - rng.randrange(60)] for _ in range(rng.randrange(1, 4))]
        texts.append(f"{rng.random()}".join(cuts))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])[: len(raw)]).sum()) if raw else 0
        expected[i] = (len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone) if not g))
    df = spark.createDataFrame([*enumerate(texts)], "doc_id BIGINT, text STRING").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df).collect()}
    assert found == expected


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 16)).astype("f4").astype(float)
    vectors[50:60] = vectors[0]  # ties
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = neighbours.nearest(df, df.filter("vec_id % 20 = 0"), k=10).collect()
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    for query in range(0, 400, 20):
        order = sorted((float(np.sqrt(((vectors[query] - v) ** 2).sum())), i) for i, v in enumerate(vectors) if i != query)
        assert [got[query, rank] for rank in range(1, 11)] == [i for _, i in order[:10]]


def test_neighbours_do_not_depend_on_how_vectors_are_dealt(spark, monkeypatch):
    vectors = np.random.default_rng(9).normal(size=(900, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    whole = neighbours.nearest(df, df.filter("vec_id % 9 = 0"), k=5).collect()
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 30)
    assert len(whole) == 500 and sorted(neighbours.nearest(df, df.filter("vec_id % 9 = 0"), k=5).collect()) == sorted(whole)


def test_a_search_takes_vectors_batch_by_batch(spark):
    vectors = np.random.default_rng(9).normal(size=(600, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    search = neighbours.Search(neighbours.Coder(vectors.mean(axis=0)), np.arange(600), vectors, 3)
    for at in range(0, 600, 50):
        search.compare(np.arange(at, at + 50), vectors[at : at + 50])
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, df, k=3).collect()}
    assert {(q, v) for q, v in zip(*(c.to_pylist() for c in search.rows().columns[:2]))} == found
