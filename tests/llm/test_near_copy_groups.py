"""Near-copy groups against comparing all pairs."""

import tracemalloc

import numpy as np
import pytest

from valora.llm import ngram_join


def shingles(text, n):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(rows, percent, n):
    """Smallest id reachable over similar pairs."""
    sets = [(i, shingles(text, n)) for i, text in rows]
    lowest = {i: i for i, _ in rows}

    def top(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for at, (i, a) in enumerate(sets):
        for j, b in sets[:at]:
            small, large = sorted((len(a), len(b)))
            if small * 100 >= percent * large and a and (x := top(i)) != (y := top(j)):
                shared = len(a & b)
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    lowest[max(x, y)] = min(x, y)
    return {i: (len(s), top(i)) for i, s in sets}


def edited(words, rng, changes):
    words = [*words]
    for at in rng.integers(0, len(words), changes):
        words[at] = f"new{rng.integers(1 << 40)}"
    return " ".join(words)


@pytest.mark.parametrize("percent, n", [(80, 5), (85, 4)])
def test_groups_equal_brute_force(spark, percent, n):
    # Made up for the test: families around the threshold, tiny texts, capitals, ties, null and empty texts.
    rng = np.random.default_rng(percent)
    texts = [None, "", " \n", "a b", "A  b", "a b c", "one", "one"]
    for family in range(25):
        words = [f"w{family}x{i}" for i in range(int(rng.integers(3, 200)))]
        texts += [edited(words, rng, int(rng.integers(0, 1 + len(words) // 12))) for _ in range(8)]
    rows = [*zip(rng.permutation(len(texts)).tolist(), texts)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(7)
    found = ngram_join.similar_groups(df, ngram_join.Similarity(percent, n)).collect()
    assert {r.doc_id: (r.n_grams, r.component_id) for r in found} == groups(rows, percent, n)


def test_a_family_of_two_thousand_different_copies(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(120)]
    # Some copies stay similar to the others, some are edited too much for any link.
    rows = [(i, edited(words, rng, 1 if i % 10 else 12)) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(8)
    found = ngram_join.similar_groups(df, ngram_join.Similarity(80, 5)).collect()
    assert {r.doc_id: (r.n_grams, r.component_id) for r in found} == groups(rows, 80, 5)


def test_common_entries_stay_packed():
    # Made up for the test: 4,000 sets of 500 entries; each pair of neighbours shares half of them.
    rng = np.random.default_rng(2)
    own = rng.integers(0, 256, (4000, 250, 6), np.uint8)
    own = np.concatenate([own, np.repeat(rng.integers(0, 256, (2000, 250, 6), np.uint8), 2, axis=0)], axis=1)
    nodes = np.arange(4000, dtype="<i8") - 2000
    packed = nodes.tobytes(), np.full(4000, 500, "<u4").tobytes(), own.tobytes()
    tracemalloc.start()
    try:
        found = list(ngram_join.common_entries(*packed))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    bucket, node = map(np.concatenate, zip(*found))
    sets = {}
    for b, n in zip(bucket.tolist(), node.tolist()):
        sets.setdefault(b, []).append(n)
    # One bucket for each pair, however many entries it shares.
    assert sorted(map(sorted, sets.values())) == [[n, n + 1] for n in range(-2000, 2000, 2)]
    assert peak < 3 * len(packed[2])
