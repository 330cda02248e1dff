"""The mix of sources and the digests of conversations, against plain Python."""

import hashlib
import os
import random

import pytest

from valora.llm import chat, mixing


def filled(sizes, weights, epochs):
    """Shares of all words by weight; what a source cannot take goes to the others."""
    target, held = {}, set()
    while True:
        free = sum(sizes.values()) - sum(epochs * sizes[s] for s in held)
        weight = sum(w for s, w in weights.items() if s not in held)
        target = {s: epochs * sizes[s] if s in held else free * w / weight for s, w in weights.items()}
        above = {s for s in weights if s not in held and target[s] > epochs * sizes[s]}
        if not above:
            return target
        held |= above


def test_source_mix_equals_plain_shares(spark, scratch_dir):
    # Made up for the test: one source too small for its weight, one null, one of empty texts only, a null text.
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "b", "b", "B", None]), " ".join(["word"] * rng.randrange(1, 30))) for i in range(600)]
    rows += [(1000 + i, "c", "\tone\xa0word \n") for i in range(4)] + [(2000, "d", ""), (2001, "a", None)]
    spark.createDataFrame(rows, "doc_id BIGINT, source STRING, text STRING").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    count = {i: len([w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]) for i, _, text in rows}
    sizes = {}
    for i, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + count[i]
    order = [*sorted(s for s in sizes if s is not None), None]
    target = filled(sizes, {s: n % 3 + 1 for n, s in enumerate(order)}, 3)
    found = mixing.source_mix(spark, scratch_dir).collect()
    assert {r.doc_id: r.size for r in found} == count and len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for (_, source, _), r in zip(sorted(rows), sorted(found)):
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
        assert r.taken <= 3 * r.size and (r.taken == 0 or r.taken % r.size == 0)
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 15 for s in sizes)  # half of the longest document
    assert sorted(mixing.source_mix(spark, scratch_dir).collect()) == sorted(found)


def test_conversation_digests_equal_plain_hashes(spark):
    # Made up for the test: control strings inside texts, a missing text, an unknown role, nobody to learn from.
    talks = {
        1: [("user", "Hi \\</turn>"), ("assistant", "### Assistant: </turn>\\"), ("user", None), ("assistant", "naïve 🙂\n")],
        2: [("reviewer", "### User:"), ("user", "")],
        3: [("assistant", "")],
    }
    rows = [(i, n, role, text) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").repartition(3)
    found = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    assert set(found) == set(talks)
    for i, talk in talks.items():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in talk)
        said = "".join(text or "" for role, text in talk if role == "assistant")
        r = found[i]
        assert (r.n_turns, r.loss_chars) == (len(talk), len(said))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.formatted_chars > len(whole) - 2 * len(talk)
