"""Resampling by likeness to a target, against plain counting."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from valora.llm import resampling

# Made up for the test: repeated lines, pairs across lines, capitals, signs, words beyond ASCII, short, empty and null texts.
TEXTS = [
    "The flat is bright.\nThe flat is large.\n\n \nTHE FLAT is bright.", "solve the equation, then check x2 = 4", None, "", "...\n!!",
    "Größe über alles 中文\nnaïve ÀB", *[f"line of text\nnumber {i} of many words" + " again" * i for i in range(30)], "one", "w " * 3000,
]
TARGET = ["Solve the equation\nfor x2", "check the equation", None]


def runs(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def expected(rows, target, share):
    def count(texts):
        return Counter(crc32(run.encode()) % 10_000 for text in texts for run in runs(text)[0])

    s, t = count(text for _, text in rows), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    found = []
    for doc_id, text in rows:
        features, words = runs(text)
        weight = sum(gain[crc32(f.encode()) % 10_000] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((row for row in found if row[5] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(able[: share * len(able) // 100], 1):
        row[4] = rank
    return found


@pytest.mark.parametrize("share", [25, 100])
def test_resampling_equals_plain_counting(spark, share):
    rows = [*enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, text, "mine") for i, text in rows], "doc_id BIGINT, text STRING, weight STRING").repartition(5)
    target = spark.createDataFrame([(text,) for text in TARGET], "text STRING")
    got = resampling.resample(docs, target, share).select("doc_id", "n_features", "weight", "score", "rank", "n_words").collect()
    assert sorted(map(list, got), key=lambda row: row[0]) == expected(rows, TARGET, share)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    ddl = "doc_id BIGINT, text STRING"
    long = "some words of a text " * 10
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None)], ddl)
    drawn = resampling.resample(docs, docs.filter("false"), 100).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3] and len(drawn) == 4
    assert resampling.resample(docs.filter("false"), docs).count() == 0


def test_lines_are_counted_with_their_borders():
    text = "a b\nc\n\nd e".encode()
    whole = Counter(resampling.feature_hashes(text))
    by_line = Counter(h for line in text.split(b"\n") for h in resampling.feature_hashes(line)) + Counter(resampling.border_hashes(text))
    assert whole == by_line and np.array([*whole.values()]).sum() == 9
