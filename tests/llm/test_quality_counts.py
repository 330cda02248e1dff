"""Quality counts against plain loops."""

import random
import re

from valora.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_loops(spark):
    # Made up for the test: repeated lines and windows, signs, blank lines, null and empty texts.
    rng = random.Random(6)
    texts = [None, "", " \n\t", "a b c a b c", *("".join(rng.choices(["a ", "b ", "c#", " ", "\n", "é\t", "中", "a b c\n"], k=rng.randrange(60))) for _ in range(150))]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id INT, text STRING")
    found = quality.measure(df).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: counts(text) for i, text in enumerate(texts)}
