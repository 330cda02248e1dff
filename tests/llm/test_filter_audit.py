"""The audit of filter orders, against running the filters one after the other."""

import math
import re
from itertools import permutations

from valora.llm import filter_audit

PLAIN = " ".join(f"word{i}" for i in range(120))
# Made up for the test: each filter fails alone and with others; copies, a repeated row, null and empty texts.
ROWS = [
    (1, PLAIN, "en"), (2, PLAIN, "de"), (2, PLAIN, "de"), (3, PLAIN + " #", "en"), (4, "spam " * 150, "en"), (5, "SPAM | " * 90, None),
    (6, PLAIN.upper(), ""), (7, "short", "en"), (8, "short", "en"), (9, None, "de"), (10, "", "de"), (11, PLAIN, "en"), (12, "x" * 9000, "fr"),
]
LABELS = [(1, 1, 0), (2, 1, None), (4, 0, 1), (5, None, 1), (8, 0, 1), (8, 0, 1), (11, 1, 1), (99, 1, 1)]


def fails(doc_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
              re.search("[#$%&*|]", text), any((t or "") == text and i < doc_id for i, t, _ in rows)]
    return {name for name, bad in zip("ABCDE", failed) if bad}


def test_audit_equals_filtering_step_by_step(spark):
    docs = spark.createDataFrame([(*row, "mine") for row in ROWS], "doc_id BIGINT, text STRING, lang STRING, part STRING")
    labels = spark.createDataFrame(LABELS, "doc_id BIGINT, quality INT, toxic INT")
    got = {tuple(row[:3]): tuple(row[3:]) for row in
           filter_audit.audit(filter_audit.failure_counts(docs, labels), "ABCDE").collect()}
    good, toxic = ({i for i, *marks in LABELS if marks[at] == 1} for at in (0, 1))
    expected = {}
    for part in {lang or "" for _, _, lang in ROWS}:
        known = [(doc_id, fails(doc_id, text, ROWS)) for doc_id, text, lang in ROWS if (lang or "") == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = known
            for step, name in enumerate(order, 1):
                gone = [i for i, failed in left if name in failed]
                left = [(i, failed) for i, failed in left if name not in failed]
                removals[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in failed for _, failed in known) - len(gone), sum(failed == {name} for _, failed in known),
                    len([i for i in gone if i in good]), len([i for i in gone if i in toxic])]
        for (of, order, step), counts in expected.items():
            if of == part:
                counts.append(removals[order[step - 1]])
    assert got == {key: tuple(counts) for key, counts in expected.items()}


def test_every_order_takes_one_edge_per_step():
    orders = filter_audit.edge_orders(4)
    for filters in range(4):
        assert sum(n for (state, _), n in orders.items() if state.bit_count() == filters) == math.factorial(4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id BIGINT, text STRING, lang STRING")
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    assert filter_audit.audit(filter_audit.failure_counts(docs, labels), "ABCDE").count() == 0
