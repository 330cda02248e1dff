"""All stages in a row: planted junk and copies go, personal data is masked, ids decode to the text."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import table_dir
from valora.llm.vocabulary import tokenizer_path


def test_whole_pipeline(spark, scratch_dir):
    stored = spark.read.parquet(os.path.join(table_dir("sf0.001"), "documents.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, table_dir("sf0.001")).select("doc_id").distinct().collect()}
    model = stored.filter(F.col("doc_id").isin(*kept)).orderBy(F.desc(F.length("text"))).first()
    # Made up for the test: a copy, an address in a good text, junk, no text.
    planted = {10**9: model.text, 10**9 + 1: " ".join(f"{w}{w[::-1]}" for w in model.text.split()) + " write to jo@example.org now",
               10**9 + 2: "#### $$$$ " * 200, 10**9 + 3: None}
    row = {c: getattr(model, c) for c in stored.columns}
    added = spark.createDataFrame([{**row, "doc_id": i, "text": text} for i, text in planted.items()], stored.schema)
    stored.unionByName(added).write.parquet(os.path.join(scratch_dir, "documents.parquet"))

    found = corpus_pipeline.run(spark, scratch_dir).collect()
    times = {}
    for r in found:
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
        assert "jo@example.org" not in r.decoded and len(r.ids) == r.n_tokens
    assert max(times.values()) <= 3
    assert not {10**9, 10**9 + 2, 10**9 + 3} & set(times)
    tokens = Tokenizer.from_file(tokenizer_path())
    for r in found[:50]:
        assert tokens.decode(list(r.ids), skip_special_tokens=False) == r.decoded


def test_empty_table(spark, scratch_dir):
    stored = spark.read.parquet(os.path.join(table_dir("sf0.001"), "documents.parquet"))
    stored.limit(0).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
