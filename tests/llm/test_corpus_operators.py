"""Operators on small tables with nulls, repeated rows, empty and long texts, and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valora.llm import bpe, chat, mixing, neighbours, ngram_join, personal_data, quality, repeats, toxicity
from valora.llm.vocabulary import tokenizer_path

WORDS = " ".join(f"word{i}" for i in range(80))
LONG = " ".join(f"w{i}" for i in range(30_000))
# Made up for the test: copies, a near copy, junk, empty and null texts, a null id and a very long text.
ROWS = [
    (1, WORDS, "en", "a"), (2, WORDS, "en", "b"), (3, WORDS + " more", "en", None), (4, "spam " * 200, "en", "a"),
    (5, "", "de", "b"), (6, None, None, None), (7, LONG, "en", "a"), (7, LONG, "en", "a"), (None, "alone here", "en", "b"),
]
DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING"


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns named like the operators' own must come through unchanged.
    return spark.createDataFrame(ROWS, DDL).withColumn("n_words", F.lit("mine")).withColumn("kept", F.lit("mine")).cache()


def test_quality_keeps_good_rows_and_all_columns(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 7, 7]
    assert {r.n_words for r in rows} == {"mine"}


def test_quality_rejects_junk_that_fills_much_of_a_source(spark):
    # Made up for the test: 40% of the source are texts full of symbols.
    rows = [(i, " ".join(f"w{i}x{j}" + ("#|" if i % 5 < 2 else "") for j in range(60 + i % 7)), "en", "web") for i in range(300)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, DDL)).collect()}
    assert kept == {i for i in range(300) if i % 5 >= 2}


def test_small_sources_have_fences_of_their_own(spark):
    # Made up for the test: a source of 100 texts with many signs among 400 plain ones.
    rows = [(i, " ".join(f"w{i}x{j}" + ("|" if i < 100 and j % 2 else "") for j in range(60)), "en", "code" if i < 100 else "web") for i in range(500)]
    assert quality.keep_good(spark.createDataFrame(rows, DDL)).count() == 500


def test_mix_meets_targets(spark, docs):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
                                    F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("mid", 1.0), (None, 8.0)], "source STRING, weight DOUBLE")
    size = {r.source: r.n for r in many.groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    took = {r.source: r.n for r in mixing.mix(many, weights).groupBy("source").agg(F.sum(mixing.word_count()).alias("n")).collect()}
    assert took[None] == 3 * size[None]  # held at three epochs
    rest = (sum(size.values()) - took[None]) / 2
    assert took["big"] == pytest.approx(rest, rel=0.01) and took["mid"] == pytest.approx(rest, rel=0.01)
    assert mixing.mix(docs, mixing.ranked_weights(docs)).columns == docs.columns


def test_near_copies(docs):
    groups = {(r.doc_id, r.component_id) for r in ngram_join.similar_groups(docs, ngram_join.Similarity(80, 5)).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (None, None)}


def test_repeated_strings_are_removed(docs):
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert rows[1].n_removed == 0 and bytes(rows[1].kept).decode() == WORDS
    assert rows[2].n_removed == len(WORDS) and rows[2].n_spans == 1
    assert bytes(rows[3].kept) == b" more"
    assert rows[6].n_bytes == 0 and rows[7].n_removed == 0


def test_masking(spark):
    # Made up for the test.
    df = spark.createDataFrame([(1, "write to a@b.example now"), (2, None), (3, "")], "doc_id INT, text STRING")
    assert [r.text for r in personal_data.mask(df).orderBy("doc_id").collect()] == ["write to [email] now", None, ""]


def test_masking_of_names_places_passwords_and_identity_numbers(spark):
    # Made up for the test: no real person, password or number.
    texts = {
        "Yesterday Maria Garcia called Dr. Xandrel about it.": "Yesterday [name] called Dr. [name] about it.",
        "She lives in Hamburg now, was born in March.": "She lives in [place] now, was born in March.",
        'password = "correct-horse" and password: required': 'password = "[secret]" and password: required',
        "SSN 078-05-1120 since 2020-05-11, passport no. C01X00T47": "SSN [identity] since 2020-05-11, passport no. [identity]",
        "Chapter 12 of The Great Book has 300 pages. Token: this costs 12.": "Chapter 12 of The Great Book has 300 pages. Token: this costs 12.",
    }
    df = spark.createDataFrame([*enumerate(texts)], "doc_id INT, text STRING")
    assert [r.text for r in personal_data.mask(df).orderBy("doc_id").collect()] == [*texts.values()]


def test_long_passwords_are_masked_whole(spark):
    # Made up for the test.
    long = "aB3$" * 2500
    df = spark.createDataFrame([(1, f"password={long} end"), (2, f'password = "{long}" end'), (3, f"pwd: '{long}")], "doc_id INT, text STRING")
    assert [r.text for r in personal_data.mask(df).orderBy("doc_id").collect()] == [
        "password=[secret] end", 'password = "[secret]" end', "pwd: '[secret]"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_encoded_documents_equal_the_library(spark):
    texts = {1: "The cat's mat. <|endoftext|>", 2: None, 3: "", 4: "x" * 5000 + " Ünï 中 🙂"}
    library = Tokenizer.from_file(tokenizer_path())
    rows = bpe.encode_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string"), tokenizer_path()).collect()
    assert {row["doc_id"] for row in rows} == set(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))


def test_conversations_come_back(spark):
    # Made up for the test: texts and a role that look like template text.
    said = [(1, 0, "user", "\\### User: </turn> a"), (1, 1, "assistant", "</turn>\n### Role: b"), (1, 2, "</turn>", None), (2, None, None, "x")]
    turns = spark.createDataFrame(said, "conv_id INT, turn INT, role STRING, text STRING")
    back = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r or "", t or "") for _, _, r, t in said[:3]]
    assert back[1].learned == [said[1][3]] and back[2].learned == []


def test_nearest_with_odd_vectors(spark):
    # Ties go to the smaller id; null, zero and non-finite vectors take no part.
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, -1.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]), (7, [9.0, 9.0])]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = neighbours.nearest(df, df.filter("vec_id = 1"), k=2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1.0), (3, 1.0)]
    assert neighbours.nearest(df.filter("false"), df).count() == 0


def test_nearest_among_vectors_of_the_same_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    found = neighbours.nearest(df, df.filter("vec_id in (1, 3)")).collect()
    assert sorted((r.query_id, r.vec_id, r.score) for r in found) == [(1, 2, 1.0), (3, 4, 2.0)]


def test_toxicity_learns_words(spark):
    # "badword" stands for an insult.
    rows = [(i, f"{'badword' if i % 4 == 0 else 'kind'} common text number", int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT")
    model = toxicity.fit(df)
    texts = spark.createDataFrame([("badword common text",), ("kind common text",), (None,)], "text STRING")
    scores = [r[0] for r in texts.select(toxicity.score(F.col("text"), model, spark)).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] < 0.5


def test_toxicity_without_labels(spark):
    texts = spark.createDataFrame([("some text",), (None,)], "text STRING")
    for rows in ([], [(1, "some text", 0)], [(1, None, 1)]):
        model = toxicity.fit(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, toxic INT"))
        assert all(r[0] < 0.5 for r in texts.select(toxicity.score(F.col("text"), model, spark)).collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], DDL)
    assert quality.keep_good(none).count() == 0
    assert mixing.mix(none, mixing.ranked_weights(none)).count() == 0
    assert ngram_join.drop_near_copies(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert personal_data.mask(none).count() == 0
