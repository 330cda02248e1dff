"""The token store, against encoding each text with the tokenizers library."""

import os
import random
import zlib
from struct import pack

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from valora.llm import token_store, vocabulary
from valora.llm.vocabulary import tokenizer_path


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_stored_documents_equal_the_library(spark, scratch_dir):
    texts = [None, "", *[f"text {i} of some words, and numbers like {i * i}" for i in range(60)], "long " * 20_000]
    spark.createDataFrame([*enumerate(texts)], "doc_id BIGINT, text STRING").repartition(4).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    library, start, expected = Tokenizer.from_file(tokenizer_path()), 0, []
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    found = token_store.stored_tokens(spark, scratch_dir).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, found)) == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_columns_equal_single_texts(monkeypatch):
    # Made up for the test: white space of every kind, nulls, and texts on both sides of a cut.
    draw = random.Random(1)
    texts = [None, "", " ", *["".join(draw.choices("aB'. \t\n\x85\xa0 　​ éÉ1", k=draw.randrange(40))) for _ in range(500)], "x" * 90 + " y", None]
    monkeypatch.setattr(vocabulary, "COLUMN_BYTES", 50)
    own = token_store.id_bytes(vocabulary.tokenizer_path())
    for some in (texts, [*texts, "a\x1cb \x1f c"], [], [None]):
        assert [ids.tobytes() for ids in own.of_column(pa.array(some, pa.string()))] == own.of_texts(some, b"".join)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_a_word_is_remembered_once():
    own = token_store.id_bytes.__wrapped__(vocabulary.tokenizer_path())
    list(own.of_column(pa.array(["Word, word. WORD!", "word wörd WÖRD... (x)"])))
    assert own.known.keys() == {"word", "wörd", "", ",", ".", "!", "...", "(x)"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary folder")
def test_columns_of_odd_letters_equal_the_library():
    # Made up for the test: letters whose lower case is longer or in another block, marks, contractions and reserved names.
    draw = random.Random(2)
    letters = "aAbsStT'’.,<|>#_9½ \nÉéİıŠßẞΣσς\u0301\u212aÅȺɏƁ中я"
    texts = ["".join(draw.choices(letters, k=draw.randrange(30))) for _ in range(5000)]
    texts += ["<|endoftext|>", "a<|ENDOFTEXT|> <|endoftext|>.", "word<|startoftext|>", "it's 'tis I'LL."]
    library = Tokenizer.from_file(tokenizer_path())
    expected = [one.ids for one in library.encode_batch(texts, add_special_tokens=False)]
    found = token_store.id_bytes(tokenizer_path()).of_column(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in found] == expected
