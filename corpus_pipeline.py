"""From raw documents to token ids: quality, near copies, personal data, source mix, encoding.

Each stage reads what the one before it has written, so a failed run loses at
most one stage, and all but the last keep the columns of the documents.  Null
texts count as empty; an empty table passes through every stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm import bpe, mixing, ngram_join, personal_data, quality
from valora.llm.vocabulary import tokenizer_path
from valora.session import new_work_dir
from valora.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents within the quality fences of their language and source; each repeated row is judged on its own."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return ngram_join.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind in brackets."""
    return personal_data.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them, at most three times each."""
    return mixing.mix(docs, mixing.ranked_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens``, token ids and the text decoded from them, for every row of the mix."""
    encoded = bpe.encode_documents(docs, tokenizer_path(), keep=("doc_id", "source"))
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; every result is kept in the work folder."""
    docs = read_table(spark, folder, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(work, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
