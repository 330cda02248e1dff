"""Toxicity scores from compression distance.

Two zstandard dictionaries are made, one of windows typical of toxic text and
one of ordinary windows.  A window that the toxic dictionary shortens more than
the ordinary one speaks for toxicity; how strong such windows must be, and how
many are needed, is calibrated on labelled texts that neither dictionary has seen.

A window is one word in lower case, written with four bytes a letter: that way
its compressed length counts the phrases of the dictionary needed to spell it.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import BROADCAST_BYTES, checkpoint, serialised_bytes, text_or_empty
from valora.llm.vocabulary import PieceIds
from valora.sources.tables import read_table

# The classifier is fitted on at most this many labelled documents, those with the lowest hashes.
LABELLED_ROWS = 20_000
DICTIONARY_BYTES = 1 << 20
LEVEL = 17
# A toxic window occurs in this share of the toxic texts, and so many times as often as in ordinary ones.
TOXIC_SHARE, TOXIC_RATIO = 0.02, 20
# Windows sent to the driver for each dictionary: more do not fit into it.
WINDOWS = 60_000
WINDOW = r"[\p{L}]+"
GAINS = (5, 7, 9)
LONGEST = 100
# Windows, and pieces of text, whose gains one Python worker remembers.
REMEMBERED = 400_000

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


class WindowGains:
    """Bytes that the toxic dictionary saves against the ordinary one, for each window of a text."""

    def __init__(self, model: ToxicityModel):
        self.compressors = []
        for content in (model.ordinary, model.toxic):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=64, dict_size=len(content), write_content_size=False, write_dict_id=False)
            if shared:
                shared.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=shared, compression_params=settings))
        self.known: dict[str, int] = {}
        self.pieces = PieceIds(lambda missing: map(self.of_piece, missing), remembered=REMEMBERED)

    def of_window(self, window: str) -> int:
        wide = f" {window} ".encode("utf-32-le")
        ordinary, toxic = (len(c.compress(wide)) for c in self.compressors)
        return max(-100, min(100, ordinary - toxic))

    def of_piece(self, piece: str) -> bytes:
        gains = bytearray()
        for word in _LETTERS.findall(piece.lower()):
            for at in range(0, len(word), LONGEST):  # very long words are cut into several windows
                window = word[at : at + LONGEST]
                gain = self.known.get(window)
                if gain is None:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    gain = self.known[window] = self.of_window(window)
                gains.append(gain + 128)
        return bytes(gains)

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text: strongest gain, mean of the three strongest, and how many windows gain much."""
        rows = []
        for joined in self.pieces.of_texts(texts, b"".join):
            gains = np.frombuffer(joined, np.uint8).astype(np.int16) - 128
            top = np.partition(gains, len(gains) - 3)[-3:] if len(gains) > 3 else gains
            rows.append([max(top, default=0) / 10, top.mean() / 10 if len(top) else 0.0,
                         *[np.log1p((gains >= g).sum()) for g in GAINS], np.log1p(len(gains)) / 10])
        return np.array(rows, float).reshape(-1, 3 + len(GAINS))


@lru_cache(2)
def _loaded(name: str, model_of) -> WindowGains:
    return WindowGains(model_of.value)


def _evidence(text: Column, shared) -> Column:
    name = shared.value.name

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(_loaded(name, shared).evidence(texts.to_pylist()).tolist(), pa.list_(pa.float64()))

    return evidence(text)


def logistic(rows: np.ndarray, labels: np.ndarray, ridge: float = 0.01, steps: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression, the last one the intercept, by Newton's method."""
    x = np.column_stack([rows, np.ones(len(rows))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge * max(len(rows), 1) ** 0.5)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), x.T @ (labels - p) - penalty * w)
        w += change
        if np.abs(change).max() < 1e-6:
            break
    return w


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows with nulls take no part.

    Three quarters of the rows make the dictionaries, the rest calibrate the
    scores.  With rows of one class only, every score is the smoothed share of
    toxic rows; with no labelled row at all it is 0.25, so nothing counts as toxic.
    """
    sound = labelled.filter("text is not null and toxic in (0, 1)").select("doc_id", "text", "toxic")
    rows = checkpoint(sound.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(4))))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WINDOW), F.lit(0)))
    counted = checkpoint(
        rows.filter("_part > 0").select("toxic", F.explode(words).alias("window")).groupBy("window")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
        .filter("toxic + ordinary > 2"))
    n = rows.filter("_part > 0").agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic_rows, ordinary_rows = n[0] or 0, n[1] or 0
    marks = (F.col("toxic") >= max(3, TOXIC_SHARE * toxic_rows)) & (
        F.col("toxic") * max(ordinary_rows, 1) > TOXIC_RATIO * (F.col("ordinary") + 1) * max(toxic_rows, 1))

    def dictionary(windows: DataFrame, by: str) -> bytes:
        """The windows in ascending order of frequency: zstandard finds the last ones most cheaply."""
        best = windows.orderBy(F.desc(by), "window").limit(WINDOWS).collect()
        return " ".join(["", *[row["window"] for row in reversed(best)], ""]).encode("utf-32-le")[-DICTIONARY_BYTES:]

    model = ToxicityModel(dictionary(counted.filter(~marks), "ordinary"), dictionary(counted.filter(marks), "toxic"))
    shared = rows.sparkSession.sparkContext.broadcast(model)
    held = rows.filter("_part = 0").select("toxic", _evidence(F.col("text"), shared).alias("evidence")).collect()
    labels = np.array([row["toxic"] for row in held], float)
    evidence = np.array([row["evidence"] for row in held], float).reshape(len(held), 3 + len(GAINS))
    if len(set(labels.tolist())) == 2:
        weights = logistic(evidence, labels)
    else:
        share = (toxic_rows + 0.5) / (toxic_rows + ordinary_rows + 2)
        weights = np.array([0.0] * (3 + len(GAINS)) + [np.log(share / (1 - share))])
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights.tolist()))


def score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)
    name, weights = model.name, np.array(model.weights)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        evidence = _loaded(name, shared).evidence(texts.to_pylist())
        return pa.array(1 / (1 + np.exp(-(evidence @ weights[:-1] + weights[-1]))))

    return probability(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents; contradictory labels of a document are left out."""
    chosen = (labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_max")).filter("toxic = _max").drop("_max")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = checkpoint(chosen)
    small = serialised_bytes(chosen) <= BROADCAST_BYTES
    return docs.select("doc_id", "text").join(F.broadcast(chosen) if small else chosen, "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels, by checksum of the id, is never learnt from.

    Repeated rows are scored each on their own, and an empty table gives no rows.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = fit(labelled_sample(docs, labels))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         score(text_or_empty(), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
