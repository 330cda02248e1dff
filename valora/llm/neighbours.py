"""Nearest vectors by one-bit codes of randomly rotated vectors.

Every vector is centred, scaled to length one, rotated at random and kept as
the signs of its coordinates, with two correction scalars.  From the packed bits
a query's distance to each vector is estimated together with an error bound, and
only vectors that the bound cannot rule out are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.llm.common import checkpoint
from valora.sources.tables import read_table

SEED = 11
# Vectors are padded to this many bits; more bits, tighter bounds.
CODE_BITS = 256
# Width of the error bound in standard deviations.
BOUND = 4.0
# Vectors, and queries, that one task compares.
PART_ROWS = 16384
QUERY_ROWS = 8192
# Vectors that every search begins with.
FIRST_ROWS = 1024

FOUND_DDL = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


def rotation(bits: int, seed: int = SEED) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared.

    Vectors that are null, zero, or hold null or non-finite components are left
    out.  A repeated vec_id counts once,
    with the smallest of its vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = doubles.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite) \
        .filter(F.exists("embedding", lambda x: x != 0))
    return sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centre(vectors: DataFrame, width: int) -> np.ndarray:
    """Mean vector; each task sends one row of sums."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(width), 0
        for batch in batches:
            total += _matrix(batch.column(0), width).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"total": [total.tolist()], "n": [n]})

    parts = vectors.select("embedding").mapInArrow(sums, "total ARRAY<DOUBLE>, n BIGINT")
    whole = parts.agg(*[F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(width)], F.sum("n").alias("n")).first()
    return np.array(whole[:-1], float) / max(whole["n"] or 0, 1) if whole["n"] else np.zeros(width)


class Coder:
    """Turns vectors into packed signs and correction scalars, and bounds distances from them."""

    def __init__(self, centre: np.ndarray, bits: int = CODE_BITS, seed: int = SEED):
        self.centre = centre
        self.bits = max(bits, -(-len(centre) // 8) * 8)
        self.turn = rotation(self.bits, seed)[: len(centre)]

    def turned(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lengths from the centre, and rotated directions."""
        moved = vectors - self.centre
        norms = np.linalg.norm(moved, axis=1)
        return norms, (moved / np.maximum(norms, 1e-300)[:, None]) @ self.turn

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, lengths, and the inner product of each direction with its own code."""
        norms, directions = self.turned(vectors)
        return np.packbits(directions > 0, axis=1), norms, np.abs(directions).sum(axis=1) / np.sqrt(self.bits)

    def bounds(self, codes: np.ndarray, norms: np.ndarray, overlaps: np.ndarray,
               queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of squared distances, a row per query."""
        # Single precision is enough for bounds; the slack covers its rounding.
        signs = np.unpackbits(codes, axis=1, count=self.bits).astype("f4") * 2 - 1
        lengths, directions = self.turned(queries)
        overlap, norms = np.maximum(overlaps, 1e-9), norms.astype("f4")
        lengths = lengths[:, None].astype("f4")
        cosine = (directions.astype("f4") @ signs.T) * (1 / (overlap * np.sqrt(self.bits))).astype("f4")
        error = (BOUND * np.sqrt(np.maximum(1 - overlap**2, 0)) / overlap / np.sqrt(self.bits - 1)).astype("f4")
        squares = lengths**2 + norms**2
        scale = 2 * lengths * norms
        middle = squares - scale * cosine
        slack = scale * error + np.float32(1e-5) * squares
        return middle - slack, middle + slack


class Search:
    """The ``k`` nearest vectors found so far to each of some queries."""

    def __init__(self, coder: Coder, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.coder, self.ids, self.vectors, self.k = coder, ids, vectors, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0))] * len(ids)

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look among more vectors; those that the bounds rule out are not compared exactly."""
        if len(ids) > FIRST_ROWS and not any(len(known) for known, _ in self.found):
            # A few vectors give a limit that rules out most others.
            self.compare(ids[:FIRST_ROWS], vectors[:FIRST_ROWS])
            ids, vectors = ids[FIRST_ROWS:], vectors[FIRST_ROWS:]
        codes, norms, overlaps = self.coder.encode(vectors)
        for at in range(0, len(self.ids), 256):
            low, high = self.coder.bounds(codes, norms, overlaps, self.vectors[at : at + 256])
            reach = np.full(len(high), np.inf)
            if len(ids) > self.k and any(len(known) < self.k for known, _ in self.found[at : at + 256]):
                high[self.ids[at : at + 256, None] == ids] = np.inf
                reach = np.partition(high, self.k - 1, axis=1)[:, self.k - 1]
            for q, query in enumerate(self.vectors[at : at + 256]):
                known, scores = self.found[at + q]
                left = np.flatnonzero(low[q] <= (min(reach[q], scores[-1] ** 2) if len(known) == self.k else reach[q]))
                left = left[ids[left] != self.ids[at + q]]
                if len(left):
                    known = np.concatenate([known, ids[left]])
                    scores = np.concatenate([scores, np.sqrt(((vectors[left] - query) ** 2).sum(axis=1))])
                    best = np.lexsort((known, scores))[: self.k]
                    self.found[at + q] = known[best], scores[best]

    def rows(self) -> pa.RecordBatch:
        columns = np.repeat(self.ids, [len(known) for known, _ in self.found]), *map(np.concatenate, zip(*self.found))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, by Euclidean distance, itself apart.

    Both have ``vec_id`` and ``embedding``.  Groups of queries meet parts of the
    vectors; of each pair at most ``k`` rows per query go on.  Ties go to the
    smaller vec_id.  A query is compared with the vectors of its own length.  An
    empty table gives an empty result.
    """
    vectors, queries = checkpoint(usable(vectors)), checkpoint(usable(queries))
    size = F.size("embedding")
    widths = sorted(row[0] for row in queries.select(size).distinct().collect())
    found = vectors.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    for width in widths:
        found = found.union(_nearest_of_width(vectors.filter(size == width), queries.filter(size == width), width, k))
    return found


def _nearest_of_width(vectors: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    coder = Coder(_centre(vectors, width))
    parts, groups = -(-vectors.count() // PART_ROWS) or 1, -(-queries.count() // QUERY_ROWS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads, cell by cell, first the queries and then the vectors."""
        cell, asked, current = -1, [], None
        for batch in batches:
            cells, kinds, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            rows = _matrix(batch.column(3), width)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(ids)]):
                if start < stop and cells[start] != cell:
                    if current:
                        yield current.rows()
                    cell, asked, current = cells[start], [], None
                if start < stop and not kinds[start]:
                    asked.append((ids[start:stop], rows[start:stop]))
                elif start < stop and asked:
                    current = current or Search(coder, *map(np.concatenate, zip(*asked)), k)
                    current.compare(ids[start:stop], rows[start:stop])
        if current:
            yield current.rows()

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    asked = queries.select(every(parts).alias("part"), dealt(groups).alias("group"), F.lit(False).alias("stored"), "vec_id", "embedding")
    stored = vectors.select(dealt(parts).alias("part"), every(groups).alias("group"), F.lit(True).alias("stored"), "vec_id", "embedding")
    cells = asked.union(stored).select((F.col("part") * groups + F.col("group")).alias("cell"), "stored", "vec_id", "embedding")
    found = cells.repartitionById(parts * groups, F.col("cell")).sortWithinPartitions("cell", "stored").mapInArrow(search, FOUND_DDL)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of each one whose vec_id is divisible by ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % every == 0))
