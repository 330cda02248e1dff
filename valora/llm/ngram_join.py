"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

Similar sets differ in few n-grams.  The n-grams are hashed into more segments
than that, so at least one segment of two similar sets is equal, or nearly so.
How many segments there are, and how many of them are also indexed with each
n-gram left out, depends on the size of the sets and is chosen by cost.  Sets
that share a segment are candidates.  A small parity sketch rules most of them
out; the others are compared exactly.

Documents with equal sets count as one throughout.  Candidates that are already
connected are not compared again, so a large group of near copies takes about as
many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import BROADCAST_BYTES, checkpoint, serialised_bytes
from valora.llm.components import connected
from valora.sources.tables import read_table

SKETCH_BITS = 512
# Cost of a candidate pair, in index entries.
PAIR_COST = 200
# Segments with fewer n-grams are not indexed: too many unrelated sets would share them.
LEAST_SEGMENT = 2
MIX = np.uint64(0x9E3779B97F4A7C15)
# Texts indexed together hold about so many n-grams.
TOGETHER = 1_000_000
# Index entries that are unpacked and sorted together.
SORTED = 250_000


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = values + np.uint64((salt * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Where a sorted array begins and where its value changes."""
    first = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    return first


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct ``n``-word runs of each text, one text at a time.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    A text of fewer words has its whole sequence as one run; without words, none.
    """
    for text in texts:
        found = (text.as_py() or "").encode().lower().split()
        words = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, found)), np.uint64)
        size = min(n, len(words))
        runs = np.full(max(len(words) - size + 1, 0) if size else 0, size, np.uint64)
        for i in range(size):
            runs = mixed(runs * MIX + words[i : len(words) - size + 1 + i])
        runs.sort()
        yield runs[_changes(runs)]


@dataclass(frozen=True)
class Similarity:
    """Least Jaccard similarity, in percent, of sets of ``n``-word runs."""

    percent: int
    n: int

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return len(a) > 0 and 100 * shared >= self.percent * (len(a) + len(b) - shared)

    def most_different(self, a, b):
        """How many n-grams may be in only one of two similar sets of sizes ``a`` and ``b``."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def band(self, size: int) -> int:
        """Similar sets are in the same or in neighbouring bands of sizes."""
        return next(b for b in range(size + 1) if self.largest(b) >= size)

    def largest(self, band: int) -> int:
        return _largest(self.percent, band)

    def segments(self, band: int) -> tuple[int, int]:
        return _allocate(self, band)


@lru_cache(None)
def _largest(percent: int, band: int) -> int:
    return 1 if band == 0 else 100 * (_largest(percent, band - 1) + 1) // percent


@lru_cache(None)
def _band(like: Similarity, size: int) -> int:
    return like.band(size)


@lru_cache(None)
def _allocate(like: Similarity, band: int) -> tuple[int, int]:
    """How many segments there are, and how many of them have one-deletion entries.

    An equal segment rules out no difference, one equal up to a deletion rules
    out one, so their weights of 1 and 2 must exceed the largest difference.
    """
    size = like.largest(band)
    differ = int(like.most_different(size, size))
    best = None
    for n in range(differ // 2 + 1, differ + 2):
        deletions, mean = differ + 1 - n, size / n
        cost = n + deletions * mean + PAIR_COST * n * np.exp(-mean)
        if best is None or cost < best[0]:
            best = cost, n, deletions
    _, n, deletions = best
    # Some more, as the smallest segments are not indexed.
    mean = size / n
    small = n * (1 + mean) * np.exp(-mean) if differ else 0
    return int(n + small + 2 * small**0.5), deletions


def index_entries(grams: np.ndarray, like: Similarity) -> np.ndarray:
    """Hashes such that two similar sets have one in common.

    A set goes into the index of its own band of sizes and of the next one.  Where
    too few of its segments can be indexed, it is also split by other hashes,
    until one split suffices; of two sets, the one that needs fewer splits
    finds the other.
    """
    entries = []
    own = _band(like, len(grams))
    base = mixed(grams, 0)
    for band in (own, own + 1):
        n, deletions = like.segments(band)
        # The largest set of this band that can still be similar to this one.
        differ = like.most_different(len(grams), min(100 * len(grams) // like.percent, like.largest(band)))
        for split in range(64):
            spread = mixed(grams, split + 1)
            segment = (spread % np.uint64(n)).astype(np.int64)
            order = np.argsort(segment, kind="stable")
            segment = segment[order]
            starts = np.flatnonzero(_changes(segment))
            sizes = np.append(starts[1:], len(grams)) - starts
            places = segment[starts]
            sums = np.add.reduceat(base[order], starts)
            salt = (places + (band * 64 + split) * 1_000_003).astype(np.uint64) * MIX
            least = min(LEAST_SEGMENT, len(grams)) if split < 8 else 1
            whole = sizes >= least
            entries.append(mixed(sums[whole] ^ salt[whole]))
            weight = int(whole.sum())
            fuzzy = np.repeat((places < deletions) & (sizes > least), sizes)
            if fuzzy.any():
                left_out = np.repeat(sums, sizes)[fuzzy] - base[order][fuzzy]
                entries.append(mixed(left_out ^ np.repeat(salt, sizes)[fuzzy]))
                weight += int(((places < deletions) & (sizes > least)).sum())
            if weight > differ:
                break
        else:
            # Tiny sets that no split separates: every n-gram on its own.
            entries.append(mixed(grams, 999 + band))
    return np.unique(np.concatenate(entries))


def parity(grams: np.ndarray) -> bytes:
    """A bit per bucket: whether it holds an odd number of n-grams.  Differing bits never exceed differing n-grams."""
    counts = np.bincount((mixed(grams, 77) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).tobytes()


def fingerprint(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63


PROFILE = "node BIGINT, n_grams BIGINT, parity BINARY"


def profiles(docs: DataFrame, like: Similarity) -> DataFrame:
    """``docs`` with ``text`` replaced by ``profile``: fingerprint (null for an empty set), size and sketch of its set."""

    @F.arrow_udf(f"struct<{PROFILE.replace(' BIGINT', ': bigint').replace(' BINARY', ': binary')}>")
    def profile(texts: pa.Array) -> pa.Array:
        rows = [(fingerprint(s) if len(s) else None, len(s), parity(s)) for s in ngram_sets(texts, like.n)]
        nodes, sizes, sketches = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                                          ["node", "n_grams", "parity"])

    return docs.withColumn("profile", profile("text")).drop("text")


def common_entries(nodes: bytes, counts: bytes, entries: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their sets, for the entries that at least two different sets have.

    ``entries`` holds six bytes each, ``counts`` says how many of them belong to each of ``nodes``.  They stay
    packed; only entries that begin alike are unpacked and sorted together, about ``SORTED`` at a time.
    """
    packed = np.frombuffer(entries, np.uint8).reshape(-1, 6)
    begin = np.frombuffer(entries, "<u2")[::3]
    fingerprints, ends = np.frombuffer(nodes, "<i8"), np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)
    slices = min(len(packed) // SORTED + 1, (1 << 16) - 1)
    seen = np.empty(0, np.uint64)
    for s in range(slices):
        chosen = np.flatnonzero(begin % np.uint16(slices) == s)
        if not len(chosen):
            continue
        keys = np.zeros((len(chosen), 8), np.uint8)
        keys[:, 2:] = packed[chosen]
        keys, owners = keys.view("<u8").ravel(), fingerprints[np.searchsorted(ends, chosen, side="right")]
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        fresh = _changes(keys) | _changes(owners)
        keys, owners = keys[fresh], owners[fresh]
        starts = np.flatnonzero(_changes(keys))
        sizes = np.append(starts[1:], len(keys)) - starts
        # Many segments are shared by the very same sets; one bucket is enough for these.
        whose = np.add.reduceat(mixed(owners.view(np.uint64)), starts)
        several = np.flatnonzero(sizes > 1)
        new, first = np.unique(whose[several], return_index=True)
        unseen = ~np.isin(new, seen)
        seen = np.append(seen, new[unseen])
        kept = np.zeros(len(starts), bool)
        kept[several[first[unseen]]] = True
        yield np.repeat(whose.view(np.int64)[kept], sizes[kept]), owners[np.repeat(kept, sizes)]


def shared_segments(docs: DataFrame, like: Similarity) -> DataFrame:
    """``bucket`` and ``node`` for all index entries that at least two different sets have.

    Entries travel packed: six bytes each, under the fingerprint of their set.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed_rows(found: dict[int, np.ndarray]) -> pa.RecordBatch:
        """One row per part that the entries of these sets belong to."""
        nodes, keys = np.fromiter(found, np.int64, len(found)), np.concatenate([*found.values()])
        owner = np.repeat(np.arange(len(nodes)), list(map(len, found.values())))
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        keys, owner, part = keys[order], owner[order], part[order]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        rows = []
        for p in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
            own, counts = np.unique(owner[cuts[p] : cuts[p + 1]], return_counts=True)
            short = keys[cuts[p] : cuts[p + 1]].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]
            rows.append((p, nodes[own].tobytes(), counts.astype("<u4").tobytes(), short.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["part", "nodes", "counts", "entries"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for grams in ngram_sets(batch.column(0), like.n):
                if len(grams) and (node := fingerprint(grams)) not in found:
                    found[node] = index_entries(grams, like)
                    size += len(found[node])
                    if size > TOGETHER:
                        yield packed_rows(found)
                        found, size = {}, 0
        if found:
            yield packed_rows(found)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bytearray(), bytearray(), bytearray()
        for batch in batches:
            for row in zip(*batch.columns[1:]):
                for kept, value in zip(held, row):
                    kept += value.as_buffer()
        for bucket, node in common_entries(*held):
            for at in range(0, len(bucket), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + (1 << 16)]) for c in (bucket, node)], ["bucket", "node"])

    packed = docs.select("text").mapInArrow(entries, "part INT, nodes BINARY, counts BINARY, entries BINARY")
    # By number and not by hash, so that no task holds several parts.
    return packed.repartitionById(parts, "part").mapInArrow(groups, "bucket BIGINT, node BIGINT").distinct()


def candidates(buckets: DataFrame, nodes: DataFrame, like: Similarity, spanning: bool) -> DataFrame:
    """Pairs (a, b) of sets in a common bucket that the sketches do not rule out and ``root`` does not connect.

    With ``spanning``, only as many pairs as connect the sets of a task.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root: dict[int, int] = {}
        found: set[tuple[int, int]] = set()

        def top(node: int) -> int:
            while (above := root.get(node, node)) != node:
                root[node] = root.get(above, above)
                node = above
            return node

        def compare(ids: np.ndarray, roots: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> None:
            labels = np.array([top(r) for r in roots.tolist()])
            for i in range(1, len(ids)):
                others = np.flatnonzero(labels[:i] != labels[i])
                if not len(others):
                    continue
                differ = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1)
                small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                near = others[(differ <= like.most_different(small, large)) & (100 * small >= like.percent * large)]
                if spanning:
                    _, first = np.unique(labels[near], return_index=True)
                    near = near[first]
                for j in near.tolist():
                    found.add((min(int(ids[i]), int(ids[j])), max(int(ids[i]), int(ids[j]))))
                    if spanning:
                        old, new = labels[i], labels[j]
                        root[int(old)] = int(new)
                        labels[labels == old] = new

        held: list[tuple[np.ndarray, ...]] = []
        last = None
        for batch in batches:
            bucket = batch.column(0).to_numpy()
            columns = [batch.column(c).to_numpy() for c in (1, 2, 3)]
            sketches = np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint64).reshape(len(bucket), -1)
            starts = np.flatnonzero(_changes(bucket)).tolist()
            for a, b in zip(starts, [*starts[1:], len(bucket)]):
                if bucket[a] != last and held:
                    compare(*(np.concatenate(c) for c in zip(*held)))
                    held = []
                last = bucket[a]
                held.append((*(c[a:b] for c in columns), sketches[a:b]))
        if held:
            compare(*(np.concatenate(c) for c in zip(*held)))
        rows = list(found)
        for at in range(0, len(rows), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[at : at + (1 << 16)])], ["a", "b"])

    known = buckets.join(nodes, "node").select("bucket", "node", "root", "n_grams", "parity")
    return known.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(pairs, "a BIGINT, b BIGINT").distinct()


def verified(pairs: DataFrame, texts: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose texts (``node``, ``text``) are similar."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(like.similar, ngram_sets(a, like.n), ngram_sets(b, like.n)), pa.bool_())

    both = pairs
    for end in ("a", "b"):
        both = both.join(texts.select(F.col("node").alias(end), F.col("text").alias(f"text_{end}")), end)
    return both.filter(similar("text_a", "text_b")).select("a", "b")


def similar_groups(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``n_grams`` and ``component_id`` (the smallest doc_id reachable over similar pairs).

    One row per row of ``docs``.  A document without words is similar to nothing.
    """
    docs = docs.select("doc_id", "text")
    known = checkpoint(profiles(docs, like).select("doc_id", "profile.*"))
    buckets = checkpoint(shared_segments(docs, like))
    members = buckets.select("node").distinct()
    nodes = checkpoint(known.filter("node is not null").groupBy("node")
                       .agg(F.min("doc_id").alias("doc_id"), F.first("n_grams").alias("n_grams"), F.first("parity").alias("parity"))
                       .join(members, "node", "left_semi").withColumn("root", F.col("node")))
    links, tested, texts = None, None, None
    for spanning in (True, False):
        pairs = candidates(buckets, nodes, like, spanning)
        pairs = checkpoint(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        if pairs.isEmpty():
            break
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = nodes.select("node", "doc_id").join(ends, "node", "left_semi")
        # Rows may share a doc_id; the fingerprint tells which text is meant.
        wanted = checkpoint(wanted.withColumnRenamed("node", "_node"))
        found = docs.join(F.broadcast(wanted) if serialised_bytes(wanted) <= BROADCAST_BYTES else wanted, "doc_id")
        found = checkpoint(found)
        texts = checkpoint(profiles(found.withColumn("_text", F.col("text")), like).filter("profile.node = _node")
                           .select(F.col("_node").alias("node"), F.col("_text").alias("text")).dropDuplicates(["node"]))
        similar = checkpoint(verified(pairs, texts, like))
        links = similar if links is None else links.union(similar)
        tested = pairs
        roots = connected(links)
        nodes = checkpoint(nodes.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = known.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("_lowest"))
    grouped = lowest.join(nodes.select("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    joined = grouped.filter("node != root").select("root").distinct()
    # Only sets with links need the smallest doc_id of their component.
    component = grouped.join(joined, "root", "left_semi").groupBy("root").agg(F.min("_lowest").alias("_smallest"))
    named = grouped.join(component, "root", "left").select("node", F.coalesce("_smallest", "_lowest").alias("component_id"))
    return known.join(named, "node", "left").select("doc_id", "n_grams", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, like: Similarity = Similarity(80, 5)) -> DataFrame:
    """``docs`` without the documents that belong to a group and do not have its smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    extra = checkpoint(similar_groups(docs, like).filter("doc_id != component_id").select("doc_id").distinct())
    return docs.join(F.broadcast(extra) if serialised_bytes(extra) <= BROADCAST_BYTES else extra, "doc_id", "left_anti")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of at least 0.85 between sets of four-word runs."""
    groups = similar_groups(read_table(spark, folder, "documents"), Similarity(85, 4))
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")
