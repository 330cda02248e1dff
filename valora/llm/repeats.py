"""Removing long strings that occur earlier in the corpus.

A string of LENGTH bytes is repeated if it also starts earlier: in a document
with a smaller doc_id, or earlier in its own.  Consecutive strings that have the
same short piece of lowest hash travel together as one fragment, and equal
strings always have the same lowest hash.  So fragments whose hash occurs once
need no comparison, and the others meet by their hash, where a suffix array
brings equal strings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import checkpoint, text_or_empty
from valora.llm.ngram_join import mixed
from valora.llm.suffixes import shares_prefix, suffix_array
from valora.sources.tables import read_table

LENGTH = 100
PIECE = 32
# Fragments sorted together; all fragments of a hash are.
BLOCK_BYTES = 2 << 20
# Above so many fragments of one hash, their strings are spread by their own hashes instead.
HOT_FRAGMENTS = 20_000
GROUP_BYTES = 8 << 20


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of the ``size`` values from each place; shorter at the end."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[: len(values) - step], values[step:])
        done += step
    return values


def fragments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings that have their lowest hash in the same place: text number, first start, last start, hash."""
    stream = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    if len(stream) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes, span, factor = stream.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while span < PIECE:  # a piece twice as long from two neighbours
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % 2**64, 2 * span
    hashes = mixed(hashes)
    # The low bits hold the place, so the lowest value tells which piece it is, the leftmost of equal ones.
    # As many bits for any but a huge stream, so that equal strings agree everywhere.
    low = np.uint64(max(26, len(stream).bit_length()))
    lowest = _sliding((hashes >> low << low) + np.arange(len(hashes), dtype=np.uint64), LENGTH - PIECE + 1, np.minimum)
    inside = np.repeat(ends, sizes)[: len(lowest)] - np.arange(len(lowest)) >= LENGTH
    places = np.flatnonzero(inside)
    if not len(places):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    chosen = lowest[places] & ((np.uint64(1) << low) - np.uint64(1))
    first = np.ones(len(places), bool)
    first[1:] = (chosen[1:] != chosen[:-1]) | (places[1:] != places[:-1] + 1)
    starts = np.flatnonzero(first)
    begin, finish = places[starts], places[np.append(starts[1:], len(places)) - 1]
    owner = np.searchsorted(ends, begin, side="right")
    offset = (ends - sizes)[owner]
    return owner, begin - offset, finish - offset, hashes[chosen[starts]]


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of up to GROUP_BYTES of text, the last column."""
    for batch in batches:
        sizes = np.cumsum(np.append(0, [len(t) for t in batch.column(batch.num_columns - 1).to_pylist()]))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(sizes, sizes[at] + GROUP_BYTES, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def repeated_fragments(docs: DataFrame) -> DataFrame:
    """Per document (``doc``, ``content``): numbers of its fragments whose hash occurs again, negative minus one if very often."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_groups(batches):
            owner, _, _, keys = fragments(batch.column(2).to_pylist())
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            owner, number, keys, part = owner[order], number[order], keys[order], part[order]
            cuts = np.searchsorted(part, np.arange(parts + 1))
            docs_, contents = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = []
            for p in range(parts):
                if (a := cuts[p]) < (b := cuts[p + 1]):
                    own, counts = np.unique(owner[a:b], return_counts=True)
                    short = keys[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]
                    rows.append((p, docs_[own].tobytes(), contents[own].tobytes(), counts.astype("<u4").tobytes(),
                                 number[a:b].astype("<u4").tobytes(), short.tobytes()))
            if rows:
                kinds = [pa.int32(), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["part", "docs", "contents", "counts", "numbers", "entries"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list] = {}
        for batch in batches:
            for part, docs_, contents, counts, numbers, packed in zip(*(c.to_pylist() for c in batch.columns)):
                keys = np.zeros((len(packed) // 6, 8), np.uint8)
                keys[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
                each = np.frombuffer(counts, "<u4")
                by_part.setdefault(part, []).append((keys.view("<u8").ravel(), np.frombuffer(numbers, "<u4"), docs_, contents, each))
        for rows in by_part.values():
            keys = np.concatenate([r[0] for r in rows])
            order = np.argsort(keys)
            ordered = keys[order]
            starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
            often = np.zeros(len(keys), np.int64)
            often[order] = np.repeat(np.append(starts[1:], len(keys)) - starts, np.append(starts[1:], len(keys)) - starts)
            at = 0
            for own, numbers, docs_, contents, each in rows:
                count = often[at : at + len(own)]
                at += len(own)
                signed = np.where(count > HOT_FRAGMENTS, -1 - numbers.astype(np.int64), numbers)
                ends = np.cumsum(each)
                kept = [s[c > 1].tolist() for s, c in zip(np.split(signed, ends[:-1]), np.split(count, ends[:-1]))]
                full = [i for i, k in enumerate(kept) if k]
                if full:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.frombuffer(docs_, "<i8")[full]), pa.array(np.frombuffer(contents, "<i8")[full]),
                         pa.array([kept[i] for i in full], pa.list_(pa.int64()))], ["doc", "content", "numbers"])

    packed = docs.mapInArrow(send, "part INT, docs BINARY, contents BINARY, counts BINARY, numbers BINARY, entries BINARY")
    found = packed.repartition(parts, "part").mapInArrow(meet, "doc BIGINT, content BIGINT, numbers ARRAY<BIGINT>")
    return found.groupBy("doc", "content").agg(F.flatten(F.collect_list("numbers")).alias("numbers"))


FRAGMENT_DDL = "hash BIGINT, doc BIGINT, content BIGINT, start BIGINT, last BIGINT, bytes BINARY"


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments to compare (doc, content, numbers, raw).

    Of equal ones only the earliest keeps its bytes.  The others are known to be
    repeats and meet nobody, so they are spread by their place instead of their hash.
    """
    for batch in _in_groups(batches):
        texts = batch.column(3).to_pylist()
        owner, first, last, keys = fragments(texts)
        begins = np.searchsorted(owner, np.arange(len(texts)))
        seen: dict[bytes, int] = {}
        rows: list[list] = []
        for i, (doc, content, numbers) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3)))):
            for number in sorted(numbers, key=lambda n: n if n >= 0 else -1 - n):
                at = begins[i] + (number if number >= 0 else -1 - number)
                start, upto, key = int(first[at]), int(last[at]), int(keys[at])
                pieces = [(key, start, upto)] if number >= 0 else [
                    (xxhash.xxh3_64_intdigest(texts[i][s : s + LENGTH]), s, s) for s in range(start, upto + 1)]
                for key, start, upto in pieces:
                    part = texts[i][start : upto + LENGTH]
                    row = [key - 2**63, doc, content, start, upto, part]
                    known = seen.setdefault(part, len(rows))
                    if known < len(rows) and rows[known][1:4] != row[1:4]:
                        later = row if rows[known][1:4] < row[1:4] else rows[known]
                        if later is not row:
                            seen[part] = len(rows)
                        later[0], later[5] = hash(tuple(later[1:4])), None
                    rows.append(row)
        for at in range(0, len(rows), 1 << 14):
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + (1 << 14)]), kinds)],
                                             ["hash", "doc", "content", "start", "last", "bytes"])


def _later_strings(rows: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
    """Runs of starts (doc, content, first, last) whose strings occur earlier among ``rows``."""
    text = np.frombuffer(b"\xfe".join([r[4] for r in rows]) + b"\xfe", np.uint8) + np.uint8(1)  # UTF-8 has neither fe nor ff
    docs, contents, starts = (np.array([r[i] for r in rows], np.int64) for i in range(3))
    sizes = np.fromiter((len(r[4]) for r in rows), np.int64, len(rows)) + 1
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), sizes)
    inside = np.arange(len(text)) - begin[owner]
    order = suffix_array(text, LENGTH + 4)
    order = order[inside[order] + LENGTH < sizes[owner[order]]]
    same = shares_prefix(text, order, LENGTH)
    group = np.cumsum(~same)
    shared = same | np.append(same[1:], False)
    places, group = order[shared], group[shared]
    own = owner[places]
    doc, content, start = docs[own], contents[own], starts[own] + inside[places]
    order = np.lexsort((start, content, doc, group))
    group, doc, content, start = group[order], doc[order], content[order], start[order]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    head = np.repeat(heads, np.append(heads[1:], len(group)) - heads)
    later = (doc != doc[head]) | (content != content[head]) | (start != start[head])
    doc, content, start = doc[later], content[later], start[later]
    order = np.lexsort((start, content, doc))
    doc, content, start = doc[order], content[order], start[order]
    breaks = np.ones(len(doc), bool)
    breaks[1:] = (doc[1:] != doc[:-1]) | (content[1:] != content[:-1]) | (start[1:] > start[:-1] + 1)
    heads = np.flatnonzero(breaks)
    tails = np.append(heads[1:], len(doc)) - 1 if len(heads) else heads
    yield from zip(doc[heads].tolist(), content[heads].tolist(), start[heads].tolist(), start[tails].tolist())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs of starts among fragments sorted by hash."""

    def sent(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc", "content", "first", "last"])

    held: dict[bytes, tuple] = {}
    size, last_key = 0, None
    for batch in batches:
        found = []
        for key, doc, content, start, last, part in zip(*(c.to_pylist() for c in batch.columns)):
            if part is None:
                found.append((doc, content, start, last))
                continue
            if key != last_key and size > BLOCK_BYTES:
                found += _later_strings([*held.values()])
                held, size = {}, 0
            last_key = key
            row = (doc, content, start, last, part)
            known = held.setdefault(part, row)
            if known is row:
                size += len(part)
            elif known[:3] != row[:3]:  # of equal fragments only the earliest is held
                held[part] = min(known, row)
                found.append(max(known, row)[:4])
        if found:
            yield sent(found)
    if held and (found := list(_later_strings([*held.values()]))):
        yield sent(found)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``content`` and ``spans``: starts of repeated strings, as unordered (first, last) runs.

    ``docs`` has ``doc`` (its order), ``content`` and ``check`` (independent hashes of its text) and ``raw`` (UTF-8 bytes).
    Documents equal to an earlier one are left out here: they are repeated whole.
    """
    numbers = repeated_fragments(docs.select("doc", "content", "raw"))
    first = docs.groupBy("content", "check").agg(F.min("doc").alias("doc")).select("doc", "content").distinct()
    wanted = checkpoint(numbers.join(first, ["doc", "content"]).select("doc", "content", "numbers"))
    cut = docs.join(wanted, ["doc", "content"]).select("doc", "content", "numbers", "raw").mapInArrow(_cut_out, FRAGMENT_DDL)
    met = cut.repartition("hash").sortWithinPartitions("hash").mapInArrow(
        _compare, "doc BIGINT, content BIGINT, first BIGINT, last BIGINT")
    return met.groupBy("doc", "content").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


KEPT = "struct<n_removed: bigint, n_spans: bigint, kept: binary>"


def _without(raw: Column, spans: Column) -> Column:
    @F.arrow_udf(KEPT)
    def keep(texts: pa.Array, runs: pa.Array) -> pa.Array:
        removed, count, kept = [], [], []
        for text, starts in zip(texts.to_pylist(), runs.to_pylist()):
            parts, at, n, gone = [], 0, 0, 0
            upto = -1
            for run in sorted((s["first"], s["last"] + LENGTH) for s in starts or []):
                if run[0] > upto:  # touching spans are one
                    parts.append(text[at : run[0]])
                    n += 1
                    gone += run[1] - run[0]
                    at = upto = run[1]
                elif run[1] > upto:
                    gone += run[1] - upto
                    at = upto = run[1]
            removed.append(gone)
            count.append(n)
            kept.append(b"".join([*parts, text[at:]]))
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(kept, pa.binary())],
                                          ["n_removed", "n_spans", "kept"])

    return keep(raw, spans)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    Null texts are empty, null doc_ids come last.  Rows with equal doc_id and
    text count as one document; different texts under one doc_id are ordered by a hash.
    """
    raw = F.encode(text_or_empty(), "UTF-8")
    last = F.lit(2**63 - 1)
    # Both joins below take these very columns, so the texts are shuffled once.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc"), F.xxhash64(raw).alias("content"),
                       F.xxhash64(F.lit(1), raw).alias("check"), raw.alias("raw"))
    spans = repeated_spans(rows)
    first = rows.groupBy("content", "check").agg(F.min("doc").alias("_first"))
    copies = rows.select("doc", "content", "check").join(first, ["content", "check"]).filter("doc > _first") \
        .select("doc", "content").distinct()
    known = spans.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), True)
    joined = rows.join(known, ["doc", "content"], "left")
    size = F.length("raw")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (size - LENGTH).cast("long").alias("last")))
    runs = F.when(F.col("copy") & (size >= LENGTH), whole).otherwise(F.col("spans"))
    changed = joined.withColumn("spans", runs).withColumn("_kept", _without(F.col("raw"), F.col("spans")))
    return changed.select(F.nullif("doc", last).alias("doc_id"), size.cast("long").alias("n_bytes"), "_kept.*")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
