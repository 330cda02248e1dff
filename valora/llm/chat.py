"""Chat conversations as token sequences with a loss mask.

Each turn is encoded on its own and put between reserved ids, so a text can
never form a control token.  In the written form of a conversation, control
strings inside texts get a backslash in front, which reading takes away again.
The places that count for the loss follow from running sums of the lengths.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.vocabulary import tokenizer_path

CHAT_TOKENIZER = "byte_bpe_50k.json"
# Control strings of the written form.  Their ids follow the vocabulary, in this order.
# A role without a marker of its own is named between OTHER and END.
MARKERS = {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "}
OTHER, END = "### Role: ", "</turn>\n"
CONTROLS = [*MARKERS.values(), OTHER, END]
# A text may hold the end marker without its line break; that is escaped as well.
CONTROL = "(?:" + "|".join(re.escape(c.rstrip("\n")).replace("\\#", "#").replace("\\ ", " ") for c in CONTROLS) + ")"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash before every control string."""
    return F.regexp_replace(text, rf"(\\*{CONTROL})", r"\\$1")


def unescape(text: Column) -> Column:
    """One backslash less before every control string."""
    return F.regexp_replace(text, rf"\\(\\*{CONTROL})", "$1")


@lru_cache(2)
def library(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True  # names of special tokens in a text are ordinary text
    return loaded


def _encode(text: Column, path: str) -> Column:
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoded = library(path).encode_batch(texts.to_pylist(), add_special_tokens=False)
        return pa.array([one.ids for one in encoded], pa.list_(pa.int32()))

    return ids(text)


def format_conversations(turns: DataFrame, path: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``input_ids`` and ``loss_spans``.

    ``loss_spans`` are the [start, end) places in ``input_ids`` of what the
    assistant says.  Turns are ordered by ``turn``, nulls first, then role and
    text; repeated rows are turns of their own, and null roles and texts are empty.
    """
    path = path or tokenizer_path(name=CHAT_TOKENIZER)
    first = library(path).get_vocab_size()
    reserved = {control: first + i for i, control in enumerate(CONTROLS)}
    role = F.coalesce("role", F.lit(""))
    encoded = turns.select(
        "conv_id", F.col("turn").alias("_turn"), role.alias("_role"), F.coalesce("text", F.lit("")).alias("_text"),
    ).withColumns({
        "_body": _encode(escape(F.col("_text")), path),
        "_name": _encode(escape(F.when(F.col("_role").isin(*MARKERS), "").otherwise(F.col("_role"))), path),
    })
    marker = F.lit(None).cast("int")
    for name, control in MARKERS.items():
        marker = F.when(F.col("_role") == name, reserved[control]).otherwise(marker)
    end = F.array(F.lit(reserved[END]))
    head = F.when(marker.isNotNull(), F.array(marker)).otherwise(
        F.concat(F.array(F.lit(reserved[OTHER])), F.col("_name"), end))
    order = Window.partitionBy("conv_id").orderBy("_turn", "_role", "_text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        encoded.withColumn("_head", head).withColumn("_ids", F.concat("_head", "_body", end))
        .withColumn("_at", F.row_number().over(order))
        .withColumn("_start", F.coalesce(F.sum(F.size("_ids")).over(before), F.lit(0)) + F.size("_head"))
    )
    span = F.when(F.col("_role") == LEARNED_ROLE,
                  F.struct(F.col("_start").alias("start"), (F.col("_start") + F.size("_body")).alias("end")))
    gathered = placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("_at", "_ids"))).alias("_parts"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )
    return gathered.select("conv_id", "n_turns", F.flatten("_parts._ids").alias("input_ids"), "loss_spans")


READ = "struct<roles: array<string>, texts: array<string>, learned: array<string>, formatted: string>"


def read_conversations(formatted: DataFrame, path: str | None = None) -> DataFrame:
    """Turn ``input_ids`` and ``loss_spans`` back into ``turns``, the ``learned`` texts and the written form."""
    path = path or tokenizer_path(name=CHAT_TOKENIZER)

    @F.arrow_udf(READ)
    def read(sequences: pa.Array, spans: pa.Array) -> pa.Array:
        tokens = library(path)
        first = tokens.get_vocab_size()
        names = {control: name for name, control in MARKERS.items()}
        rows = []
        for ids, learned in zip(sequences.to_pylist(), spans.to_pylist()):
            parts, since = [], 0  # texts and control strings in turn
            for at in [i for i, token in enumerate(ids) if token >= first]:
                parts += [tokens.decode(ids[since:at], skip_special_tokens=False), CONTROLS[ids[at] - first]]
                since = at + 1
            roles, texts, at = [], [], 0
            while at < len(parts):
                if parts[at + 1] == OTHER:
                    roles.append(parts[at + 2])
                    at += 2
                else:
                    roles.append(names[parts[at + 1]])
                texts.append(parts[at + 2])
                at += 4
            said = [tokens.decode(ids[s["start"] : s["end"]], skip_special_tokens=False) for s in learned]
            rows.append({"roles": roles, "texts": texts, "learned": said, "formatted": "".join(parts)})
        return pa.array(rows, pa.struct([("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string())),
                                         ("learned", pa.list_(pa.string())), ("formatted", pa.string())]))

    back = formatted.withColumn("_read", read("input_ids", "loss_spans"))
    turns = F.zip_with("_read.roles", "_read.texts",
                       lambda role, text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))
    return back.select("conv_id", "n_turns", turns.alias("turns"),
                       F.transform("_read.learned", unescape).alias("learned"), F.col("_read.formatted").alias("formatted"))


def conversation_digests(turns: DataFrame, path: str | None = None) -> DataFrame:
    """Format conversations and report each as read back from its token sequence."""
    back = read_conversations(format_conversations(turns, path), path)
    said = F.array_join("learned", "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
