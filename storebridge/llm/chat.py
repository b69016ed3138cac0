"""Chat formatting as a prefix tree.

Conversations that begin with the same turns share them: each distinct
beginning is a node, emitted once.  Nodes are laid out depth first in one
stream of tokens.  A node carries its position ids' start (the tokens of its
ancestors before it) and the intervals of the stream that hold its ancestors,
so a model can attend to exactly the conversation so far.

A turn reads ``<turn role>text</turn>`` and a line break.  ``&`` and ``<`` in texts (and ``>``
in roles) are written as character references, so no text can imitate a mark,
and formatting is reversible.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.tables import fixed, slices

# How the byte-level vocabulary cuts texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TURN = re.compile(r"<turn ([^>]*)>([^<]*)</turn>\n")


def escaped(text: str) -> str:
    """A text without marks or anything that could be read as one."""
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def unescaped(text: str) -> str:
    return text.replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's content; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoding(ranks: bytes):
    """The byte-level tokenizer of a rank file.  Decoding restores every text."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("chat", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def beginnings(conversations: DataFrame) -> DataFrame:
    """Turns in order, each with ``node``, the key of the conversation up to it.

    The key is the turn's number with two sums of 64-bit hashes over the turns so
    far, which a running window keeps without gathering the conversation.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    numbered = turns.selectExpr("*", "cast(row_number() over (partition by conv_id order by turn, role, text) as long) as n")
    sums = [f"sum(cast(xxhash64({seed}, n, role, text) as decimal(38, 0))) over (partition by conv_id order by n "
            "rows between unbounded preceding and current row)" for seed in (1, 2)]
    keyed = numbered.selectExpr("conv_id", "n", "role", "text", f"concat_ws(':', n, {', '.join(sums)}) as node")
    return keyed.selectExpr("*", "lag(node) over (partition by conv_id order by n) as parent")


def tokenized(nodes: DataFrame, ranks: bytes) -> DataFrame:
    """node, parent, ids (little-endian unsigned 32-bit), length, and where its loss begins and
    ends: the text of an assistant's turn, nothing for others."""
    shared = nodes.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(shared.value)
        for part in slices(batches, "text"):
            rows = []
            for node, parent, role, text in zip(*(part.column(c).to_pylist() for c in ("node", "parent", "role", "text"))):
                head, body, tail = (coder.encode_ordinary(s) for s in (
                    f"<turn {escaped(role)}>", escaped(text), "</turn>\n"))
                ids = np.array(head + body + tail, "<u4")
                end = len(head) + len(body) if role == "assistant" else len(head)
                rows.append((node, parent, ids.tobytes(), len(ids), len(head), end))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), *[pa.int64()] * 3))],
                ["node", "parent", "ids", "length", "loss_start", "loss_end"])

    return nodes.mapInArrow(
        run, "node string, parent string, ids binary, length long, loss_start long, loss_end long")


def format_chats(conversations: DataFrame, tokenizer_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Format conversations as a prefix tree.

    Returns the tree and the conversations' way through it.  The tree has a row per
    node: node, parent, ids, length, loss_start and loss_end (within the node), offset
    (place in the stream), position (first position id) and attends (stream
    intervals of the ancestors).  The way has conv_id, n and node.

    Turns go by number, equal numbers by role and text.  Null texts and roles are
    empty; repeated rows are turns of their own; rows without a conv_id form one
    conversation.
    """
    turns = fixed(beginnings(conversations), "chat-turns")
    nodes = turns.groupBy("node").agg(*[F.first(c).alias(c) for c in ("parent", "role", "text")])
    nodes = fixed(tokenized(nodes, vocabulary(tokenizer_dir)), "chat-nodes")
    way = turns.select("conv_id", "n", "node")
    # Depth first: a node sorts after its ancestors, whose keys begin its path.
    so_far = "over (partition by conv_id order by n rows between unbounded preceding and {} )"
    paths = way.join(nodes.select(F.col("node").alias("of"), "length"), F.col("node") == F.col("of")).selectExpr(
        "node", "length", f"collect_list(xxhash64(node)) {so_far.format('current row')} as path",
        f"coalesce(sum(length) {so_far.format('1 preceding')}, 0) as position")
    paths = paths.groupBy("node").agg(*[F.first(c).alias(c) for c in ("length", "path", "position")])
    # Running total over a sorted table: within ranges, then by the ranges before.
    ranges = fixed(paths.repartitionByRange("path").withColumn("range", F.spark_partition_id()), "chat-order")
    before = ranges.groupBy("range").agg(F.sum("length").alias("total")).selectExpr(
        "range as of_range", "coalesce(sum(total) over (order by range rows between unbounded preceding and 1 preceding), 0) as before")
    places = fixed(ranges.join(F.broadcast(before), F.col("range") == F.col("of_range")).selectExpr(  # a row per range
        "node", "length", "position", "before + coalesce(sum(length) over (partition by range order by path "
        "rows between unbounded preceding and 1 preceding), 0) as offset"), "chat-places")
    spans = way.join(places.withColumnRenamed("node", "of"), F.col("node") == F.col("of")).selectExpr(
        "node", "position", "offset",
        f"collect_list(struct(offset as start, offset + length as end)) {so_far.format('1 preceding')} as attends")
    spans = spans.groupBy(F.col("node").alias("of")).agg(*[F.first(c).alias(c) for c in ("position", "offset", "attends")])
    return nodes.join(spans, F.col("node") == F.col("of")).drop("of"), way


def read_back(tree: DataFrame, way: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Decode every conversation from the tree and digest it: conv_id, n_turns,
    turns_sha256 (role, line break, text, line break per turn), loss_chars and
    loss_sha256 (all text under the loss), formatted_chars."""
    shared = tree.sparkSession.sparkContext.broadcast(vocabulary(tokenizer_dir))
    columns = {"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
               "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    rows = way.join(tree.select(F.col("node").alias("of"), "ids", "loss_start", "loss_end"), F.col("node") == F.col("of"))
    rows = rows.select("conv_id", "n", "ids", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "n")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, done, now = encoding(shared.value), [], None

        def close() -> None:
            if now:
                conv, turns, digest, chars, loss, total = now
                done.append((conv, turns, digest.hexdigest(), chars, loss.hexdigest(), total))

        for batch in slices(batches, "ids"):
            for conv, n, ids, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if n == 1:
                    close()
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                ids = np.frombuffer(ids, "<u4").tolist()
                text = coder.decode_bytes(ids).decode()
                role, said = map(unescaped, TURN.fullmatch(text).groups())
                loss = unescaped(coder.decode_bytes(ids[start:end]).decode())
                now[1] += 1
                now[2].update(f"{role}\n{said}\n".encode())
                now[3] += len(loss)
                now[4].update(loss.encode())
                now[5] += len(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * 6, columns.values())], list(columns))
            done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), columns.values())], list(columns))

    return rows.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
