"""Rebuilds conversations from messages that quote each other.

Each line's quote level is the number of ``>`` signs before it.  Lines and
paragraphs of a message's own text and of its quotes are normalised and
hashed, alone and together with the deeper quotes below them; a quoted passage
then meets the last message before it that wrote the same.  One that answered
the same deeper quotes comes first, so a short or copied message is found in
its own conversation.  The message that explains most of the nearest quote is
the parent.  Passages that many messages contain say little and weigh less, and
every passage points to one message only, so common phrases cost no more than
rare ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelpie.llm.components import follow_parents
from kelpie.llm.text import text_slices
from kelpie.operators.scan import assign_ids, ordered_scan
from kelpie.session import materialize

MARKS = re.compile(r"(?:[ \t]*>)*")
# The line that mail programs put before a quote, as in "On Monday Ann wrote:"
ATTRIBUTION = re.compile(r".{0,200}\b(wrote|writes|schrieb|écrit|escribió)\s*:\s*", re.IGNORECASE)


def quote_levels(text: str) -> list[tuple[int, str]]:
    """(level, line without its quote marks) for every line; attributions of
    a quote belong to no level and are left out."""
    lines = []
    for line in text.split("\n"):
        marks = MARKS.match(line).group()
        level = marks.count(">")
        if lines and level > lines[-1][0] and ATTRIBUTION.fullmatch(lines[-1][1].strip()):
            lines.pop()
        lines.append((level, line[len(marks):].removeprefix(" ") if level else line))
    return lines


def _digest(*parts: str | int) -> int:
    return xxhash.xxh3_64_intdigest("\0".join(map(str, parts))) - (1 << 63)


def contexts(lines: list[tuple[int, str]]) -> dict[int, list[int]]:
    """Digests of what each level quotes: the next deeper level, and all deeper
    ones if there are more.  Mail programs may cut off the deepest."""
    said: dict[int, list[str]] = {}
    for level, line in lines:
        if words := line.lower().split():
            said.setdefault(level, []).extend(words)
    found: dict[int, list[int]] = {}
    below: list[int] = []
    for level in sorted(said, reverse=True):
        found[level] = below
        text = " ".join(said[level])
        below = [_digest(text), *([_digest(text, below[-1])] if below else [])]
    return found


def passages(lines: list[tuple[int, str]]) -> dict[tuple[int, int], tuple[int, int]]:
    """(length, context) of each passage by (level, hash): every line, and every
    run of lines of one level up to an empty one, however it was wrapped.  Each
    is there alone (context 0) and with what its level quotes (1 and 2)."""
    found: dict[tuple[int, int], tuple[int, int]] = {}
    quoted = contexts(lines)
    run, before = [], None
    for level, line in [*lines, (None, "")]:
        words = line.lower().split()
        if run and (level != before or not words):
            for unit in {*map(" ".join, run), " ".join(w for part in run for w in part)}:
                found[before, _digest(unit)] = len(unit), 0
                for i, context in enumerate(quoted[before]):
                    found[before, _digest(unit, context)] = len(unit), i + 1
            run = []
        if words:
            run.append(words)
        before = level
    return found


def link_quotes(messages: DataFrame) -> DataFrame:
    """Conversations from ``messages`` (message_id, text); ids grow with time.

    Returns one row per distinct message_id: conversation_id (its first
    message), position (from 1, parents before replies), message_id, parent_id
    (null at the start and where no quoted message is known) and text without
    quotes.  Only earlier messages can be parents.  Null texts are empty; rows
    without an id are left out; of rows that repeat an id, the smallest text counts.
    """
    kind = messages.schema["message_id"].dataType.simpleString()
    rows = (messages.where("message_id is not null").groupBy("message_id")
            .agg(F.min(F.coalesce("text", F.lit(""))).alias("text")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            own, parts = [], []
            for text in batch.column("text").to_pylist():
                lines = quote_levels(text)
                own.append("\n".join(line for level, line in lines if not level).strip())
                parts.append([{"level": level, "hash": h, "size": size, "context": context}
                              for (level, h), (size, context) in passages(lines).items()])
            yield pa.record_batch([batch.column("message_id"), pa.array(own, pa.string()), pa.array(
                parts, pa.list_(pa.struct({"level": pa.int32(), "hash": pa.int64(), "size": pa.int32(), "context": pa.int32()})))],
                names=["message_id", "text", "parts"])

    parsed = materialize(rows.mapInArrow(
        parse, f"message_id {kind}, text string, parts array<struct<level: int, hash: bigint, size: int, context: int>>"), "messages")
    # A message's quotes stand before its own text, which they cannot come from
    parts = parsed.select("message_id", F.inline("parts")).withColumn("depth", -F.col("level"))
    own = F.col("level") == 0
    met = ordered_scan(parts, ["hash"], ["message_id", "depth"], exclusive=True,
                       sums={"times": own.cast("long")}, lasts={"writer": F.when(own, F.col("message_id"))})
    explained = (met.where("level > 0 and writer is not null").groupBy("message_id", "level", "context", "writer")
                 .agg(F.sum(F.col("size") / F.col("times")).alias("weight")))
    parents = materialize(explained.groupBy("message_id").agg(
        F.max_by("writer", F.struct(-F.col("level"), "context", "weight", "writer")).alias("parent_id")), "parents")
    roots = follow_parents(parents.select(F.col("message_id").alias("node"), F.col("parent_id").alias("parent")))
    threads = (parsed.select("message_id", "text").join(parents, "message_id", "left")
               .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
               .select(F.coalesce("parent", "message_id").alias("conversation_id"), "message_id", "parent_id", "text"))
    order = assign_ids(materialize(threads.select("conversation_id", "message_id"), "threads"), ["message_id"], "position", keys=["conversation_id"])
    return threads.join(order, ["conversation_id", "message_id"]).select(
        "conversation_id", "position", "message_id", "parent_id", "text")
