"""Conversations in one chat format, whatever layout they come in.

The nested paths of the fields that a record fills in are its fingerprint, and a table
of known fingerprints says where such a record keeps its turns. A new layout is a new
row of ``LAYOUTS``. The format marks turns with tags and escapes the characters that
tags are made of, so every text can be read back unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths that identify a record, and the SQL that reads its turns."""

    paths: tuple[str, ...]
    turns: str


def _exchange(question: str, answer: str) -> str:
    return f"array(struct('user' as role, {question} as text), struct('assistant' as role, {answer} as text))"


_NAMES = "case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end"
LAYOUTS = (
    Layout(("turns.role", "turns.text"), "transform(turns, m -> struct(m.role, m.text))"),
    Layout(("messages.content", "messages.role"), "transform(messages, m -> struct(m.role, m.content))"),
    Layout(("conversations.from", "conversations.value"), f"transform(conversations, m -> struct({_NAMES}, m.value))"),
    Layout(("prompt", "response"), _exchange("prompt", "response")),
    Layout(("completion", "prompt"), _exchange("prompt", "completion")),
    Layout(("instruction", "output"), _exchange("instruction", "output")),
    Layout(("input", "instruction", "output"), _exchange("concat(instruction, '\\n', input)", "output")),
)


def _paths(records: DataFrame, ignore: set[str]) -> dict[str, Column]:
    """Whether each field path of the records is filled in."""
    out = {}
    for f in records.schema.fields:
        name = f"`{f.name}`"
        if f.name in ignore:
            continue
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            for g in f.dataType.elementType.names:
                out[f"{f.name}.{g}"] = F.expr(f"exists({name}, m -> m.`{g}` is not null)")
        else:
            out[f.name] = F.col(name).isNotNull()
    return out


def fingerprint(paths: list[Column]) -> Column:
    return F.xxhash64(F.array_join(F.array_compact(F.array(*paths)), "\n"))


def canonical_turns(records: DataFrame, key: str) -> DataFrame:
    """``key`` and ``turns`` (role, text) of each record; null for an unknown layout.

    Fields that no layout names don't count, so extra columns do no harm.
    """
    used = {p for x in LAYOUTS for p in x.paths}
    there = {p: c for p, c in _paths(records, {key}).items() if p in used}
    own = fingerprint([F.when(there[p], F.lit(p)) for p in sorted(there)] or [F.lit(None).cast("string")])
    turns = F.lit(None).cast(TURNS)
    for x in LAYOUTS:
        if set(x.paths) <= set(there):
            known = fingerprint([F.lit(p) for p in sorted(x.paths)])
            turns = F.when(F.col("_fingerprint") == known, F.expr(x.turns).cast(TURNS)).otherwise(turns)
    return records.withColumn("_fingerprint", own).select(key, turns.alias("turns"))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record for each ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), with ``turns`` in order.

    Rows of the same turn are ordered by role and text; repeated rows stay. A null
    role or text is an empty one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.expr("transform(turns, m -> struct(m.role as role, m.text as text))").alias("turns"))


def _escaped(x: str) -> str:
    return f"replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def _unescaped(x: str) -> str:
    return f"replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"


def format_chats(chats: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_mask`` to chats with ``turns``.

    A turn is ``<turn ROLE>TEXT</turn>`` and a line feed. ``loss_mask`` lists where the
    assistant's texts are in ``formatted`` (start, end in characters). A chat without
    turns is an empty string; null turns give nulls.
    """
    marked = F.expr(f"transform(turns, m -> struct(m.role, concat('<turn ', {_escaped("coalesce(m.role, '')")}, '>') as head, {_escaped("coalesce(m.text, '')")} as body))")
    step = """aggregate(_marked, struct(0L as at, cast(array() as array<struct<start:long,end:long>>) as spans), (a, m) -> struct(
        a.at + length(m.head) + length(m.body) + 8 as at,
        if(m.role = 'assistant', array_append(a.spans, struct(a.at + length(m.head) as start, a.at + length(m.head) + length(m.body) as end)), a.spans) as spans))"""
    return (
        chats.withColumn("_marked", marked)
        .withColumn("formatted", F.expr("array_join(transform(_marked, m -> concat(m.head, m.body, '</turn>\\n')), '')"))
        .withColumn("loss_mask", F.expr(step).getField("spans"))
        .drop("_marked")
    )


def read_turns(formatted: str) -> Column:
    """The turns of a column made by ``format_chats``."""
    parts = f"filter(split({formatted}, '</turn>\\n'), x -> x != '')"
    return F.expr(f"transform({parts}, x -> struct({_unescaped("substring(split_part(x, '>', 1), 7)")} as role, {_unescaped("split_part(x, '>', 2)")} as text))")


def read_loss_text(formatted: str, mask: str) -> Column:
    """All text under the loss mask, unescaped and joined."""
    cut = f"transform({mask}, m -> substring({formatted}, cast(m.start + 1 as int), cast(m.end - m.start as int)))"
    return F.expr(_unescaped(f"array_join({cut}, '')"))
