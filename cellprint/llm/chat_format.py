"""Chat formatting with a loss mask found by rendering.

A template is a function from a list of turns to text; nothing else is known
about it. Each conversation is rendered turn by turn: what a longer prefix adds
to the output of the shorter one is that turn's span. The place of an
assistant's words inside its span is found by rendering the turn with two
different one-letter texts: the outputs agree before and after the letter. A
template whose longer output does not start with the shorter one rewrites
history; such conversations are flagged and get no mask.

Long conversations are rendered in blocks, each after the few turns before it, so
that the work grows with their length. If what the turns add in their blocks does
not make up the output of the whole conversation, the template looks further back,
and the conversation is rendered from its start turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Turns rendered together, and turns before them that the template gets to see.
BLOCK_TURNS, CONTEXT_TURNS = 16, 2

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    r"""Break up control strings: ``<`` before ``|`` or ``\`` gets a ``\`` behind it."""
    return re.sub(r"<(?=[|\\])", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``, and line feeds written inside a role."""
    return re.sub(r"<\\(n?)", lambda m: "\n" if m[1] else "<", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: marked turns with escaped roles and texts."""
    return "".join(
        f"{START}{escape(role).replace(chr(10), '<' + chr(92) + 'n')}\n{escape(text)}{END}\n" for role, text in turns)


def parse_marked(output: str) -> list[Turn]:
    """The turns of the default template's output."""
    found = re.findall(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", output, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def added_by_turns(turns: list[Turn], first: int, template: Template,
                   learn_role: str) -> list[tuple[str, tuple[int, int] | None]] | None:
    """What each turn from ``first`` on adds to the output, and where in it the
    text to learn from lies; None where the template rewrites history."""
    output, added = template(turns[:first]), []
    for k in range(first, len(turns)):
        longer, span = template(turns[:k + 1]), None
        if not longer.startswith(output):
            return None
        if turns[k][0] == learn_role:
            a, b = (template([*turns[:k], (learn_role, probe)]) for probe in "ab")
            head = len(commonprefix((a, b)))
            span = head - len(output), len(longer) - (len(a) - head - 1) - len(output)
        added.append((longer[len(output):], span))
        output = longer
    return added


def render(turns: list[Turn], template: Template, learn_role: str) -> tuple[str, list[int], list[dict], bool]:
    """Output, end of each turn's span, spans to learn from, and whether the
    template rewrote history."""
    output, start = template(turns), template([])
    added = []
    for low in range(0, len(turns), BLOCK_TURNS):
        context = max(0, low - CONTEXT_TURNS)
        block = added_by_turns(turns[context:low + BLOCK_TURNS], low - context, template, learn_role)
        if block is None:
            return output, [], [], True
        added += block
    if start + "".join(text for text, _ in added) != output:
        added = added_by_turns(turns, 0, template, learn_role)
        if added is None:
            return output, [], [], True
    ends, mask, at = [], [], len(start)
    for text, span in added:
        if span:
            mask.append({"start": at + span[0], "end": at + span[1]})
        at += len(text)
        ends.append(at)
    return output, ends, mask, False


def format_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", template: Template = marked_turns,
                         learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, formatted (the rendered text), turn_ends
    (character offsets), loss_spans (start and end of each text to learn from)
    and rewrites_history.

    Rows are ordered by turn, equal turns by role and then text, null turns
    first; repeated rows are repeated turns. Null roles and texts count as
    empty. Rows with a null id belong to no conversation: each is one of its own.
    Other columns are ignored.
    """
    alone = F.when(F.col(conv_id).isNull(), F.monotonically_increasing_id())
    numbered = rows.withColumn("_alone", alone)
    grouped = numbered.groupBy(F.col(conv_id).alias("id"), "_alone").agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")))).alias("turns")).drop("_alone")
    kind = grouped.schema["id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                done = [render([(t["role"], t["text"]) for t in c.as_py()], template, learn_role) for c in part.column(1)]
                out, ends, mask, rewrites = zip(*done)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(out, pa.string()), pa.array(ends, pa.list_(pa.int32())),
                     pa.array(mask, spans), pa.array(rewrites)],
                    ["id", "formatted", "turn_ends", "loss_spans", "rewrites_history"])

    return grouped.mapInArrow(
        of_batches, f"id {kind}, formatted string, turn_ends array<int>, "
        "loss_spans array<struct<start: int, end: int>>, rewrites_history boolean").withColumnRenamed("id", conv_id)


def read_back(formatted: DataFrame) -> DataFrame:
    """The output of ``format_conversations`` (default template) with turns
    (role and text, parsed from the text) and loss_text (all text under the
    mask, unescaped) added."""
    kept = formatted.drop("turns", "loss_text")
    at, spans_at = kept.columns.index("formatted"), kept.columns.index("loss_spans")
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse_marked(x)] for x in texts]
            learnt = ["".join(unescape(x[s["start"]:s["end"]]) for s in spans)
                      for x, spans in zip(texts, batch.column(spans_at).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, turns_type), pa.array(learnt, pa.string())],
                [*batch.schema.names, "turns", "loss_text"])

    out = kept.select("*", F.lit(None).cast("array<struct<role: string, text: string>>").alias("turns"),
                      F.lit("").alias("loss_text")).schema
    return kept.mapInArrow(of_batches, out)
