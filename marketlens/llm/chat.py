"""Formats conversations for training with a loss mask, for any chat template.

The template is a black box that renders a list of turns. It is given each
conversation's turns one prefix at a time. What a prefix adds to the one
before it is the new turn's span, and a prefix that changes earlier text shows
a template that rewrites history, whose mask could not be trusted. Within its
span, a turn's text is found by rendering a marker in its place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

#: A private-use character that stands in for a turn's text.
MARKER = "\ue000"
#: The role whose texts are trained on.
TRAINED = "assistant"

_FORMATTED = (
    StructType().add("formatted", StringType()).add("rewrites", BooleanType())
    .add("loss", ArrayType(StructType().add("start", LongType()).add("end", LongType())))
)


def escape(text: str) -> str:
    """Leaves no ``<`` in a text, so nothing in it can pass for a mark."""
    return text.replace("\\", "\\\\").replace("<", "\\l")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "<" if m[1] == "l" else m[1], text)


def turn_template(turns: list[Turn]) -> str:
    """``<turn role>``, the escaped text and ``</turn>``, each turn after the other."""
    return "".join(f"<turn {escape(role)}>\n{escape(text)}</turn>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`turn_template` has rendered."""
    found = re.findall(r"<turn ([^<]*?)>\n([^<]*)</turn>\n", formatted)
    return [(unescape(role), unescape(text)) for role, text in found]


def render(turns: list[Turn], template: Template) -> dict[str, Any]:
    """Formatted text, loss spans of the trained turns, and whether history was rewritten."""
    before, loss, rewrites = template([]), [], False
    for i, (role, text) in enumerate(turns):
        after = template(turns[:i + 1])
        rewrites = rewrites or not after.startswith(before)
        if role == TRAINED:
            marked = template([*turns[:i], (role, MARKER)])
            # Earlier texts may hold the marker as well; this turn's is the first beyond them.
            start = marked.find(MARKER, len(before) if marked.startswith(before) else 0)
            length = len(after) - len(marked) + len(MARKER)
            if start < 0 or marked[start + len(MARKER):] != after[start + length:]:
                rewrites = True  # the text does not stand in one piece
            else:
                loss.append({"start": start, "end": start + length})
        before = after
    return {"formatted": before, "rewrites": rewrites, "loss": [] if rewrites else loss}


def format_conversations(conversations: DataFrame, template: Template = turn_template) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss (spans of code points), rewrites.

    Turns are ordered by number, then role and text, and repeated rows count
    as turns. A NULL role or text is empty; rows without a conv_id form one
    conversation. A template that rewrites history gets no loss spans. The
    work grows with the square of a conversation's turns, as each prefix is
    rendered. Other columns are not read.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [render([(t["role"], t["text"]) for t in turns], template) for turns in batch.to_pylist()],
                pa.struct([
                    ("formatted", pa.string()), ("rewrites", pa.bool_()),
                    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ]),
            )

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    rendered = grouped.select("conv_id", F.arrow_udf(run, _FORMATTED)("turns").alias("r"))
    return rendered.select("conv_id", "r.formatted", "r.loss", "r.rewrites")


def summarize(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back: their turns, and the text under the loss mask, as digests.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    kinds = {
        "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, masks in batches:
            rows = []
            for text, spans in zip(texts.to_pylist(), masks.to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append({
                    "n_turns": len(turns), "turns_sha256": digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                    "loss_chars": len(loss), "loss_sha256": digest(loss), "formatted_chars": len(text),
                })
            yield pa.array(rows, pa.struct(list(kinds.items())))

    schema = ", ".join(f"{name}: {'long' if kind == pa.int64() else 'string'}" for name, kind in kinds.items())
    return formatted.select("conv_id", F.arrow_udf(run, f"struct<{schema}>")("formatted", "loss").alias("r")).select("conv_id", "r.*")


def run_format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formats the conversations table and reads the result back."""
    return summarize(format_conversations(spark.read.parquet(f"{tables_dir}/conversations.parquet")))
