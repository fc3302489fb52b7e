"""Finds credentials in texts: known shapes, and long strings that look random.

The second kind slides a window over each candidate string and keeps the
Shannon entropy of its characters up to date from running counts. A window
counts when its entropy reaches the threshold of the smallest character class
that holds the whole window. Strings of harmless shapes are on an allow-list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_VALUE, ACCESS_LENGTH = 8, 16

#: Characters over which entropy is measured.
WINDOW = 24
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes from small to large, with the bits per character that look random in them.
CLASSES = (
    (frozenset("0123456789"), 3.2),
    (frozenset("0123456789abcdefABCDEF"), 3.4),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), 4.0),
)
#: Shapes that are random or long without being secret: UUIDs, paths and words joined by dashes.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"/?([A-Za-z]*[/_-])+[A-Za-z]*"),
    re.compile(r"[A-Za-z]?[a-z]+"),
)


def harmless(value: str) -> bool:
    return any(shape.fullmatch(value) for shape in ALLOWED)


def random_spans(text: str, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Stretches of windows with high entropy, in order and not overlapping."""
    bits = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    for found in CANDIDATE.finditer(text):
        value, offset = found.group(), found.start()
        if harmless(value):
            continue
        counts: dict[str, int] = {}
        outside = [0] * len(CLASSES)  # characters of the window that each class lacks
        total, start, end = 0.0, None, 0
        for i, ch in enumerate(value):
            n = counts.get(ch, 0)
            counts[ch] = n + 1
            total += bits[n + 1] - bits[n]
            for k, (chars, _) in enumerate(CLASSES):
                outside[k] += ch not in chars
            if i >= window - 1:
                threshold = next(t for k, (_, t) in enumerate(CLASSES) if not outside[k])
                if math.log2(window) - total / window >= threshold:
                    if start is not None and i + 1 - window > end:
                        yield offset + start, offset + end
                        start = None
                    start = i + 1 - window if start is None else start
                    end = i + 1
                old = value[i + 1 - window]
                n = counts[old]
                counts[old] = n - 1
                total += bits[n - 1] - bits[n]
                for k, (chars, _) in enumerate(CLASSES):
                    outside[k] -= old not in chars
        if start is not None:
            yield offset + start, offset + end


def beyond(start: int, end: int, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What the known spans, in order, leave of a stretch."""
    for s, e, _ in known:
        if e > start and s < end:
            if s > start:
                yield start, s
            start = max(start, e)
    if start < end:
        yield start, end


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, index in KINDS) of every finding; random strings only where no known shape is.

    Of a random stretch that touches known shapes, each part beyond them counts
    if it could be a finding by itself: a whole window long, of no harmless shape.
    """
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m.group(1)) >= ASSIGN_VALUE]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= ACCESS_LENGTH]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    known = sorted(spans)
    for stretch in random_spans(text):
        for start, end in beyond(*stretch, known):
            if (start, end) == stretch or end - start >= WINDOW and not harmless(text[start:end].strip("/_=-")):
                spans.append((start, end, 3))
    return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


@F.arrow_udf(ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer")))
def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Findings in a text column, in code points with exclusive ends; none for NULL."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for texts in batches:
        yield pa.array(
            [
                [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_spans(t.as_py() or "")]
                for t in texts
            ],
            pa.list_(kind),
        )


@F.arrow_udf(StringType())
def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text column with each stretch of findings replaced by ``[secret]``."""
    for texts in batches:
        out = []
        for value in texts:
            text = value.as_py()
            parts, at = [], 0
            for start, end, _ in find_spans(text or ""):
                if start >= at:
                    parts += [text[at:start], "[secret]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        yield pa.array(out, pa.string())


def redact(documents: DataFrame) -> DataFrame:
    """All documents and columns, with findings replaced in ``text`` and ``n_chars`` adapted, if present."""
    changed = documents.withColumn("text", redacted("text"))
    if "n_chars" not in documents.columns:
        return changed
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; an empty text for none."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def secrets(documents: DataFrame) -> DataFrame:
    """Findings of every document: doc_id and ``found``, an array of (kind, start, end).

    One row per input row, repeated ids included; NULL and empty texts have
    no findings. Other columns are not read.
    """
    return documents.select("doc_id", secret_spans("text").alias("found"))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts the findings of each document by kind and lists their positions."""
    found = secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        count("entropy"),
    )
