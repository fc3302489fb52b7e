"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import hashlib
import random
import re

from marketlens.llm import repetition
from tests.llm.rows import documents, odd_texts


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by comparing all words that are one period apart."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            start, stop = at, end + period
            smaller = any(
                all(words[i] == words[i + p] for i in range(start, stop - p)) for p in range(1, period) if period % p == 0
            )
            if end > at and stop - start >= max(6, 4 * period) and not smaller:
                found.append((start, stop - start, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(pick: random.Random) -> str:
    words = []
    while len(words) < pick.choice([1, 5, 6, 8, 30, 120]):
        block = pick.choices("abc", k=pick.randrange(1, 12))
        words += (block * 9)[:pick.randrange(1, 7 * len(block))]
    return " ".join(words)


def test_runs_equal_a_plain_search(spark):
    pick = random.Random(5)
    texts = [(100 + i, repetitive_text(pick)) for i in range(400)]
    texts += [*((i, t) for i, t in odd_texts() if len(t or "") < 10_000), (90, "Go go\tGo go\nGo go  Go go"), (91, "x\xa0" * 7)]
    got = sorted(map(tuple, repetition.repetition_report(documents(spark, texts)).collect()), key=repr)
    want = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        digests = (
            "".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for i, w in enumerate(words) if i not in dropped),
        )
        want.append((
            doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            *(hashlib.sha256(d.encode()).hexdigest() for d in digests),
        ))
    assert got == sorted(want, key=repr)
    assert sum(row[1] for row in got) > 200


def test_collapsed_text_and_long_runs(spark):
    rows = [(1, "a b " + "c d e " * 5_000 + "f"), (2, "z " * 40_000), (3, None)]
    got = {r.doc_id: r for r in repetition.repetitions(documents(spark, rows)).collect()}
    assert got[1].collapsed == "a b c d e f"
    assert [tuple(r) for r in got[1].runs] == [(2, 15_000, 3)]
    assert (got[2].collapsed, [tuple(r) for r in got[2].runs]) == ("z", [(0, 40_000, 1)])
    assert (got[3].collapsed, got[3].runs) == ("", [])


def test_empty_table_has_no_rows(spark):
    assert repetition.repetition_report(documents(spark, [])).collect() == []
