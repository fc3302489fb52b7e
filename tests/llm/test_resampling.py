"""Importance resampling against a plain version of the same draw."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from marketlens.llm import resampling
from tests.llm.rows import documents, odd_texts, words


def plain_features(text: str | None, longest: int) -> tuple[int, list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(found), [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def plain_draw(rows, targets, longest, percent, least_words, buckets) -> list[tuple]:
    features = [(i, *plain_features(t, longest)) for i, t in rows]
    s = Counter(crc32(f.encode()) % buckets for _, _, found in features for f in found)
    t = Counter(crc32(f.encode()) % buckets for text in targets for f in plain_features(text, longest)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
        for b in range(buckets)
    ]
    scored = []
    for doc_id, n, found in features:
        weight = sum(gain[crc32(f.encode()) % buckets] for f in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        scored.append((doc_id, n, len(found), weight, None if doc_id is None else weight + noise))
    able = sorted((r for r in scored if r[1] >= least_words and r[4] is not None), key=lambda r: (-r[4], r[0], r[1], r[3]))
    ranked = [(*r, k + 1) for k, r in enumerate(able[:len(able) * percent // 100])]
    rest = list((Counter(scored) - Counter(r[:5] for r in ranked)).elements())
    return sorted([*ranked, *((*r, None) for r in rest)], key=repr)


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 45), (2, 100)])
def test_draw_equals_a_plain_version(spark, longest, percent):
    rows = odd_texts() + [(100 + i, " ".join(words(i, 4 + i % 60))) for i in range(150)]
    rows += [(400 + i, "Target-like Words, repeated words " * (i + 1)) for i in range(9)]
    targets = ["target like words", None, "", "repeated WORDS and others"]
    got = resampling.resampled(
        documents(spark, rows), documents(spark, [(i, t) for i, t in enumerate(targets)]),
        percent=percent, longest=longest, least_words=12, seed=7, buckets=997,
    )
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain_draw(rows, targets, longest, percent, 12, 997)


def test_documents_like_the_target_are_drawn(spark):
    topics = [(i, " ".join(words(i % 2, 30))) for i in range(200)]
    target = documents(spark, [(i, " ".join(words(1, 30))) for i in range(50)])
    drawn = resampling.resampled(documents(spark, topics), target, percent=20).where("rank is not null").collect()
    assert len(drawn) == 40
    assert sum(r.doc_id % 2 for r in drawn) > 35


def test_empty_tables(spark):
    some, none = documents(spark, [(1, "a b c"), (2, None)]), documents(spark, [])
    assert resampling.resampled(none, some).collect() == []
    assert [r.rank for r in resampling.resampled(some, none).collect()] == [None, None]
