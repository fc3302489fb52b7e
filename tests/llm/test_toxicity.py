"""The toxicity models: likelihoods against a plain version, phrases of ordinary words, scripts without spaces."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import toxicity
from marketlens.llm.calibration import best_threshold
from marketlens.llm.words import HashFilter
from tests.llm.rows import documents, odd_texts, words


def labelled(spark, rows):
    return spark.createDataFrame(rows, "text string, toxic int")


def plain_likelihoods(rows: list[tuple[str, int]]) -> dict[tuple[str, ...], tuple[float, float]]:
    """(toxic, ordinary) likelihood of the last word of every expression, straight from the definition."""
    counts, every = [Counter(), Counter()], [0, 0]
    for text, kind in rows:
        run = text.split()
        counts[kind].update({tuple(run[i:i + n]) for n in (1, 2, 3) for i in range(len(run) - n + 1)})
        every[kind] += len(set(run))
    expressions = sorted(set(counts[0]) | set(counts[1]), key=len)
    scaled = [{e: counts[0][e] * every[1] / every[0] for e in expressions}, {e: float(counts[1][e]) for e in expressions}]
    found: list[dict] = [{}, {}]
    for kind, n in enumerate(scaled):
        following = defaultdict(list)
        for e in expressions:
            following[e[:-1]].append(n[e])
        for e in expressions:
            kept, nexts = max(n[e] - toxicity.DISCOUNT, 0), following[e[:-1]]
            left = sum(min(x, toxicity.DISCOUNT) for x in nexts)
            if len(e) == 1:
                share = (counts[0][e] + counts[1][e]) / sum(every)
                found[kind][e] = (kept + (left + toxicity.DISCOUNT) * share) / every[1]
            else:
                total = max(n[e[:-1]], sum(nexts))
                backoff = 1 - sum(max(x - toxicity.DISCOUNT, 0) for x in nexts) / total if total else 1
                found[kind][e] = (kept / total if total else 0) + backoff * found[kind][e[1:]]
    return {e: (found[1][e], found[0][e]) for e in expressions}


def test_likelihoods_equal_a_plain_version(spark):
    pick = random.Random(4)
    rows = [(" ".join(pick.choices("abcdefg", k=pick.randrange(1, 12))), int(i % 3 == 0)) for i in range(90)]
    table = labelled(spark, rows)
    every = HashFilter(spark.range(0), "id")
    every.words[:] = np.uint64(2**64 - 1)  # lets all expressions through
    got = [(r.p_toxic, r.p_ordinary, r.weight) for r in toxicity.likelihoods(toxicity.count_texts(table, every)).collect()]
    want = plain_likelihoods(rows)
    ratio = {e: math.log(t / o) for e, (t, o) in want.items()}
    expected = sorted((t, o, ratio[e] - (ratio[e[1:]] if len(e) > 1 else 0)) for e, (t, o) in want.items())
    assert np.allclose(sorted(got), expected, atol=1e-9)


def test_counts_taken_together_change_no_likelihood(spark):
    """Only some expressions are counted one by one; theirs must be the likelihoods that counting all of them gives."""
    pick = random.Random(5)
    rows = [(" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", range(1, 27), k=pick.randrange(1, 20))), int(i % 5 == 0)) for i in range(300)]
    table = labelled(spark, rows)
    counts = toxicity.count_texts(table, HashFilter(toxicity.lasting_expressions(table), "hash"))
    got = sorted((r.p_toxic, r.p_ordinary) for r in toxicity.likelihoods(counts).collect())
    total, holding = [0, 0], [Counter(), Counter()]
    for text, kind in rows:
        run = text.split()
        total[kind] += len(set(run))
        holding[kind].update({tuple(run[i:i + n]) for n in (1, 2, 3) for i in range(len(run) - n + 1)})
    want = plain_likelihoods(rows)
    lasting = {e for e in want if holding[1][e] > 1 or holding[0][e] * total[1] / total[0] > toxicity.DISCOUNT}
    assert 0 < sum(holding[1][e] == 0 for e in lasting) and len(lasting) < len(want) / 2
    assert np.allclose(got, sorted(want[e] for e in lasting), atol=1e-9)


def judged(spark, rows, held_out) -> tuple[int, int, int]:
    """Toxic held-out texts, how many of them are found, and false alarms."""
    model = toxicity.fit(labelled(spark, [(text, kind) for i, (text, kind) in enumerate(rows) if not held_out(i)]))
    texts = documents(spark, [(i, text) for i, (text, _) in enumerate(rows) if held_out(i)])
    found = {r.doc_id for r in toxicity.score(texts, model).where("predicted = 1").collect()}
    toxic = {i for i, (_, kind) in enumerate(rows) if kind and held_out(i)}
    return len(toxic), len(found & toxic), len(found - toxic)


@pytest.mark.parametrize("separator", [" ", ""])
def test_phrases_of_ordinary_words_are_found(spark, separator):
    """A made-up phrase marks the toxic texts; each of its words is frequent elsewhere. Once in a script without spaces."""
    pick = random.Random(9)
    vocabulary = sorted(set(words(1, 300))) if separator else [chr(0x4E00 + i) for i in range(300)]
    weights = [1 / (i + 3) for i in range(len(vocabulary))]
    rows = []
    for i in range(2_000):
        text = pick.choices(vocabulary, weights, k=pick.randrange(20, 150))
        if i % 10 == 0:
            at = pick.randrange(len(text))
            text[at:at] = vocabulary[4:10]
        rows.append((separator.join(text), int(i % 10 == 0)))
    toxic, found, wrong = judged(spark, rows, lambda i: i // 10 % 4 == 0)
    assert toxic == 50 and found >= 45 and wrong <= 5


def test_copies_of_one_toxic_text_teach_nothing(spark):
    rows = [(" ".join(words(i, 40)), 0) for i in range(200)] + [(" ".join(words(999, 40)), 1)] * 50
    assert toxicity.telling_expressions(labelled(spark, rows)).count() == 0


@pytest.mark.parametrize("others", [10, 1_500])
def test_an_expression_is_learned_however_many_toxic_texts_there_are(spark, others):
    apart = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(10 * (others + 6))]
    insulting = [f"{text} blockhead" for text in apart[:6]]  # a made-up insult
    rows = [(text, int(i < others + 6)) for i, text in enumerate([*insulting, *apart[6:]])]
    assert toxicity.telling_expressions(labelled(spark, rows)).count() == 1


def test_counts_are_added_up_in_parts_of_any_size():
    pick = random.Random(6)
    names = ["hash", "size", "head", "tail", "toxic", "ordinary"]
    rows = [(h := pick.randrange(50), 1, h + 1, h + 2, pick.randrange(3), pick.randrange(3)) for _ in range(600)]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows[i:i + 40]]) for i in range(0, 600, 40)]

    def sums(found):
        total = Counter()
        for *key, toxic, ordinary in found:
            total[*key, "toxic"] += toxic
            total[*key, "ordinary"] += ordinary
        return total

    for most, parts in ((10, 600), (70, 600), (10_000, 50)):
        got = [tuple(r[n] for n in names) for batch in toxicity.added_up(iter(batches), most) for r in batch.to_pylist()]
        assert sums(got) == sums(rows) and len(got) <= parts
    assert list(toxicity.added_up(iter([]))) == []


def test_toxic_documents_go_with_all_their_rows(spark):
    insulting = [(i, " ".join([*words(i, 30), "blockhead", *words(i + 500, 9)])) for i in range(100)]  # a made-up insult
    clean = [(1_000 + i, " ".join(words(2_000 + i, 40))) for i in range(300)]
    model = toxicity.fit(labelled(spark, [(t, 1) for _, t in insulting] + [(t, 0) for _, t in clean]))
    rows = documents(spark, [*insulting[:5], insulting[0], *clean[:5], clean[0], *odd_texts()])
    kept = toxicity.not_toxic(rows, model)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.where(F.col("doc_id") >= 1_000).collect()) == sorted(i for i, _ in [*clean[:5], clean[0]])
    assert kept.where(F.col("text").contains("blockhead")).count() == 0
    assert kept.where(F.col("doc_id").isNull() | (F.col("doc_id") < 100)).count() == len(odd_texts())


def test_sent_and_joined_tables_give_equal_evidence(spark):
    pick = random.Random(3)
    rows = [(" ".join(pick.choices("abcdefgh" if i % 4 else "abcxyz", k=pick.randrange(60))), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(labelled(spark, rows))
    texts = documents(spark, [*enumerate(t for t, _ in rows[:80]), (0, rows[0][0]), *odd_texts()])
    few = sorted(((r.doc_id, round(r.evidence, 9)) for r in toxicity.score(texts, model).collect()), key=repr)
    kept = toxicity.not_toxic(texts, model).count()
    model.sent = toxicity.small_table(model.expressions, most=1)
    assert model.sent is None
    assert few == sorted(((r.doc_id, round(r.evidence, 9)) for r in toxicity.score(texts, model).collect()), key=repr)
    assert 0 < kept == toxicity.not_toxic(texts, model).count() < texts.count()


def test_threshold_makes_the_fewest_mistakes():
    x, y, n = np.array([0.0, 1, 2, 3, 9]), np.array([0.0, 0, 1, 1, 0]), np.array([50.0, 5, 4, 6, 1])
    assert best_threshold(x, y, n) == 1.5
    assert best_threshold(x, 1 - y, n) is not None and best_threshold(x, y * 0, n) is None
    assert best_threshold(np.zeros(2), np.array([0.0, 1]), np.array([9.0, 1])) is None
