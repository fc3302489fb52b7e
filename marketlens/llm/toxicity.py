"""Toxicity scores from two Kneser-Ney word models, one for each class.

One model is learned from toxic texts, one from ordinary ones. Both predict a
word from up to two before it, with absolute discounts, and back off to shorter
runs and in the end to one shared share of each word, so what is rare speaks for
neither class. A text's evidence is the highest mean log-likelihood ratio of any
few words in a row: it finds single insults as well as phrases of ordinary words,
and does not fade in long texts.

Both models hold all expressions of the labelled texts. How much an expression
adds to a score depends on how certain it is that the classes differ in it, so
rare ones say little, and copies of one text no more than the text itself.
Counts and ratios are tables that grow with the labelled texts. While the table of ratios is small, it
is sent to all workers; a larger one is joined to the texts' words, of which a
filter of fixed size lets few others through. Both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.calibration import best_threshold
from marketlens.llm.words import ALPHANUMERIC, HashFilter, Words, mix, read, release_memory, row_key, without
from marketlens.session import materialize

#: Most words of an expression.
ORDER = 3
#: Log of the odds against an expression being used differently by the classes, before any text is seen.
DOUBT = 10.0
#: The surroundings of an expression are the two words this far before it.
AWAY = 8
DISCOUNT = 0.75
#: Words in a row whose ratios are averaged; a shorter text counts as this long.
WINDOW = 4
#: Windows start at every half of their length, so each word lies in two.
HALF = WINDOW // 2
#: Expressions that change a ratio by less than this are left out of the scores.
LEAST_WEIGHT = 0.5
#: Evidence is binned to this width to find the threshold.
BIN = 0.02
#: Rows of counts that a task adds up at once, at 64 bytes each.
HELD_COUNTS = 1_000_000
#: Hashes that a task counts at once.
HELD_SEQUENCES = 4_000_000
#: Most expressions that are sent to all workers, at 16 bytes each.
MOST_SENT = 1_000_000

#: Characters of scripts that put no spaces between words; each counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    #: hash and weight: what each expression adds to the log-likelihood ratio (toxic to ordinary) of its last word.
    expressions: DataFrame
    known: HashFilter
    #: Hashes, in order, and weights, if they are few enough to be sent to all workers.
    sent: tuple[np.ndarray, np.ndarray] | None
    #: Evidence that scores 0.5, and the steepness of the logistic curve there.
    threshold: float = 1.5
    slope: float = 4.0

    def score(self, evidence: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * (evidence - self.threshold)))


def word_runs(texts: pa.Array) -> Iterator[Words]:
    """The words of a column of texts, a bounded number of bytes at a time; NULL has none."""
    return read(pc.replace_substring_regex(texts.fill_null(""), _UNSPACED, r" \1 "), ALPHANUMERIC)


def owners(words: Words) -> np.ndarray:
    """The number of the text that each word belongs to."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def surroundings(words: Words) -> np.ndarray:
    """What tells apart the places where expressions start: two words some way before, else after, else the text."""
    own = owners(words)
    at = np.arange(len(own))
    low, high = words.bounds[:-1][own], words.bounds[1:][own]
    pairs = np.append(words.sequences(2)[0], np.uint64(0))
    before, after = at - AWAY - 1, at + AWAY
    whole = mix(words.hashes[low] * _ODD + words.hashes[high - 1] + (high - low).astype(np.uint64))
    return np.where(before >= low, pairs[np.maximum(before, 0)], np.where(after + 1 < high, pairs[np.minimum(after, len(own) - 1)], whole))


def once_a_text(hashes: np.ndarray, at: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Of the starts ``at``, one for each different expression of each text."""
    return at[np.unique(mix(hashes[at] + own[at].astype(np.uint64) * _ODD), return_index=True)[1]]


def packed(hashes: np.ndarray, toxic: np.ndarray) -> pa.RecordBatch:
    """How often each hash stands in either class. Hashes are cut to 48 bits; those with equal first 16 share a row."""
    found, kind = np.unique(hashes >> np.uint64(16), return_inverse=True)
    n = np.bincount(kind, minlength=len(found))
    n_toxic = np.bincount(kind, toxic, len(found)).astype(np.int32)
    part = (found >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    offsets = pa.array(np.append(first, len(part)), pa.int32())
    columns = found.astype(np.uint32).view(np.int32), n_toxic, n.astype(np.int32) - n_toxic
    lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(part[first]), *lists], names=["part", "rest", "toxic", "ordinary"])


def count_size(labelled: DataFrame, size: int, shorter: HashFilter | None) -> DataFrame:
    """How many texts of each class hold each expression of ``size`` words: hash (its first 48 bits), toxic, ordinary.

    Expressions whose head or tail is not in ``shorter`` are left out.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(shorter)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            is_toxic, done = batch.column(1).to_numpy(zero_copy_only=False) == 1, 0
            for words in word_runs(batch.column(0)):
                own = owners(words)
                hashes, inside = words.sequences(size)
                at = np.flatnonzero(inside)
                if shared.value:
                    listed = shared.value.may_hold(words.sequences(size - 1)[0])
                    at = at[listed[at] & listed[at + 1]]
                at = once_a_text(hashes, at, own)
                held.append((hashes[at], is_toxic[done + own[at]]))
                done, rows = done + len(words.bounds) - 1, rows + len(at)
                if rows >= HELD_SEQUENCES:
                    yield packed(*map(np.concatenate, zip(*held)))
                    held, rows = [], 0
        if rows:
            yield packed(*map(np.concatenate, zip(*held)))
        release_memory()

    rows = labelled.select("text", "toxic").mapInArrow(find, "part int, rest array<int>, toxic array<int>, ordinary array<int>")
    hashed = F.shiftleft(F.col("part").cast("long"), 48).bitwiseOR(F.shiftleft(F.col("rest").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)), 16))
    return (
        rows.repartition("part").select("part", F.inline(F.arrays_zip("rest", "toxic", "ordinary")))
        .groupBy("part", "rest").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .select(hashed.alias("hash"), "toxic", "ordinary")
    )


def lasting_expressions(labelled: DataFrame) -> DataFrame:
    """The expressions whose counts the models need one by one: hash (its first 48 bits).

    Those are all that stand in several toxic texts, or in so many ordinary ones
    that their scaled count exceeds the discount. Of any other, the discount
    leaves the same in each class, so :func:`likelihoods` takes them together.
    An expression is in no more texts than its head and its tail, so longer
    ones are built on those that are listed.
    """
    lasting, shorter, scale = [], None, None
    for size in range(1, ORDER + 1):
        counts = count_size(labelled, size, shorter)
        if scale is None:
            counts = materialize(counts, "word_counts")
            sums = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
            scale = max(sums.toxic or 0, 1) / max(sums.ordinary or 0, 1)
        found = counts.where((F.col("toxic") > 1) | (F.col("ordinary") * scale > DISCOUNT)).select("hash")
        lasting.append(materialize(found, "lasting_expressions"))
        shorter = HashFilter(lasting[-1], "hash")
    return reduce(DataFrame.unionByName, lasting)


def different_places(toxic: DataFrame, known: HashFilter) -> DataFrame:
    """In how many different surroundings the texts hold the expressions that ``known`` lets through: hash, places."""
    shared = toxic.sparkSession.sparkContext.broadcast(known)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_runs(batch.column(0)):
                places = surroundings(words) if len(words.hashes) else words.hashes
                for size in range(1, ORDER + 1):
                    hashes, inside = words.sequences(size)
                    at = np.flatnonzero(inside)
                    at = at[shared.value.may_hold(hashes[at])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[at].view(np.int64)), pa.array(places[at].view(np.int64))], names=["hash", "place"]
                    )
        release_memory()

    places = toxic.select("text").mapInArrow(find, "hash long, place long").distinct()
    return places.groupBy("hash").agg(F.count("*").alias("places"))


def added_up(counts: Iterator[pa.RecordBatch], most: int = HELD_COUNTS) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of equal expressions, as far as ``most`` rows of them reach."""
    held, size = [], 0

    def total() -> pa.Table:
        keys, names = held[0].schema.names[:4], held[0].schema.names
        return pa.Table.from_batches(held).group_by(keys).aggregate([(n, "sum") for n in names[4:]]).rename_columns(names)

    for batch in counts:
        held.append(batch)
        size += batch.num_rows
        if size >= most:
            sums = total()
            held, size = sums.to_batches(), sums.num_rows
            if size > most // 2:  # too many different ones to go on with
                yield from held
                held, size = [], 0
    if held:
        yield from total().to_batches()


def count_texts(labelled: DataFrame, known: HashFilter) -> DataFrame:
    """How many texts of each class hold an expression: hash, size, head, tail, toxic, ordinary, next_toxic, next_ordinary.

    ``head`` is the expression without its last word, ``tail`` without its
    first. The last two columns count the different words that follow it in
    each text. ``known`` says which expressions to count. The row of size 0
    counts all different words of all texts.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(known)
    names = ["hash", "size", "head", "tail", "toxic", "ordinary", "next_toxic", "next_ordinary"]

    def rows(words: Words, is_toxic: np.ndarray) -> Iterator[pa.RecordBatch]:
        own = owners(words)
        shorter = np.zeros(len(own) + 1, np.uint64)
        hashes, inside = words.sequences(1)
        at = once_a_text(hashes, np.flatnonzero(inside), own)
        n = int(is_toxic[own[at]].sum())
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (0, 0, 0, 0, n, len(at) - n, 0, 0)], names=names)
        listed = shared.value.may_hold(hashes)
        for size in range(1, ORDER + 1):
            longer, following = hashes, at[:0]
            if size < ORDER:
                longer, inside = words.sequences(size + 1)
                following = once_a_text(longer, np.flatnonzero(inside), own)
            at = at[listed[at]]
            found, first, kind = np.unique(hashes[at], return_index=True, return_inverse=True)
            counts = by_class(kind, is_toxic[own[at]], len(found))
            heads = following[listed[following]]
            counts += by_class(np.searchsorted(found, hashes[heads]), is_toxic[own[heads]], len(found))
            start = at[first]
            columns = found.view(np.int64), np.full(len(found), size), shorter[start].view(np.int64), shorter[start + 1].view(np.int64), *counts
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
            shorter = np.append(hashes, np.uint64(0))
            hashes, at = longer, following
            if size < ORDER:
                listed = shared.value.may_hold(hashes) & listed[:-1] & listed[1:]

    def by_class(kind: np.ndarray, toxic: np.ndarray, kinds: int) -> list[np.ndarray]:
        n = np.bincount(kind, toxic, kinds).astype(np.int64)
        return [n, np.bincount(kind, minlength=kinds) - n]

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic, done = batch.column(1).to_numpy(zero_copy_only=False) == 1, 0
            for words in word_runs(batch.column(0)):
                texts = len(words.bounds) - 1
                yield from rows(words, is_toxic[done:done + texts])
                done += texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added_up(in_batches(batches))
        release_memory()

    counts = labelled.select("text", "toxic").mapInArrow(count, ", ".join(f"{n} long" for n in names))
    return counts.groupBy(*names[:4]).agg(*(F.sum(n).alias(n) for n in names[4:]))


def likelihoods(counts: DataFrame) -> DataFrame:
    """Kneser-Ney likelihoods of the last word of every expression in both classes: hash, p_toxic, p_ordinary, weight, and the counts.

    ``counts`` has the columns of :func:`count_texts`. Counts of ordinary texts
    are scaled to the size of the toxic ones, so that both classes are
    discounted alike. ``weight`` is what the expression adds to the log-ratio
    of its ``tail``. Expressions that ``counts`` does not list (see
    :func:`lasting_expressions`) take their part in the totals: they stand in one
    toxic text at most, and the discount leaves nothing of their ordinary count.
    """
    sums = counts.where("size = 0").first()
    every = max(sums.toxic, 1) if sums else 1
    scale = every / max(sums.ordinary, 1) if sums else 1.0
    n = {"toxic": F.col("toxic").cast("double"), "ordinary": F.col("ordinary") * scale}
    following = {"toxic": F.col("next_toxic").cast("double"), "ordinary": F.col("next_ordinary") * scale}
    texts = "toxic", "ordinary", "next_toxic", "next_ordinary"
    kinds = tuple(n)
    unlisted = {"toxic": 1 - DISCOUNT, "ordinary": 0.0}  # what the discount leaves of each

    def kept(kind: str) -> Column:
        return F.greatest(n[kind] - DISCOUNT, F.lit(0.0))

    words = counts.where("size = 1")
    discounts = words.agg(
        *(F.coalesce(every - F.sum(kept(k)) - (every - F.sum(n[k])) * unlisted[k], F.lit(0.0)).alias(k) for k in kinds)
    ).first()
    share = (F.col("toxic") + F.col("ordinary")) / (every + (sums.ordinary if sums else 0))
    level = words.select(
        "hash", *texts, *((kept(k) / every + (discounts[k] + DISCOUNT) / every * share).alias(f"p_{k}") for k in kinds)
    ).withColumn("weight", F.log(F.col("p_toxic") / F.col("p_ordinary")))
    levels = [materialize(level, "word_likelihoods")]
    for size in range(2, ORDER + 1):
        runs, shorter = counts.where(F.col("size") == size), levels[-1]
        totals = [F.greatest(n[k], following[k]).alias(f"total_{k}") for k in kinds] + [following[k].alias(f"after_{k}") for k in kinds]
        heads = (
            runs.groupBy("head").agg(*(F.sum(kept(k) - n[k] * unlisted[k]).alias(f"kept_{k}") for k in kinds))
            # A text may go on after the head in several ways, so these can outnumber the texts with the head.
            .join(shorter.select(F.col("hash").alias("head"), *totals), "head")
        )
        tails = shorter.select(F.col("hash").alias("tail"), *(F.col(f"p_{k}").alias(f"tail_{k}") for k in kinds))

        def likelihood(kind: str) -> Column:
            total = F.col(f"total_{kind}")
            seen = kept(kind) / total + (1 - (F.col(f"kept_{kind}") + F.col(f"after_{kind}") * unlisted[kind]) / total) * F.col(f"tail_{kind}")
            return F.when(total > 0, seen).otherwise(F.col(f"tail_{kind}"))

        level = runs.join(heads, "head").join(tails, "tail").select(
            "hash", *texts, *(likelihood(k).alias(f"p_{k}") for k in kinds), "tail_toxic", "tail_ordinary"
        )
        change = F.log(F.col("p_toxic") / F.col("p_ordinary")) - F.log(F.col("tail_toxic") / F.col("tail_ordinary"))
        levels.append(materialize(level.withColumn("weight", change).drop("tail_toxic", "tail_ordinary"), "word_likelihoods"))
    every_level = levels[0]
    for level in levels[1:]:
        every_level = every_level.unionByName(level)
    return every_level.select("hash", "p_toxic", "p_ordinary", "weight", "toxic", "ordinary")


def certainty(toxic: Column, ordinary: Column, share: float) -> Column:
    """How probable it is that the classes really differ in an expression, from how often each holds it.

    ``share`` is the toxic part of all words, which chance alone would give.
    """
    n = toxic + ordinary
    surprise = sum(F.when(k > 0, k * F.log(k / (n * part))).otherwise(0.0) for k, part in ((toxic, share), (ordinary, 1 - share)))
    return 1 / (1 + F.exp(DOUBT - surprise))


def telling_expressions(labelled: DataFrame) -> DataFrame:
    """What each expression adds to the log-likelihood ratio, as far as it is certain: hash, weight."""
    counts = materialize(count_texts(labelled, HashFilter(lasting_expressions(labelled), "hash")), "expression_counts")
    sums = counts.where("size = 0").first()
    share = sums.toxic / max(sums.toxic + sums.ordinary, 1) if sums else 0.0
    if not 0 < share < 1:
        return counts.select("hash", F.lit(0.0).alias("weight")).limit(0)

    def telling(expressions: DataFrame, toxic: Column) -> DataFrame:
        sure = F.col("weight") * certainty(toxic, F.col("ordinary"), share)
        return expressions.withColumn("sure", sure).where(F.abs("sure") >= LEAST_WEIGHT)

    likely = materialize(telling(likelihoods(counts), F.col("toxic")), "likely_expressions").drop("sure")
    # Copies of one text say no more than the text itself.
    places = different_places(labelled.where("toxic = 1"), HashFilter(likely, "hash"))
    placed = likely.join(places, "hash", "left")
    apart = F.when(F.col("weight") > 0, F.least("toxic", F.coalesce("places", F.lit(0)))).otherwise(F.col("toxic"))
    return telling(placed, apart).select("hash", F.col("sure").alias("weight"))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learns from all rows of ``labelled`` (text, toxic 0 or 1).

    Texts whose hash falls into one fifth only set the threshold, the others
    only the word models, so copies never stand on both sides. Without texts
    of both classes the threshold keeps its default.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1))
    rows = materialize(rows.select("text", "toxic", (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("apart")), "labelled_texts")
    learned = rows.where("not apart")
    telling = materialize(telling_expressions(learned), "telling_expressions")
    model = ToxicityModel(telling, HashFilter(telling, "hash"), small_table(telling))
    bins = (
        with_evidence(rows.where("apart").select(F.lit(None).cast("long").alias("doc_id"), "text", "toxic"), model)
        .groupBy(F.round(F.col("evidence") / BIN).alias("bin"), "toxic").count().toArrow()
    )
    x, y, n = (bins.column(c).to_numpy().astype(np.float64) for c in ("bin", "toxic", "count"))
    model.threshold = best_threshold(x * BIN, y, n) or model.threshold
    return model


def small_table(expressions: DataFrame, most: int = MOST_SENT) -> tuple[np.ndarray, np.ndarray] | None:
    """Hashes and weights in order of hash, or None if there are more than ``most``."""
    if expressions.count() > most:
        return None
    rows = expressions.toArrow()
    hashes, weights = rows.column("hash").to_numpy().view(np.uint64), rows.column("weight").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], weights[order]


def found_expressions(words: Words, known: HashFilter) -> tuple[np.ndarray, np.ndarray]:
    """Last words and hashes of the expressions that may be listed, in order of the words."""
    ends, hashes = [], []
    for size in range(1, ORDER + 1):
        own, inside = words.sequences(size)
        at = np.flatnonzero(inside)
        at = at[known.may_hold(own[at])]
        ends.append(at + size - 1)
        hashes.append(own[at])
    end = np.concatenate(ends)
    order = np.argsort(end, kind="stable")
    return end[order], np.concatenate(hashes)[order]


def sent_evidence(spark: SparkSession, model: ToxicityModel) -> Column:
    """The evidence of the column ``text``, from the table that every worker has."""
    shared = spark.sparkContext.broadcast((model.known, *model.sent))

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, listed, weights = shared.value
        for batch in batches:
            texts = []
            for words in word_runs(batch):
                end, hashes = found_expressions(words, known)
                place = np.searchsorted(listed, hashes)
                hit = np.flatnonzero(place < len(listed))
                hit = hit[listed[place[hit]] == hashes[hit]]
                end, weight = end[hit], weights[place[hit]]
                text = np.searchsorted(words.bounds, end, "right") - 1
                # Halves are numbered so that those of two texts never touch.
                halves = np.cumsum(np.append(0, np.diff(words.bounds) // HALF + 3))
                sums = np.bincount(halves[text] + 1 + (end - words.bounds[text]) // HALF, weight, int(halves[-1]) + 1)
                best = np.zeros(len(words.bounds) - 1)
                if len(best):
                    best = np.maximum.reduceat(sums[:-1] + sums[1:], halves[:-1])
                texts.append(np.maximum(best / WINDOW, 0))
            yield pa.array(np.concatenate(texts) if texts else [], pa.float64())
        release_memory()

    return F.arrow_udf(measure, "double")("text")


def joined_evidence(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The evidence of each text that holds expressions, from a join with their table: row_key, evidence."""
    shared = documents.sparkSession.sparkContext.broadcast(model.known)

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lists = []
            for words in word_runs(batch):
                end, hashes = found_expressions(words, shared.value)
                text = np.searchsorted(words.bounds, end, "right") - 1
                hits = pa.StructArray.from_arrays(
                    [pa.array((end - words.bounds[text]).astype(np.int32)), pa.array(hashes.view(np.int64))], names=["at", "hash"]
                )
                lists.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(end, words.bounds), pa.int32()), hits))
            yield pa.concat_arrays(lists)
        release_memory()

    hits = F.arrow_udf(find, "array<struct<at: int, hash: long>>")("text")
    found = documents.select(row_key().alias("row_key"), hits.alias("hits")).select("row_key", F.inline("hits"))
    half = F.floor(F.col("at") / HALF)
    return (
        found.distinct()  # rows that repeat count once
        .join(model.expressions, "hash")
        .select("row_key", F.explode(F.array(half, half + 1)).alias("window"), "weight")
        .groupBy("row_key", "window").agg(F.sum("weight").alias("sum"))
        .groupBy("row_key").agg(F.greatest(F.max("sum") / WINDOW, F.lit(0.0)).alias("evidence"))
    )


def with_evidence(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents``, which has doc_id and text, with its evidence in place of the text."""
    columns = [c for c in documents.columns if c != "text"]
    if model.sent:
        return documents.select(*columns, sent_evidence(documents.sparkSession, model).alias("evidence"))
    found = joined_evidence(documents, model).withColumnRenamed("row_key", "_scored_key")
    keyed = documents.select(*columns, row_key().alias("_own_key"))
    return keyed.join(found, F.col("_own_key") == F.col("_scored_key"), "left").select(
        *columns, F.coalesce("evidence", F.lit(0.0)).alias("evidence")
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scores every whole text: doc_id, evidence, score (0 to 1) and predicted (1 from 0.5 on).

    One row per input row; NULL and empty texts have no evidence and a low
    score. Other columns are not read.
    """
    measured = with_evidence(documents.select("doc_id", "text"), model)
    return measured.withColumn("score", model.score(F.col("evidence"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def not_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below 0.5, with all their columns; NULL and empty texts stay."""
    if model.sent:
        return documents.where(model.score(sent_evidence(documents.sparkSession, model)) < 0.5)
    toxic = joined_evidence(documents, model).where(model.score(F.col("evidence")) >= 0.5).select("row_key")
    # Written first: its size decides whether the texts must be shuffled.
    return without(documents, materialize(toxic, "toxic_documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One fifth of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their label, without the held-out ones; a document is toxic if any of its labels says so."""
    known = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Most texts without a label are left out before the shuffle. Labels grow
    # with the documents, so they are never broadcast.
    hashed = F.xxhash64("doc_id")
    labelled = HashFilter(known.select(hashed.alias("hash")), "hash")
    candidates = documents.where(~held_out()).where(labelled.passes(documents.sparkSession, hashed))
    return candidates.select("doc_id", "text").join(known.hint("merge"), "doc_id").select("text", "toxic")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns from the labelled documents that are not held out and scores all documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit(labelled_texts(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
