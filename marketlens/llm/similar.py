"""Joins documents whose word shingles agree to a given percentage, exactly.

Documents with equal shingle sets count as one set. The join then goes from
coarse to fine:

1. Every set is dealt into parts by shingle hash. Two linked sets differ in
   few shingles, so more parts agree than those can spoil; sets that share a
   part's signature may be similar, and chains of such sets form families.
   No linked pair lies in two families.
2. Families are split into groups of bounded size. Each group keeps the union
   of its shingles. How many of its shingles a query set finds in the union
   bounds its similarity to every member, and only groups whose bound reaches
   the threshold are opened and compared member by member.

Pairs are compared within numpy arrays and never become rows: what leaves a
task is one link per set and group at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.words import NOT_SPACE, HashFilter, mix, read, release_memory, row_key, without
from marketlens.session import materialize

PERCENT, SHINGLE = 90, 3
#: Bits of a shingle; the rest of 64 bits number the texts handled at once.
TOKEN_BITS = 52
#: Cells in which the shingles of a task are counted to find common ones.
COMMON_BITS = 24
#: What a group may hold: the shingles of its sets, and as much again for each set as this.
GROUP_WEIGHT, SET_WEIGHT = 400_000, 400


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct shingles of runs of texts: text number, shingle, number of texts.

    A text of fewer than ``size`` words has its whole sequence as one shingle.
    """
    for start in range(0, len(texts), 1 << (64 - TOKEN_BITS)):
        for words in read(texts.slice(start, 1 << (64 - TOKEN_BITS)), NOT_SPACE):
            counts = np.diff(words.bounds)
            text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
            found = []
            for length in range(1, size + 1):
                hashes, inside = words.sequences(length)
                at = np.flatnonzero(inside) if length == size else words.bounds[:-1][counts == length]
                found.append(text[at] << np.uint64(TOKEN_BITS) | hashes[at] >> np.uint64(64 - TOKEN_BITS))
            both = np.unique(np.concatenate(found))
            yield (both >> np.uint64(TOKEN_BITS)).astype(np.int64), both & np.uint64((1 << TOKEN_BITS) - 1), len(counts)


class Parts:
    """How sets are dealt into parts, by size class.

    For sizes below ``limits[c + 1]`` two linked sets, the smaller of class c,
    differ in at most ``spoiled[c]`` shingles, and the larger one is of class c
    or the next. Of a set's parts with shingles, all but ``spoiled[c]`` agree
    with the other set's. Each set leaves out its empty parts and half of what
    it has beyond ``spoiled[c] + 1``, those that say least, so one part agrees
    which neither leaves out. Sets with fewer filled parts keep all parts.
    """

    def __init__(self, percent: int, largest: int):
        limits = [1]
        while limits[-1] <= largest:
            limits.append(max(limits[-1] + 1, (limits[-1] - 1) * 100 // percent + 1))
        self.limits = np.array(limits)
        self.spoiled = (self.limits[1:] - 1) * (100 - percent) // percent
        self.count = self.spoiled + 2 * (1 + self.spoiled // 10) + 1

    def signatures(self, text: np.ndarray, token: np.ndarray, common: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Signatures of all sets, with the number of their text, in order."""
        sizes = np.bincount(text, minlength=texts)
        own = np.searchsorted(self.limits, sizes, "right") - 1
        spread = mix(token)
        owners, found = [], []
        for scheme in (own, own - 1):
            used = (scheme >= 0) & (self.spoiled[scheme] > 0) & (sizes > 0)
            parts = np.where(used, self.count[scheme], 0)
            begins = np.cumsum(parts) - parts
            inside = used[text]
            part = (spread[inside] >> np.uint64(32)) * parts[text[inside]].astype(np.uint64) >> np.uint64(32)
            cell = begins[text[inside]] + part.astype(np.int64)
            total = np.zeros(int(parts.sum()), np.uint64)
            np.add.at(total, cell, mix(spread[inside]))
            filled = np.bincount(cell, minlength=len(total)) > 0
            telling = filled + np.bincount(cell[~common[inside]], minlength=len(total))
            owner = np.repeat(np.arange(texts), parts)
            held = np.bincount(owner[filled], minlength=texts)
            spare = held - self.spoiled[scheme] - 1
            skipped = np.where(spare >= 0, parts - held + spare // 2, 0)
            order = np.argsort(owner * (1 << 32) + telling, kind="stable")
            order = order[np.arange(len(total)) - begins[owner] >= skipped[owner]]
            number = (order - begins[owner[order]] + (scheme[owner[order]] << 32)).astype(np.uint64)
            owners.append(owner[order])
            found.append(mix(total[order] ^ mix(number)))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return owner[order], np.concatenate(found)[order]


def common_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """Cells of shingles that are frequent in some task's texts; only hints which parts say little."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COMMON_BITS, np.int32)
        for batch in batches:
            for _, token, _ in shingle_sets(batch.column(0), size):
                np.add.at(counts, (token >> np.uint64(TOKEN_BITS - COMMON_BITS)).astype(np.int64), 1)
        mean = counts.mean()
        cells = np.flatnonzero(counts >= 4 + mean + 6 * mean**0.5)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64())], names=["cell"])

    cells = documents.select("text").mapInArrow(count, "cell long").distinct().toArrow().column("cell").to_numpy()
    table = np.zeros(1 << COMMON_BITS, bool)
    table[cells] = True
    return np.packbits(table)


def set_ids(text: np.ndarray, token: np.ndarray, texts: int) -> np.ndarray:
    """A 64-bit id of each set, whatever the order of its shingles."""
    total = np.zeros(texts, np.uint64)
    np.add.at(total, text, mix(token ^ np.uint64(0xA5A5A5A5A5A5)))
    return mix(total + np.bincount(text, minlength=texts).astype(np.uint64)).view(np.int64)


def with_sets(documents: DataFrame, percent: int, size: int) -> DataFrame:
    """doc_id, row_key, n_shingles, set_id (NULL without words) and signatures of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, size))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            sizes, ids, lists = [], [], []
            for text, token, texts in shingle_sets(batch, size):
                count = np.bincount(text, minlength=texts)
                frequent = common[(token >> np.uint64(TOKEN_BITS - COMMON_BITS)).astype(np.int64)]
                owner, found = Parts(percent, int(count.max(initial=1))).signatures(text, token, frequent, texts)
                sizes.append(count)
                ids.append(pa.array(set_ids(text, token, texts), mask=count == 0))
                offsets = np.searchsorted(owner, np.arange(texts + 1))
                lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64))))
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(sizes), pa.int64()), pa.concat_arrays(ids), pa.concat_arrays(lists)],
                names=["n_shingles", "set_id", "signatures"],
            )
        batch = common = lists = None
        release_memory()

    found = F.arrow_udf(run, "struct<n_shingles: long, set_id: long, signatures: array<long>>")("text")
    return documents.select("doc_id", row_key().alias("row_key"), found.alias("s")).select("doc_id", "row_key", "s.*")


def families(sets: DataFrame) -> DataFrame:
    """Sets that may be similar to others: set_id, family."""
    spark = sets.sparkSession
    shared = materialize(
        sets.select("set_id", F.explode("signatures").alias("signature"))
        .groupBy("signature").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
        .where("leader != last").select("signature", "leader"), "shared_signatures",
    )
    known = spark.sparkContext.broadcast(HashFilter(shared, "signature"))

    def thin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            values = lists.flatten().to_numpy(zero_copy_only=False)
            kept = known.value.may_hold(values.view(np.uint64))
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            offsets = np.concatenate([[0], np.cumsum(kept)])[ends]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[kept]))

    hits = sets.select("set_id", F.explode(F.arrow_udf(thin, "array<long>")("signatures")).alias("signature")).distinct()
    links = hits.join(shared, "signature").select("set_id", "leader")
    return components(links).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def members(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of the wanted sets: set_id, tokens. Each task gives a set once, and may add others."""
    known = documents.sparkSession.sparkContext.broadcast(HashFilter(wanted, "set_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for text, token, texts in shingle_sets(batch.column(0), size):
                ids = set_ids(text, token, texts)
                offsets = np.searchsorted(text, np.arange(texts + 1))
                kept = [
                    i for i in np.flatnonzero(known.value.may_hold(ids.view(np.uint64)) & (np.diff(offsets) > 0)).tolist()
                    if ids[i] not in seen and not seen.add(ids[i])
                ]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(token.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[kept], pa.int64()), lists.take(pa.array(kept, pa.int64()))], names=["set_id", "tokens"]
                )
        seen.clear()
        release_memory()

    return documents.select("text").mapInArrow(run, "set_id long, tokens array<long>")


def shared_counts(token: np.ndarray, owner: np.ndarray, rows: np.ndarray, columns: np.ndarray, sets: int) -> np.ndarray:
    """How many shingles each set of ``rows`` shares with each of ``columns``."""
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    new = np.concatenate([[True], token[1:] != token[:-1]])
    number = np.cumsum(new) - 1
    often = np.bincount(number) > 1  # the others are in no two sets
    kept = often[number]
    number, owner = (np.cumsum(often) - 1)[number[kept]], owner[kept]
    total = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        low, high = np.searchsorted(number, [start, start + 4096])
        present = np.zeros((sets, 4096), np.float32)
        present[owner[low:high], number[low:high] - start] = 1
        total += present[rows] @ present[columns].T
    return total


def stars(link: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the first node of its component."""
    first = np.full(len(link), -1)
    for node in range(len(link)):
        if first[node] < 0:
            reached = link[node].copy()
            reached[node] = True
            edge = reached
            while edge.any():
                found = link[edge].any(axis=0) & ~reached
                reached |= found
                edge = found
            first[reached] = node
    return first


def links_of(token: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """Links within one group, or between the sets of two; as :func:`stars`.

    ``groups`` numbers each set's group. Between two groups, a set is only
    compared if its shingles in the other group's union allow a link.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kinds = np.unique(groups)
    link = np.zeros((len(sizes), len(sizes)), bool)
    if len(kinds) == 1:
        rows = columns = np.arange(len(sizes))
    else:
        rows, columns = (np.flatnonzero(groups == g) for g in kinds)
        union = np.unique(token[groups[owner] == kinds[1]])
        found = np.bincount(owner, np.isin(token, union), len(sizes))[rows]
        least = np.maximum(sizes[rows], sizes[rows] + sizes[columns].min() - found)
        rows = rows[100 * found >= percent * least]
    if len(rows):
        common = shared_counts(token, owner, rows, columns, len(sizes))
        near = 100 * common >= percent * (sizes[rows][:, None] + sizes[columns] - common)
        link[np.ix_(rows, columns)] = near
        link[np.ix_(columns, rows)] |= near.T
    return stars(link)


def exact_links(documents: DataFrame, family: DataFrame, percent: int, size: int) -> DataFrame:
    """Links that join all linked sets of every family: a, b."""
    tokens = members(documents, family, size).groupBy("set_id").agg(F.first("tokens").alias("tokens"))
    sets = materialize(tokens.join(family, "set_id"), "family_sets")
    groups = (
        sets.groupBy("family").agg(F.sum(F.size("tokens") + SET_WEIGHT).alias("weight"))
        .select("family", F.ceil(F.col("weight") / GROUP_WEIGHT).cast("int").alias("groups"))
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("groups")).cast("int")
    # A set meets its own group and, in a family of several, each of the others.
    dealt = (
        sets.join(materialize(groups, "family_groups"), "family").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
        .select("family", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "set_id", "tokens")
    )

    def compare(group: pa.Table) -> pa.Table:
        lists = group.column("tokens").combine_chunks()
        ids = group.column("set_id").to_numpy()
        first = links_of(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64), group.column("own").to_numpy(), percent
        )
        linked = first != np.arange(len(first))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    return dealt.groupBy("family", "one", "two").applyInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """Groups of documents linked by sets of ``size``-word shingles with a Jaccard similarity of ``percent`` or more.

    Returns doc_id, row_key, n_shingles, component_id (the smallest doc_id
    that can be reached by links) and stays (true for one document of each
    group, that with the smallest id), one row per input row. Words are runs
    of characters other than ASCII white space, A-Z count as a-z. Texts that
    are NULL or without words have no shingles and are linked with nothing.
    Sets are told apart by 64-bit and shingles by 52-bit hashes. Other columns
    are not read.
    """
    sets = materialize(with_sets(documents, percent, size), "shingle_sets")
    near = components(exact_links(documents, families(sets), percent, size)).withColumnRenamed("node", "set_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    copies = sets.where("set_id is not null").groupBy("set_id").agg(first, F.count("*").alias("n"))
    copies = materialize(copies.join(near, "set_id", "left"), "distinct_sets")
    least = copies.where("component is not null").groupBy("component").agg(F.min("first").alias("least"))
    # Only sets with copies or links; written first, so that frequent sets can be split in the join.
    known = materialize(
        copies.join(materialize(least, "components"), "component", "left").where("n > 1 or component is not null")
        .select("set_id", F.coalesce("least", "first").alias("kept")), "set_components",
    )
    return sets.join(known, "set_id", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("kept.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("kept.row_key") == F.col("row_key"), F.lit(True)).alias("stays"),
    )


def one_per_group(documents: DataFrame, percent: int = PERCENT, size: int = SHINGLE) -> DataFrame:
    """One document of each group of similar ones, with all its columns; the first of repeated rows."""
    groups = materialize(similar_documents(documents, percent, size), "similar_documents")
    gone = groups.where("not stays").select("row_key")
    repeated = materialize(
        groups.where("stays and n_shingles > 0").groupBy("row_key").count().where("count > 1").select("row_key"), "repeated_rows"
    )
    kept = without(documents, gone.union(repeated))
    again = documents.join(repeated.withColumnRenamed("row_key", "_kept_key"), row_key() == F.col("_kept_key"), "left_semi")
    return kept.union(again.dropDuplicates(["doc_id", "text"]))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups the documents table by similar wording."""
    found = similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")
