"""Self-join of documents by the Jaccard similarity of their word n-grams.

Every document's n-grams are put in one order, rare ones first. Two documents can only be similar enough
if they share one of their first n-grams, so only those are shuffled. Where many documents share one, each
meets the most typical of them first; documents already connected need no further comparison, all others
are compared in a second pass, so no link that would connect two groups is missed. Filters on length,
position and suffix drop most pairs, and each remaining pair is verified once on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicio.llm.components import components
from indicio.llm.staging import staged
from indicio.llm.text import blocks, word_hashes

FREQUENT = 1 << 17  # n-grams whose counts order the rest; those left out of the table count as rare
CLASSES = 128  # value classes of the suffix filter
PARITIES = 2 * CLASSES  # finer classes, of which only even or odd is kept
MOST = 127  # n-grams of a class that are counted; a class that reaches it may hold any number
FEW = 1_000_000  # ids that are broadcast to pick out texts; more of them are joined by shuffling
SALTED = 20_000  # documents that meet at one n-gram before they are dealt out to several places
_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similar:
    """Words in an n-gram and the least similarity, in percent."""

    words: int = 5
    percent: int = 75


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, 64-bit hash) of each text's distinct n-grams, sorted; a shorter text is one n-gram."""
    tokens, lengths = word_hashes(texts)
    tokens = _mixed(tokens)
    factors = _mixed(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    windows = np.zeros(len(tokens), np.uint64)
    for k, factor in enumerate(factors):
        windows[: max(len(tokens) - k, 0)] += tokens[k:] * factor
    short = np.flatnonzero((lengths > 0) & (lengths < words))
    windows[begins[short]] = 0
    for k, factor in enumerate(factors):
        at = begins[short[lengths[short] > k]]
        windows[at] += tokens[at + k] * factor
    size = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), size)
    ends = np.cumsum(size)
    grams = _mixed(windows[np.arange(len(doc)) + np.repeat(begins - ends + size, size)])
    _sort_each(grams, ends)
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])
    return doc[new], grams[new]


def _sort_each(values: np.ndarray, ends: np.ndarray) -> None:
    """Sort each stretch of `values` in place."""
    start = 0
    for end in ends.tolist():
        values[start:end].sort()
        start = end


def profiles(documents: DataFrame, rule: Similar) -> DataFrame:
    """Per row its set's size, digest (a, b), value classes and parities; and extra rows that count n-grams."""

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in blocks(texts, 8_000_000):
                doc, grams = ngram_sets(texts[part], rule.words)
                n = len(texts[part])
                size = np.bincount(doc, minlength=n)
                ends = np.concatenate([[0], np.cumsum(size)])
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (grams, _mixed(grams ^ _ODD))]
                fine = np.bincount(doc * PARITIES + (grams % np.uint64(PARITIES)).astype(np.int64), minlength=n * PARITIES)
                classes = fine.reshape(n, 2, CLASSES).sum(axis=1)
                parity = np.packbits(fine.reshape(n, PARITIES).astype(np.uint8) & 1, axis=1).view(np.int64)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].to_numpy(), "n": size,
                                    "a": (sums[0][ends[1:]] - sums[0][ends[:-1]]).view(np.int64),
                                    "b": (sums[1][ends[1:]] - sums[1][ends[:-1]]).view(np.int64),
                                    "classes": list(np.minimum(classes, MOST).astype(np.int8)),
                                    "parity": list(parity), "gram": None, "times": None})
                values, times = np.unique(grams, return_counts=True)
                top = np.flatnonzero(times > 1)
                top = top[np.argsort(-times[top], kind="stable")][:FREQUENT]
                yield pd.DataFrame({"doc_id": None, "n": None, "a": None, "b": None, "classes": None, "parity": None,
                                    "gram": values[top].view(np.int64), "times": times[top]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        profile, f"doc_id {kind}, n long, a long, b long, classes array<tinyint>, parity array<long>, gram long, times long")


def first_ngrams(documents: DataFrame, rule: Similar, grams: np.ndarray, times: np.ndarray) -> DataFrame:
    """doc_id, bucket and rank of the n-grams of each row that any partner must share one of.

    `grams` is sorted and `times` has their counts. A bucket is the upper 48 bits of the n-gram's hash; the
    lower 16 are 0, or for a very frequent n-gram deal its documents out to several places. The upper half
    of a rank is smaller the more of the row's n-grams are frequent, the lower is the n-gram's place.
    """

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = np.zeros(1 << 24, bool)  # by the upper bits; spares most n-grams the search
        listed[grams >> np.uint64(40)] = True
        for batch in batches:
            texts, docs = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in blocks(texts):
                doc, found = ngram_sets(texts[part], rule.words)
                count = np.ones(len(found), np.int64)
                maybe = np.flatnonzero(listed[found >> np.uint64(40)])
                if len(maybe):
                    at = np.minimum(np.searchsorted(grams, found[maybe]), len(grams) - 1)
                    count[maybe] = np.where(grams[at] == found[maybe], times[at], 1)
                order = np.lexsort((count, doc))  # stable: by hash among equal counts
                doc, found, count = doc[order], found[order], count[order]
                size = np.bincount(doc, minlength=len(texts[part]))
                rare = 255 * np.bincount(doc, count == 1, minlength=len(size)).astype(np.int64) // np.maximum(size, 1)
                place = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size)
                keep = place < size[doc] - (rule.percent * size[doc] + 99) // 100 + 1
                doc, found, count, place = doc[keep], found[keep], count[keep], place[keep]
                places = np.minimum(count // SALTED, 65534).astype(np.uint64)
                salt = np.where(places > 0, 1 + _mixed(found + doc.astype(np.uint64)) % (places + np.uint64(1)), 0).astype(np.uint64)
                bucket = (found >> np.uint64(16) << np.uint64(16)) | salt
                yield pd.DataFrame({"doc_id": docs[part][doc], "bucket": bucket.view(np.int64), "rank": (rare[doc] << 32) | place})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(first, f"doc_id {kind}, bucket long, rank long")


def _near_in_size(rule: Similar) -> Column:
    """Length and positional filter for columns n and place of the sides l and r.

    N-grams before a shared one number at most the smaller place, those after it at most the smaller rest.
    """
    c = F.col
    reach = F.least("l.place", "r.place") + F.least(c("l.n") - c("l.place"), c("r.n") - c("r.place"))
    return (100 * F.least("l.n", "r.n") >= rule.percent * F.greatest("l.n", "r.n")) & (reach >= _need(rule))


def _need(rule: Similar) -> Column:
    """The n-grams that two sets of these sizes must share."""
    return F.ceil(rule.percent * (F.col("l.n") + F.col("r.n")) / (100 + rule.percent))


def _enough_ahead(rule: Similar) -> Column:
    """Filter for columns n, place and ahead of the sides l and r, for the first n-gram that two sets share.

    No n-gram before it is shared, so both sides must have enough from there on; a pair may fail at later ones.
    `ahead` leaves out first n-grams that no other group has. This holds only up to where the first n-grams of
    either side end, so the larger of both counts is the limit.
    """
    c = F.col
    rest = F.least(c("l.n") - c("l.place"), c("r.n") - c("r.place"))
    return (100 * F.least("l.n", "r.n") >= rule.percent * F.greatest("l.n", "r.n")) & (
        F.least(rest, F.greatest("l.ahead", "r.ahead")) >= _need(rule))


def _differ_little(rule: Similar) -> Column:
    """Cheap filter for columns n and parity of the sides l and r, also inside a join.

    A class that is even in one set and odd in the other holds an n-gram that only one of them has.
    """
    odd = [F.bit_count(F.col("l.parity")[i].bitwiseXOR(F.col("r.parity")[i])) for i in range(PARITIES // 64)]
    return sum(odd[1:], odd[0]) <= F.col("l.n") + F.col("r.n") - 2 * _need(rule)


def _enough_in_common(rule: Similar) -> Column:
    """Suffix filter for columns n and classes of the sides l and r.

    Both sets are split in classes by value; no class holds more shared n-grams than either side has.
    """
    most = lambda a, b: F.when(F.least(a, b) < MOST, F.least(a, b).cast("int")).otherwise(1 << 24)
    shared = F.aggregate(F.zip_with("l.classes", "r.classes", most), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return shared >= _need(rule)


def _candidates(met: DataFrame, sets: DataFrame, rule: Similar) -> DataFrame:
    """Each pair (a, b) of `met` (columns l and r) once, if it passes all filters; smaller id first."""
    pairs = (met.where(_near_in_size(rule)).where("l.doc_id <> r.doc_id")
             .select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct())
    side = lambda name, key: sets.select(F.col("doc_id").alias(key), F.struct("n", "classes", "parity").alias(name))
    return pairs.join(side("l", "a"), "a").join(side("r", "b"), "b").where(
        _differ_little(rule) & _enough_in_common(rule)).select("a", "b").distinct()


def _verified(pairs: DataFrame, documents: DataFrame, rule: Similar) -> DataFrame:
    """The pairs (a, b) whose whole texts are similar enough, each compared once."""
    pairs = staged(pairs, "candidates")
    wanted = staged(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted")
    wanted = F.broadcast(wanted) if wanted.count() <= FEW else wanted  # spares all other texts a shuffle
    texts = staged(documents.select("doc_id", "text").join(wanted, "doc_id"), "texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [t for pair in zip(batch["text_a"], batch["text_b"]) for t in pair]
            for part in blocks(both):
                part = slice(part.start // 2 * 2, part.stop // 2 * 2)  # a pair is worked on where it ends
                if part.start == part.stop:
                    continue
                doc, grams = ngram_sets(both[part], rule.words)
                size = np.bincount(doc, minlength=part.stop - part.start).reshape(-1, 2)
                pair = doc // 2
                _sort_each(grams, np.cumsum(size.sum(axis=1)))
                twice = pair[1:][(pair[1:] == pair[:-1]) & (grams[1:] == grams[:-1])]
                shared = np.bincount(twice, minlength=len(size))
                good = (100 * shared >= rule.percent * (size.sum(axis=1) - shared)) & (shared > 0)
                yield batch.iloc[part.start // 2 : part.stop // 2].loc[good, ["a", "b"]]

    kind = texts.schema["doc_id"].dataType.simpleString()
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInPandas(verify, f"a {kind}, b {kind}")


def similar_groups(documents: DataFrame, rule: Similar = Similar()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id reached by links) of every row.

    Reads `doc_id` and `text` only. Null texts and texts without words have no n-gram and no link; a
    row without an id has no component. Of rows with the same id, all links count for the id.
    """
    found = staged(profiles(documents, rule), "profiles")
    frequent = (found.where("gram is not null").groupBy("gram").agg(F.sum("times").alias("times"))
                .orderBy(F.desc("times"), "gram").limit(FREQUENT).toPandas().astype("int64"))
    grams, times = frequent["gram"].to_numpy().view(np.uint64), frequent["times"].to_numpy()
    order = np.argsort(grams)
    sets = found.where("gram is null")
    filled = sets.where("n > 0 and doc_id is not null")
    same = filled.groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"))
    equal = staged(filled.join(same, ["n", "a", "b"]).select("doc_id", "first", "n", "classes", "parity"), "equal_sets")
    single = equal.where("doc_id = first")

    # Of documents that share an n-gram, the one with the fewest rare n-grams is met by all others.
    typical = Window.partitionBy("bucket").orderBy("rank", "doc_id")
    shared = (first_ngrams(documents, rule, grams[order], times[order])
              .withColumn("head", F.first(F.struct("doc_id", "rank")).over(typical))
              .withColumn("following", F.lead("doc_id").over(typical))
              .where("bucket & 65535 > 0 or following is not null or head.doc_id <> doc_id"))
    place = lambda rank: rank.bitwiseAND(0xFFFFFFFF)
    shared = staged(shared.select("doc_id", "bucket", place(F.col("rank")).alias("place"), F.col("head.doc_id").alias("head"),
                                  place(F.col("head.rank")).alias("head_place")), "shared_ngrams")

    met = shared.where("doc_id <> head").groupBy("doc_id", "head").agg(F.first(F.struct("place", "head_place")).alias("at"))
    side = lambda key: equal.select(F.col("doc_id").alias(key), F.col("first").alias(f"{key}_first"), F.col("n").alias(f"{key}_n"))
    met = met.join(side("doc_id"), "doc_id").join(side("head"), "head").select(
        F.struct(F.col("doc_id_first").alias("doc_id"), F.col("doc_id_n").alias("n"), "at.place").alias("l"),
        F.struct(F.col("head_first").alias("doc_id"), F.col("head_n").alias("n"), F.col("at.head_place").alias("place")).alias("r"))
    links = staged(_verified(_candidates(met, single, rule), documents, rule), "links")

    # All others: documents that share an n-gram but are not connected yet.
    groups = single.select("doc_id", "n").join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    placed = staged(shared.select("doc_id", F.expr("bucket & ~65535L").alias("gram"), "place").join(groups, "doc_id"), "placed")
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # Most n-grams that a document can share with another group, from each place on: those listed here and all after its first ones.
    onward = Window.partitionBy("doc_id").orderBy(F.desc("place"))
    ahead = F.row_number().over(onward) + F.ceil(rule.percent * F.col("n") / 100) - 1
    placed = staged(placed.join(mixed.select("gram"), "gram").withColumn("ahead", ahead)
                    .join(single.select("doc_id", "parity"), "doc_id"), "unconnected")
    main = (placed.groupBy("gram", "component").count()
            .groupBy("gram").agg(F.max(F.struct("count", "component"))["component"].alias("main")))
    fields = F.struct("doc_id", "n", "place", "ahead", "component", "parity")
    rest = (placed.join(main, "gram").where("component <> main").select("gram", "main", fields.alias("l"))
            .join(placed.select("gram", fields.alias("r")), "gram")
            .where("l.component <> r.component and (r.component = main or l.doc_id < r.doc_id)")
            .where(_enough_ahead(rule) & _differ_little(rule)))
    more = _verified(_candidates(rest, single, rule), documents, rule)
    final = components(links.union(more).union(equal.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))))
    return (sets.select("doc_id", F.col("n").alias("n_shingles"))
            .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
