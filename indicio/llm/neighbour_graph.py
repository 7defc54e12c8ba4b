"""Near-duplicate vectors through a neighbour graph that is refined step by step.

The graph starts from random hyperplanes: vectors sorted by the sides on which they lie have near ones
around them. All links between vectors compared there join their groups, however many there are; only of
weaker pairs are the closest kept. Each pass then compares neighbours of neighbours. Inside each group all
links are counted in blocks, without writing them out. A sample of vectors compared with all others audits
the recall and joins the groups whose links were missed; while recall is too low, more hyperplanes are added.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicio.llm.components import components
from indicio.llm.staging import staged

ORDERS = 16  # sortings by random hyperplanes in a pass
PLANES = 24
BLOCK = 512  # neighbours in a sorting that are compared with each other
NEIGHBOURS = 8
PASSES = 2
ATTEMPTS = 16
CHUNK = 2000  # vectors of a large group that are compared at once
AUDITED = 1000
RECALL = 0.97

log = logging.getLogger(__name__)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable(vectors: DataFrame) -> DataFrame:
    """id and v of the vectors that can be near another one, one row an id.

    Left out are null and zero vectors, those with a null or non-finite component, and those of another
    length than most.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (length["n"] if length else 0)).dropDuplicates(["id"])


def _joined(near: np.ndarray) -> np.ndarray:
    """For each column the first column of its group; `near` has a row for each of the last columns."""
    count = near.shape[1]
    own, first = slice(count - near.shape[0], count), np.arange(count)
    if near.sum() == near.shape[0]:  # each is only near itself
        return first
    while True:
        before = first.copy()
        first[own] = np.where(near, first, count).min(axis=1)
        first = np.minimum(first, np.where(near, first[own, None], count).min(axis=0))
        if (first == before).all():
            return first


def _sorted_neighbours(good: DataFrame, seed: int, least: float, floor: float) -> DataFrame:
    """Pairs (a, b, cosine) of at least `floor` that are close in one of the sortings.

    Vectors that links of at least `least` join, directly or through others, are paired with the first
    of them, with 1 as cosine: one pair a vector holds a group together, whatever its size.
    """

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _unit(batch["v"])
            for k in range(ORDERS):
                planes = np.random.default_rng([seed, k]).normal(size=(rows.shape[1], PLANES))
                side = (rows @ planes > 0) @ (1 << np.arange(PLANES, dtype=np.int64))
                yield batch.assign(sorting=k, side=side)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.iloc[start : start + BLOCK]
                ids, rows = part["id"].to_numpy(), _unit(part["v"])
                linked = []
                for other in ([before] if before else []) + [(ids, rows)]:
                    cosine = rows @ other[1].T
                    linked.append((cosine >= least) | (ids[:, None] == other[0]))
                    cosine[linked[-1]] = -1
                    most = min(NEIGHBOURS, cosine.shape[1])
                    at = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
                    near = np.take_along_axis(cosine, at, axis=1)
                    i, j = np.nonzero(near >= floor)
                    yield pd.DataFrame({"a": ids[i], "b": other[0][at[i, j]], "cosine": near[i, j]})
                first = _joined(np.hstack(linked))
                both = np.concatenate([before[0], ids]) if before else ids
                yield pd.DataFrame({"a": both[first], "b": both, "cosine": 1.0}).query("a != b")
                before = (ids, rows)

    kind = good.schema["id"].dataType.simpleString()
    dealt = good.mapInPandas(sides, f"id {kind}, v {good.schema['v'].dataType.simpleString()}, sorting int, side long")
    n = max(int(good.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = dealt.repartitionByRange(n, "sorting", "side", "id").sortWithinPartitions("sorting", "side", "id")
    return _once(dealt.select("id", "v").mapInPandas(compare, f"a {kind}, b {kind}, cosine double"))


def _once(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "cosine")
            .groupBy("a", "b").agg(F.max("cosine").alias("cosine")))


def _closest(pairs: DataFrame, least: float) -> DataFrame:
    """node, id and linked: each vector's closest neighbours, up to NEIGHBOURS linked and as many weaker ones."""
    linked = (F.col("cosine") >= least).alias("linked")
    both = pairs.select(F.col("a").alias("node"), F.col("b").alias("id"), "cosine", linked).union(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("id"), "cosine", linked))
    place = F.row_number().over(Window.partitionBy("node", "linked").orderBy(F.desc("cosine"), "id"))
    return both.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).select("node", "id", "linked")


def _cosines(pairs: DataFrame, good: DataFrame, floor: float) -> DataFrame:
    """The pairs (a, b) of at least `floor`, with their cosine."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["cosine"] = (_unit(batch["v"]) * _unit(batch["w"])).sum(axis=1)
                yield batch.loc[batch["cosine"] >= floor, ["a", "b", "cosine"]]

    kind = good.schema["id"].dataType.simpleString()
    both = (pairs.join(good.select(F.col("id").alias("a"), "v"), "a")
            .join(good.select(F.col("id").alias("b"), F.col("v").alias("w")), "b"))
    return both.select("a", "b", "v", "w").mapInPandas(compare, f"a {kind}, b {kind}, cosine double")


def _count_links(groups: DataFrame, good: DataFrame, least: float) -> DataFrame:
    """id and n_links, by comparing each group's vectors in pairs of chunks."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    members = (groups.join(sizes, "component").join(good, groups["node"] == good["id"])
               .withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    place = [F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")]

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        unit, chunk = _unit(rows["v"]), rows["chunk"].to_numpy()
        near = unit @ unit.T >= least
        if rows["low"].iat[0] != rows["high"].iat[0]:
            near &= chunk[:, None] != chunk
        np.fill_diagonal(near, False)
        return pd.DataFrame({"id": rows["id"], "n_links": near.sum(axis=1)})

    kind = good.schema["id"].dataType.simpleString()
    return (members.select("component", "id", "v", "chunk", *place).groupBy("component", "low", "high")
            .applyInPandas(count, f"id {kind}, n_links long").groupBy("id").agg(F.sum("n_links").alias("n_links")))


def audit(good: DataFrame, groups: DataFrame, least: float, seed: int = 0) -> tuple[float, DataFrame]:
    """Recall of up to AUDITED vectors, and pairs (a, b) of groups that their links join.

    A vector's recall is the share of its true links that lie inside its group. The mean is over the
    vectors that have links, so that a large group counts no more than its vectors.
    """
    placed = good.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "v", F.coalesce("component", "id").alias("component"))
    chosen = placed.orderBy(F.xxhash64("id", F.lit(seed))).limit(AUDITED).toPandas()
    ids, own = chosen["id"].to_numpy(), chosen["component"].to_numpy()
    unit = _unit(chosen["v"]) if len(chosen) else None

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and unit is not None:
                near = (_unit(batch["v"]) @ unit.T >= least) & (batch["id"].to_numpy()[:, None] != ids)
                others = batch["component"].to_numpy()
                inside = near & (others[:, None] == own)
                i, j = np.nonzero(near & ~inside)
                yield pd.DataFrame({"id": ids, "a": own, "b": own, "links": inside.sum(axis=0)}).query("links > 0")
                yield pd.DataFrame({"id": ids[j], "a": own[j], "b": others[i], "links": 1}).groupby(["id", "a", "b"], as_index=False).sum()

    kind = good.schema["id"].dataType.simpleString()
    true = staged(placed.mapInPandas(search, f"id {kind}, a {kind}, b {kind}, links long"), "audited")
    share = F.sum(F.when(F.col("a") == F.col("b"), F.col("links")).otherwise(0)) / F.sum("links")
    recall = true.groupBy("id").agg(share.alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if recall is None else recall, true.where("a <> b").select("a", "b").distinct()


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """id, n_links, component_id and kept of every row of `vectors` (columns id and v).

    Vectors link if their cosine is at least `least`. Those that `comparable` leaves out link with
    nothing; rows with the same id get the same result; an empty table gives an empty one. An error is
    raised if the audited recall stays below RECALL.
    """
    vectors = vectors.select("id", "v")
    good = staged(comparable(vectors), "vectors")
    floor = 2 * least**2 - 1  # two links away
    pairs, groups = None, None
    for attempt in range(ATTEMPTS):
        more = _sorted_neighbours(good, attempt, least, floor)
        pairs = staged(more if pairs is None else _once(pairs.union(more)), "neighbours")
        for _ in range(PASSES):
            steps = staged(_closest(pairs, least), "lists")
            onward = steps.select(F.col("node").alias("id"), F.col("id").alias("next"), F.col("linked").alias("next_linked"))
            further = (steps.join(onward, "id").where("not (linked and next_linked)")  # those are in one group already
                       .select(F.least("node", "next").alias("a"), F.greatest("node", "next").alias("b")).where("a <> b").distinct()
                       .join(pairs.select("a", "b"), ["a", "b"], "left_anti"))
            pairs = staged(pairs.union(_cosines(further, good, floor)), "neighbours")
        groups = staged(components(pairs.where(F.col("cosine") >= least)), "groups")
        recall, missed = audit(good, groups, least, attempt)
        log.info("audited recall %.3f after %d sortings", recall, (attempt + 1) * ORDERS)
        if not missed.isEmpty():
            pairs = pairs.union(missed.withColumn("cosine", F.lit(1.0)))
            groups = staged(components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(missed)), "groups")
        if recall >= RECALL:
            break
    else:
        raise RuntimeError(f"recall of links is {recall:.3f} after {ATTEMPTS * ORDERS} sortings, below {RECALL}")
    counts = _count_links(groups, good, least).join(groups.withColumnRenamed("node", "id"), "id")
    return (vectors.join(counts, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
