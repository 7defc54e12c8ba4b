"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicio.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node of `links` (columns a, b).

    Each pass points every node to its smallest neighbour, follows that pointer once more, and shrinks
    the graph to the nodes pointed to. A component's smallest node is never pointed elsewhere, so the
    passes end when no link is left, after a number that grows with the logarithm of the nodes.
    """
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        least = staged(least, "pointers")
        follow = least.select(F.col("node").alias("to"), F.col("to").alias("further"))
        step = staged(least.join(follow, "to").select("node", F.col("further").alias("to")), "pointers")
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("to").alias("c"))
        right = step.select(F.col("node").alias("b"), F.col("to").alias("d"))
        links = staged(links.join(left, "a").join(right, "b").where("c <> d")
                       .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1].select("node", F.col("to").alias("component"))
    for step in reversed(steps[:-1]):
        onward = found.select(F.col("node").alias("to"), "component")
        found = step.join(onward, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
