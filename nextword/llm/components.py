"""Connected components of a graph whose links are rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.shared import saved


def connected_components(links: DataFrame, folder: str, seed: int = 1) -> DataFrame:
    """The component of each node of `links(a long, b long)`: node, component (its smallest node).

    Randomised contraction (Boegeholz, Brand and Todor, 2020): in each round every node joins the neighbour
    that comes first in a random order, itself included, and the links move on to the nodes that are left.
    These become fewer by a constant factor, so the rounds grow with the logarithm of the nodes. A node with
    very many links is one row of a pre-aggregated minimum. Each round is written under `folder`. Links with
    a null end or from a node to itself say nothing.
    """
    rng, steps = random.Random(seed), []
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = saved(both.where("a <> b").distinct(), f"{folder}/links-0")
    while not left.isEmpty():
        mask = F.lit(rng.getrandbits(63))
        first = F.least(F.min(F.col("b").bitwiseXOR(mask)), F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask)
        steps.append(saved(left.groupBy("a").agg(first.alias("to")), f"{folder}/joined-{len(steps)}"))
        at = lambda side, to: steps[-1].select(F.col("a").alias(side), F.col("to").alias(to))
        moved = left.join(at("a", "x"), "a").join(at("b", "y"), "b").where("x <> y")
        left = saved(moved.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), f"{folder}/links-{len(steps)}")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # Follow each node through the rounds, the last one first.
    ends = steps[-1]
    for step in reversed(steps[:-1]):
        then = ends.select(F.col("a").alias("to"), F.col("to").alias("end"))
        ends = step.join(then, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    ends = saved(ends, f"{folder}/ends")
    smallest = ends.groupBy("to").agg(F.min("a").alias("component"))
    return saved(ends.join(smallest, "to").select(F.col("a").alias("node"), "component"), f"{folder}/components")
