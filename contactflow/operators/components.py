"""Connected components of a node-key membership graph, as iterated DataFrame joins.

Two nodes are connected when they share a key (an email, a phone), directly
or through a chain. Nodes are never paired with each other: every key only
reports the smallest representative among its members, so the work per
round is linear in the memberships even when one key holds a third of all
nodes (the per-key minimum is a grouped min with map-side partial
aggregation, and the joins are ordinary shuffle joins that adaptive
execution splits when a key is skewed).

Each round contracts the graph:

1. every key takes the smallest representative among its members, and every
   representative points to the smallest of those over its keys (never
   larger than itself), which links the representatives into trees;
2. the pointers are compressed by repeated jumping (parent of the parent)
   until every representative points at the root of its tree;
3. memberships are rewritten to the roots and deduplicated, and every
   original node follows its representative. A key left with a single
   representative can link nothing more, so its membership is dropped: each
   round works only on the keys that still join two representatives.

Every representative that shares a key with another ends up in a tree of at
least two, so each round at least halves the representatives still linked
to others: the rounds grow with the logarithm of the component size, and a
chain of any length collapses in one round. Each step's table is
checkpointed to the shared folder, which cuts the lineage and lets a lost
executor recompute one step instead of the whole history; the jumps need it
most, since each one joins the previous table with itself and an uncut plan
would double in size with every jump. The loop ends
when no key is left with two representatives; only yes/no answers reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from contactflow.session import materialize


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         key: str = "key") -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for every node.

    ``nodes`` holds one column ``node``; ``memberships`` holds (``node``, ``key``)
    pairs. Nodes without keys are their own component.
    """
    edges = materialize(memberships.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct())
    rep = nodes.select(F.col(node).alias("v")).distinct().withColumn("r", F.col("v"))
    while True:
        key_min = (edges.groupBy("k").agg(F.min("n").alias("km"), F.count(F.lit(1)).alias("__reps"))
                   .filter(F.col("__reps") > 1).drop("__reps"))
        live = edges.join(key_min, "k").persist(StorageLevel.MEMORY_AND_DISK)
        parents = materialize(live.groupBy("n").agg(F.min("km").alias("p")))
        if parents.filter(F.col("p") < F.col("n")).limit(1).count() == 0:
            live.unpersist()
            break
        while True:
            up = parents.select(F.col("n").alias("p"), F.col("p").alias("pp"))
            jumped = materialize(parents.join(up, "p", "left").select(
                "n", F.coalesce(F.col("pp"), F.col("p")).alias("p"),
                (F.coalesce(F.col("pp"), F.col("p")) != F.col("p")).alias("changed")))
            parents = jumped.drop("changed")
            if jumped.filter("changed").limit(1).count() == 0:
                break
        moves = parents.filter(F.col("p") != F.col("n")).withColumnRenamed("p", "to")
        edges = materialize(
            live.select("n", "k").join(moves, "n", "left")
            .select(F.coalesce(F.col("to"), F.col("n")).alias("n"), "k").distinct())
        live.unpersist()
        rep = materialize(
            rep.join(moves.withColumnRenamed("n", "r"), "r", "left")
            .select("v", F.coalesce(F.col("to"), F.col("r")).alias("r")))
    return rep.select(F.col("v").alias(node), F.col("r").alias("label"))
