"""Connected components, and the actor collaboration graph built on them.

Components are found by randomised contraction: in every round each node
points to the neighbour (or itself) with the smallest hash, edges are rewritten
to the nodes pointed to, and loops and repeats disappear. The hash changes per
round, so the expected number of nodes falls by a constant factor whatever the
graph's shape: a chain of a million nodes takes a few dozen rounds, not a
million. Rounds run until no edge is left. Every round is written to the
shared scratch folder, so lost executors do not replay earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxstar.session import materialize


def _ranked(node: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), node).alias("h"), F.col(node).alias("to"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)``: the smallest id reachable from each linked node.

    ``edges`` has two columns of one orderable type, in any direction. Loops,
    repeats and edges with a null end are ignored, so only nodes with an edge
    to another node appear in the result.
    """
    a, b = edges.columns
    left = materialize(
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "edges")
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        ends = left.union(left.select("b", "a")).toDF("id", "other")
        pointers = materialize(
            ends.groupBy("id").agg(F.min(_ranked("other", len(rounds))).alias("best"))
            .select("id", F.least("best", _ranked("id", len(rounds)))["to"].alias("to")),
            "pointers")
        left = materialize(
            left.join(pointers.toDF("a", "a_to"), "a").join(pointers.toDF("b", "b_to"), "b")
            .where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct(), "edges")
        rounds.append(pointers)
    if not rounds:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("to", "root")
        roots = (rounds.pop().join(later, "to", "left")
                 .select("id", F.coalesce("root", "to").alias("to")))
    roots = materialize(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min("id").alias("component_id"))
    return roots.join(smallest, "to").select("id", "component_id")


def components(nodes: DataFrame, edges: DataFrame, node: str, hub: str) -> DataFrame:
    """``(node, component_id, size)``: the smallest node id of each node's
    component, nodes joined through shared ``hub`` values of ``edges``.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``hub``. Each
    hub links its smallest node to its others, so a hub with many nodes gives
    no more edges than it has nodes.
    """
    first = edges.groupBy(hub).agg(F.min(node).alias("first"))
    linked = connected_components(edges.join(first, hub).select("first", node))
    labels = (nodes.select(node).distinct().join(linked.withColumnRenamed("id", node), node, "left")
              .select(node, F.coalesce("component_id", node).alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component_id").select(node, "component_id", "size")


def actor_components(actors: DataFrame, bridge: DataFrame) -> DataFrame:
    """``(actor_id, component_id, size)`` for every actor of the dimension."""
    out = components(actors.select("actor_id"), bridge.select("actor_id", "movie_id"),
                     "actor_id", "movie_id")
    return out.select(F.col("actor_id").cast("int"), F.col("component_id").cast("int"),
                      F.col("size").cast("long"))
