"""Communities of a weighted graph: groups with more link weight inside than chance explains.

Modularity measures that surplus. Every node starts alone. In each turn half of the nodes,
chosen by a hash, may move to the neighbouring community that raises modularity most.
Once turns gain little, communities become the nodes of a smaller graph and move in the
same way, until none joins another. All weights and gains are whole numbers, so a rerun
gives the same communities in whatever order rows arrive.

Each turn is two joins and two aggregations over the links. Its result is written to the
shared folder, so later turns neither plan nor compute it again and don't depend on
executors that were lost. Only one row of totals per turn reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.components import connected_components
from storelens.operators.spread import spread
from storelens.sources import new_output_folder, write_snapshot

WHOLE = "decimal(38,0)"
# A graph counts as settled after this many turns without a gain of 1%.
PATIENCE = 6
FEW_NODES = 1_000_000


def _product(a: Column, b: Column) -> Column:
    """The exact product of two whole numbers, beyond 64 bits."""
    return (a.cast("decimal(19,0)") * b.cast("decimal(19,0)")).cast(WHOLE)


def _settle(links: DataFrame, weight: int, folder: str) -> tuple[DataFrame, int, bool]:
    """Move nodes between communities until modularity hardly rises.

    links: `src`, `dst`, `weight` in both directions, and a row from each node to itself.
    Turns are written under `folder`. Returns `id` and `community`, modularity times the square of `weight`, the links' sum,
    and whether any nodes came together.
    """
    nodes = links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree")).withColumn("community", F.col("id"))
    # Every task is told where the nodes are, as long as they are few; the links then needn't move.
    few = nodes.count() <= FEW_NODES

    def told(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if few else df

    best, highest, steady = None, None, 0
    for turn in count():
        near = links.join(told(nodes.select(F.col("id").alias("dst"), F.col("community").alias("near"))), "dst")
        near = near.groupBy(F.col("src").alias("id"), "near").agg(
            F.sum("weight").alias("linked"), F.sum(F.when(F.col("src") != F.col("dst"), F.col("weight")).otherwise(0)).alias("pull")
        )
        sizes = nodes.groupBy(F.col("community").alias("near")).agg(F.sum("degree").alias("size"))
        stays = F.col("near") == F.col("community")
        others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
        gain = _product(F.lit(weight), F.col("pull")) - _product(F.col("degree"), others)
        choices = (
            near.join(nodes, "id")
            .join(told(sizes), "near")
            .groupBy("id", "community", "degree")
            .agg(
                F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "near")).alias("choice"),
                F.sum(F.when(stays, F.col("linked")).otherwise(0)).alias("inside"),
            )
        )
        choices = write_snapshot(choices, f"{folder}/turn-{turn}")
        totals = (
            choices.groupBy("community")
            .agg(
                (_product(F.lit(weight), F.sum("inside")) - _product(F.sum("degree"), F.sum("degree"))).alias("surplus"),
                F.count(F.lit(1)).alias("nodes"),
                F.count_if(~F.col("choice.stays")).alias("restless"),
            )
            .agg(F.sum("surplus"), F.max("nodes"), F.sum("restless"))
            .first()
        )
        surplus, largest, restless = int(totals[0]), totals[1], totals[2]
        steady = 0 if highest is None or 100 * (surplus - highest) > abs(highest) else steady + 1
        if highest is None or surplus > highest:
            best, highest, joined = choices.select("id", "community"), surplus, largest > 1
        if not restless or steady >= PATIENCE:
            return best, highest, joined
        moves = ~F.col("choice.stays") & (F.xxhash64("id", F.lit(turn)) % 2 == 0)
        nodes = choices.select("id", "degree", F.when(moves, F.col("choice.near")).otherwise(F.col("community")).alias("community"))


def find_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its community.

    nodes: column `id`. edges: `src`, `dst` and a whole `weight` above 0, each pair of
    different nodes once. Returns `id` and `community`. Nodes without edges stay alone. If
    no grouping is better than chance, the connected components are the communities.
    """
    folder = new_output_folder(nodes.sparkSession, "communities")
    ids = write_snapshot(nodes.select("id").distinct(), f"{folder}/ids")
    pairs = edges.select("src", "dst", F.col("weight").cast("long").alias("weight"))
    pairs = write_snapshot(pairs, f"{folder}/pairs")
    weight = 2 * (pairs.agg(F.sum("weight")).first()[0] or 0)
    members = ids.withColumn("community", F.col("id"))
    if not weight:
        return members
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    both = pairs.unionByName(back)
    itself = both.select("src", F.col("src").alias("dst"), F.lit(0).cast("long").alias("weight")).distinct()
    links = both.unionByName(itself)
    for level in count():
        links = write_snapshot(links, f"{folder}/links-{level}")
        # Kept by node for all turns, which then sum up a node's links where they lie.
        held = spread(links, links.count(), "src").persist()
        held.count()
        settled, surplus, joined = _settle(held, weight, f"{folder}/level-{level}")
        held.unpersist()
        if not joined:
            break
        moved = settled.select(F.col("id").alias("community"), F.col("community").alias("next"))
        members = members.join(moved, "community", "left").select("id", F.coalesce("next", "community").alias("community"))
        members = write_snapshot(members, f"{folder}/members-{level}")
        links = (
            links.join(settled.select(F.col("id").alias("src"), F.col("community").alias("from")), "src")
            .join(settled.select(F.col("id").alias("dst"), F.col("community").alias("to")), "dst")
            .groupBy(F.col("from").alias("src"), F.col("to").alias("dst"))
            .agg(F.sum("weight").alias("weight"))
        )
    if surplus <= 0:
        return connected_components(ids, pairs).withColumnRenamed("component", "community")
    names = members.groupBy("community").agg(F.min("id").alias("smallest"))
    return members.join(names, "community").select("id", F.col("smallest").alias("community"))
