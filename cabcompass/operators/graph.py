"""Iterative algorithms on tables of edges (`source`, `target`).

Each checkpoints after every pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    try_divide,
)

from cabcompass.operators.joins import SkewJoiner, broadcast_if_small, spread
from cabcompass.scratch import checkpoint, checkpoint_and_measure

_EDGE_COLUMNS = ["source", "target"]


def _join_consecutive_edges(edges: DataFrame) -> DataFrame:
    """Each edge (`first`) with each edge that continues it (`second`), under their outer ends."""
    edge = struct(*edges.drop(*_EDGE_COLUMNS).columns)
    first = edges.select("source", col("target").alias("via"), edge.alias("first"))
    second = edges.select(col("source").alias("via"), "target", edge.alias("second"))
    return spread(first, "via").join(second.hint("shuffle_hash"), "via")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """For each two different, connected nodes: the least total `cost`, and the fewest `legs` at that cost.

    `edges` has one non-negative `cost` per pair. Each pass joins the known paths end to end, which
    doubles the legs allowed; the search is over when no best path needs all of them.
    """
    is_loop = col("source") == col("target")
    paths = checkpoint(
        edges.filter(~is_loop).select(
            *_EDGE_COLUMNS, col("cost").cast("bigint"), lit(1).alias("legs")
        )
    )
    allowed = needed = 1
    while needed == allowed:
        allowed *= 2
        chained = _join_consecutive_edges(paths).select(
            *_EDGE_COLUMNS,
            *(
                (col("first")[name] + col("second")[name]).alias(name)
                for name in ("cost", "legs")
            )
        )
        # One number orders paths by cost, then legs, which keeps the aggregation hash-based.
        base = lit(allowed + 1)
        least = F.min(col("cost") * base + col("legs"))
        best = (
            paths.unionByName(chained.filter(~is_loop))
            .groupBy(_EDGE_COLUMNS)
            .agg(
                call_function("div", least, base).alias("cost"),
                (least % base).cast("int").alias("legs"),
            )
        )
        paths, measured = checkpoint_and_measure(best, legs=F.max("legs"))
        needed = measured["legs"]
    return paths


def weighted_pagerank(
    edges: DataFrame, follow_probability: float, tolerance: float = 1e-12
) -> DataFrame:
    """Each `node`'s long-run `share` under a random walk along edges in proportion to their `weight`.

    With the remaining probability, and always at a dead end, the walk restarts at any node. Each
    pass moves the shares one step along the edges, until they change by less than `tolerance` in all.
    """
    if not 0 < follow_probability < 1:
        raise ValueError("follow_probability must lie strictly between 0 and 1")
    leaving = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    chance = follow_probability * col("weight") / col("leaving")
    steps = broadcast_if_small(
        edges.join(leaving, "source").select(*_EDGE_COLUMNS, chance.alias("chance"))
    )

    # A node's share is what has `arrived` along edges, and an equal part of the rest.
    arrived = col("arrived")
    nodes = (
        edges.select(explode(array(*_EDGE_COLUMNS)).alias("node"))
        .distinct()
        .withColumn("arrived", lit(0.0))
    )
    nodes, measured = checkpoint_and_measure(
        nodes, restart=try_divide(lit(1), count("*")), change=count("*")
    )
    while measured["change"] > tolerance:
        shares = nodes.select(
            col("node").alias("source"), (arrived + measured["restart"]).alias("share")
        )
        moved = shares.join(steps, "source").selectExpr(
            "target AS node", "share * chance AS arrived", "0d AS before"
        )
        summed = moved.union(nodes.select("node", lit(0.0), arrived)).groupBy("node")
        nodes, measured = checkpoint_and_measure(
            summed.agg(
                F.sum(arrived).alias("arrived"), F.sum("before").alias("before")
            ),
            restart=(1 - F.sum(arrived)) / count("*"),
            change=F.sum(F.abs(arrived - col("before"))),
        )
    return nodes.select("node", (arrived + measured["restart"]).alias("share"))


def _link_to_min_neighbour(
    edges: DataFrame, lowest: DataFrame, hubs: SkewJoiner
) -> DataFrame:
    """Point each edge's target at the lowest node known to its source."""
    return hubs.join(edges, lowest, dealt_by="target").selectExpr(
        "target AS source", "lowest AS target"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """For each `node` that is not the lowest of its component, that lowest node as `component`.

    Edges are undirected. This is the alternating large-star, small-star method of Kiveris and
    others, "Connected Components in MapReduce and Beyond" (2014). Edges always point downwards.
    The edges of a hub, such as the centre of a large star, are shared among tasks.
    """
    source, target = col("source"), col("target")
    links = edges.filter(source != target).select(
        greatest(*_EDGE_COLUMNS).alias("source"),
        F.least(*_EDGE_COLUMNS).alias("target"),
    )
    links = checkpoint(links)
    while True:
        upwards = links.select(target.alias("source"), source.alias("target"))
        neighbourhoods = (
            links.unionByName(upwards)
            .groupBy("source")
            .agg(
                F.least(source, F.min(target)).alias("lowest"),
                count("*").alias("degree"),
            )
        )
        unsettled = count_if((col("lowest") != source) & (col("degree") > 1))
        neighbourhoods, measured = checkpoint_and_measure(
            neighbourhoods, unsettled=unsettled, ends=F.sum("degree")
        )
        if not measured["unsettled"]:
            return links.select(source.alias("node"), target.alias("component"))
        hubs = SkewJoiner(neighbourhoods, ["source"], "degree", measured["ends"])
        large_stars = _link_to_min_neighbour(upwards, neighbourhoods, hubs)
        lowest = large_stars.groupBy("source").agg(F.min(target).alias("lowest"))
        small_stars = _link_to_min_neighbour(large_stars, lowest, hubs).unionByName(
            lowest.toDF(*_EDGE_COLUMNS)
        )
        links = checkpoint(small_stars.filter(source != target).distinct())
