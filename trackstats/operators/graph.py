"""Graph algorithms as iterated joins and aggregations, checkpointed every round.

Each round is a join of an edge table with the current node values plus a grouped
minimum or sum, which Spark combines map-side; adaptive execution splits the join
partitions of high-degree nodes. Every round's result is written as a reliable
checkpoint in the shared folder, which cuts the lineage so a lost executor costs one
round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackstats.session import fresh_dir, remove_own


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` (undirected).
    Returns (node, component); a node without links is its own component.
    """
    labels = linked_components(edges)
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def linked_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that a link joins to another one.

    NULL ends and self-links of ``edges`` (src, dst) are ignored.

    Every link is kept as (larger node, smaller node). A round first lets each node pass
    its smallest neighbour on to its larger neighbours, then to its smaller ones, which
    draws every component towards a star around its smallest node. The loop runs until
    all components are such stars. Rounds are grouped minima (combined map-side) and
    equi-joins. The minima are stored before they are joined: adaptive execution splits the
    links of a hot node only when both sides of the join come straight from a shuffle.
    Every round is written to the shared folder.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "components")
    rounds = 0

    def stored(df: DataFrame) -> DataFrame:
        """Written and read again: the next round's plan knows nothing of the rounds before."""
        df.write.parquet(f"{folder}/{rounds}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{rounds}")

    links = stored(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while not _all_stars(links):
        rounds += 1
        links = stored(_pass_to_smaller(_pass_to_larger(links).checkpoint()))
    components = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    found = components.unionByName(centres).checkpoint()
    remove_own(spark, folder)
    return found


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either the smaller end of all its links or the larger end of its only one."""
    ends = links.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("up")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
    return nodes.where("up > 1 OR (up = 1 AND least = 0)").agg(F.count(F.lit(1))).first()[0] == 0


def _pass_to_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node with the smallest of the node and its neighbours."""
    smallest = (
        links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .groupBy(F.col("src").alias("node"))
        .agg(F.min("dst").alias("low"))
        .select("node", F.least("node", "low").alias("low"))
        .checkpoint()
    )
    return links.join(smallest, F.col("dst") == F.col("node")).select("src", F.col("low").alias("dst")).distinct()


def _pass_to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours with the smallest of them."""
    smallest = links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("low")).checkpoint()
    moved = links.join(smallest, F.col("src") == F.col("node")).where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return smallest.select(F.col("node").alias("src"), F.col("low").alias("dst")).unionByName(moved).distinct()


def bipartite_pagerank(
    membership: DataFrame,
    weights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """PageRank of members in a bipartite member-group graph.

    ``membership`` has (group, member), one row per distinct pair; ``weights`` has
    (group, weight). The random walk goes from a member to one of its groups, chosen in
    proportion to the group's weight, then to one of that group's members uniformly;
    with probability 1 - damping it restarts at a uniformly chosen member. This is
    PageRank on the member graph where two members are linked through every group they
    share, computed without listing member pairs. Returns (member, pagerank) summing to 1.

    A round joins the edges with the ranks, sums them up per group, and hands the sums on to
    the members. All of it is shuffled: neither ranks nor sums pass through the driver,
    however small they are, since that would add up over the rounds. Every round is written
    to the shared folder.

    The links of this walk are symmetric, so the ranks need not follow it step by step: a
    Chebyshev iteration goes further than each step of the walk, and partly on in the direction
    of the step before, which takes about a fifth of the rounds. It goes on until a step of the
    walk moves less than ``tolerance`` of the total rank.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    spark = membership.sparkSession
    pairs = membership.join(weights, "group")
    out_weight = pairs.groupBy("member").agg(F.sum("weight").alias("out_weight"))
    group_size = pairs.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    folder = fresh_dir(spark, "pagerank")

    def stored(df: DataFrame, name: str) -> DataFrame:
        """Written and read again: the next round's plan knows nothing of the rounds before."""
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    edges = stored(
        pairs.join(out_weight, "member")
        .join(group_size, "group")
        .select("member", "group", (F.col("weight") / F.col("out_weight")).alias("share"), "size"),
        "edges",
    )
    members = stored(edges.select("member").distinct(), "members")
    n = members.count()
    if n == 0:
        remove_own(spark, folder)
        return spark.createDataFrame([], members.schema).select("member", F.lit(None).cast("double").alias("pagerank"))

    # The eigenvalues of a damped step lie between 0 and ``damping``.
    middle, spread = 1 - damping / 2, damping / (2 - damping)
    gain, keep, ratio = 1 / middle, 0.0, spread
    rank, rounds = members.select("member", F.lit(1.0 / n).alias("pagerank"), F.lit(0.0).alias("step")), 0
    while True:
        new = stored(_walk(rank, edges, damping, n).select("member", "pagerank", "step", "walked"), f"round={rounds}")
        if new.agg(F.sum(F.abs(F.col("walked") - F.col("pagerank")))).first()[0] < tolerance:
            break
        step = F.lit(keep) * F.col("step") + F.lit(gain) * (F.col("walked") - F.col("pagerank"))
        rank = new.select("member", (F.col("pagerank") + step).alias("pagerank"), step.alias("step"))
        gain, following = 2 / (middle * (2 - spread * ratio)), spread / (2 - spread * ratio)
        keep, ratio, rounds = following * ratio, following, rounds + 1
    found = new.select("member", F.col("walked").alias("pagerank")).checkpoint()
    remove_own(spark, folder)
    return found


def _walk(rank: DataFrame, edges: DataFrame, damping: float, n: int) -> DataFrame:
    """``rank`` with ``walked``: the ranks of the ``n`` members after one more step of the walk."""
    ranks = rank.select("member", "pagerank").hint("merge")
    mass = edges.join(ranks, "member").groupBy("group").agg(F.sum(F.col("pagerank") * F.col("share")).alias("mass"))
    inflow = edges.join(mass.hint("merge"), "group").groupBy("member").agg(F.sum(F.col("mass") / F.col("size")).alias("inflow"))
    walked = F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
    return rank.join(inflow.hint("merge"), "member", "left").withColumn("walked", walked)
