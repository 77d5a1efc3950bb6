"""Graph analytics on the zone-to-zone trip graph: PageRank and connected components.

Edges are trip counts aggregated per directed zone pair, so the graph is
bounded by the square of the number of zone ids whatever the trip volume.
Both algorithms iterate with DataFrame joins and aggregations; lineage is cut
with reliable checkpoints into the session's checkpoint folder so a lost
executor recomputes at most a few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import work_root
from tripflow.sources.storage import stored


def trip_edges(fct: DataFrame) -> DataFrame:
    """Directed weighted edges ``src, dst, weight`` from trips with both zone ids."""
    rows = fct.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return rows.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def pagerank(
    fct: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of zones on the trip-weighted directed graph; ranks sum to 1.

    Rank of a node without out-edges is spread evenly over all nodes: such a
    node gets one edge to a NULL sink, whose summed contribution (the dangling
    mass) a window over the per-node rows hands to every node. Each iteration
    reads the previous ranks once, so a run of iterations between checkpoints
    is a plan that grows linearly. Iterates until the L1 change between checks
    falls below ``tol``.
    """
    spark = fct.sparkSession
    work_root(spark)
    edges = trip_edges(fct).checkpoint()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = (
        edges.select(F.col("src").alias("id"))
        .union(edges.select(F.col("dst").alias("id")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").cast("bigint").alias("location_id"), F.lit(None).cast("double").alias("rank"))
    weighted = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    dangling = nodes.join(out.select(F.col("src").alias("id")), "id", "left_anti").select(
        F.col("id").alias("src"), F.lit(None).cast(nodes.schema["id"].dataType).alias("dst"), F.lit(1.0).alias("p")
    )
    links = weighted.unionByName(dangling).checkpoint()
    zero = nodes.select("id", F.lit(0.0).alias("v")).checkpoint()
    small = n <= 1_000_000
    base = (1.0 - damping) / n
    everyone = Window.partitionBy()

    def step(ranks: DataFrame) -> DataFrame:
        r = F.broadcast(ranks) if small else ranks
        flow = links.join(r.select(F.col("id").alias("src"), "rank"), "src").select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("p")).alias("v")
        )
        totals = flow.unionByName(zero).groupBy("id").agg(F.sum("v").alias("_in"))
        totals = totals.withColumn("_d", F.sum(F.when(F.col("id").isNull(), F.col("_in"))).over(everyone))
        mass = F.coalesce(F.col("_d"), F.lit(0.0))
        return totals.where(F.col("id").isNotNull()).select(
            "id", (F.lit(base) + F.lit(damping) * (F.col("_in") + mass / F.lit(n))).alias("rank")
        )

    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        prev = ranks
        for _ in range(check_every):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        delta = ranks.alias("a").join(prev.alias("b"), "id").agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
        if delta < tol:
            break
    return ranks.select(F.col("id").cast("bigint").alias("location_id"), "rank")


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links ``(a, b)``.

    Returns ``(node, component)`` for every linked node, ``component`` being
    the smallest node that it reaches. Alternates two steps until nothing
    changes: every node tells its larger neighbours, then its smaller ones,
    about the smallest node that it knows. The number of links never grows,
    and hubs are split by adaptive joins, since no step gathers a node's links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = state
        both = links.union(links.select("low", "high"))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        up = both.join(least, both.high == least.node).where("low > node").select(F.col("low").alias("high"), F.col("least").alias("low"))
        up = up.distinct()
        root = up.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        down = up.join(root, up.high == root.node).select(F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))))
        links = stored(down.select("col.high", F.col("col.least").alias("low")).where("high <> low").distinct(), "links")


def connected_components(fct: DataFrame, min_trips: int = 5) -> DataFrame:
    """Components of the undirected graph of zone pairs with at least ``min_trips`` trips.

    Trips in both directions add up; self-pairs carry no link. Every zone seen
    as a pickup or dropoff is a node; a component is named by its smallest id.
    """
    pu, do = F.col("pu_location_id"), F.col("do_location_id")
    trips = stored(fct.groupBy(pu, do).agg(F.count(F.lit(1)).alias("trips")), "zone-pairs")
    pairs = (
        trips.where(pu.isNotNull() & do.isNotNull() & (pu != do))
        .groupBy(F.least(pu, do).alias("a"), F.greatest(pu, do).alias("b"))
        .agg(F.sum("trips").alias("trips"))
        .where(F.col("trips") >= min_trips)
    )
    nodes = trips.select(pu.alias("node")).union(trips.select(do)).where(F.col("node").isNotNull()).distinct()
    labels = nodes.join(components(pairs.select("a", "b")), "node", "left")
    labels = stored(labels.select("node", F.coalesce("component", "node").alias("component")), "zone-components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("bigint").alias("location_id"), F.col("component").cast("bigint").alias("component_id"), "component_size"
    )


def shortest_paths(links: DataFrame) -> DataFrame:
    """The least total cost from ``a`` to ``b`` over links ``(a, b, cost)`` for every connected pair of different nodes.

    Costs are not negative. Every round joins the best paths so far with each other, so
    the links that a path may have double; two paths that stayed as they were have met
    before and are left out. It ends when no path gets cheaper. Work grows with the cube
    of the nodes: meant for zones, not for trips.
    """
    paths = links.where("a <> b").groupBy("a", "b").agg(F.min("cost").alias("cost"), F.lit(True).alias("changed"))
    while True:
        paths = stored(paths, "paths")
        if paths.where("changed").isEmpty():
            return paths.drop("changed")
        left = paths.select("a", F.col("b").alias("via"), F.col("cost").alias("first"), "changed")
        right = paths.select(F.col("a").alias("via"), "b", F.col("cost").alias("second"), "changed")
        halves = [(left.where("changed"), right), (left.where("NOT changed"), right.where("changed"))]
        joined = [x.drop("changed").join(y.drop("changed"), "via").where("a <> b").select("a", "b", (F.col("first") + F.col("second")).alias("cost")) for x, y in halves]
        longer = joined[0].union(joined[1]).groupBy("a", "b").agg(F.min("cost").alias("cost"))
        both = paths.select("a", "b", "cost", F.col("cost").alias("before")).unionByName(longer, allowMissingColumns=True)
        found = both.groupBy("a", "b").agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
        paths = found.select("a", "b", "cost", F.coalesce(F.col("cost") < F.col("before"), F.lit(True)).alias("changed"))


def zone_travel_times(fct: DataFrame) -> DataFrame:
    """The quickest chain of median travel times between any two zones that trips connect, directly or not.

    ``direct_minutes`` is the exact median over a pair's own trips, NULL without any.
    """
    trips = fct.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND pu_location_id <> do_location_id")
    direct = trips.groupBy("pu_location_id", "do_location_id").agg(F.count("*").alias("direct_trips"), F.median("trip_duration_minutes").alias("direct_minutes"))
    direct = stored(direct, "direct-times")
    best = shortest_paths(direct.toDF("a", "b", "trips", "cost").drop("trips"))
    best = best.toDF("pu_location_id", "do_location_id", "quickest_minutes")
    return best.join(direct, ["pu_location_id", "do_location_id"], "left").select(
        "pu_location_id", "do_location_id", F.coalesce("direct_trips", F.lit(0)).alias("direct_trips"), "direct_minutes", "quickest_minutes"
    )
