"""Graph algorithms on the route network. All operators expect complete flights.

Flights are scanned once and aggregated to one edge per route. The algorithms then iterate with
joins and aggregations, checkpointing periodically so that only a few hops have to be recomputed
after an executor is lost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    row_number,
    stack,
    struct,
    when,
    zeroifnull,
)

from offblock.functions.delay import DELAY_THRESHOLD_MINUTES, is_delayed
from offblock.operators.summaries import sum_by_airport, compute_route_stats
from offblock.workspace import broadcast_if_small, checkpoint

_HOPS_PER_CHECKPOINT = 4


def _has_distinct_endpoints() -> Column:
    return col("origin") != col("dest")


def _airports(routes: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each distinct ``airport`` that is the origin or destination of a route."""
    return routes.select(
        *group_keys, explode(array("origin", "dest")).alias("airport")
    ).distinct()


def _propagate_min_labels(
    seeds: DataFrame,
    routes: DataFrame,
    next_label: Column,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Propagate labels along routes until each airport has the minimum label that can reach it.

    ``seeds`` has an ``airport`` and its ``label``. Any other columns identify independent searches,
    and those in ``group_keys`` also restrict the routes a search may use. ``next_label`` computes
    the label sent to the ``dest`` of an edge. The number of hops is unbounded.

    Only labels that improved in the previous hop are propagated. Self-loops carry existing labels
    forward, so each hop reads the previous result only once and several hops fit in one query plan.
    """
    search_keys = [
        column for column in seeds.columns if column not in ("airport", "label")
    ]
    route_edges = routes.filter(_has_distinct_endpoints()).withColumnRenamed(
        "origin", "airport"
    )
    self_loops = _airports(routes, group_keys).withColumn("dest", col("airport"))
    edges = broadcast_if_small(
        route_edges.withColumn("improved", lit(True)).unionByName(
            self_loops.withColumn("improved", explode(lit([True, False]))),
            allowMissingColumns=True,
        )
    )
    current_label = when(col("airport") == col("dest"), col("label"))
    min_label = F.min(current_label.otherwise(next_label))
    aggregates = [
        min_label.alias("label"),
        (~min_label.eqNullSafe(F.min(current_label))).alias("improved"),
    ]
    dest_keys = [*search_keys, col("dest").alias("airport")]

    labels = seeds.withColumn("improved", lit(True))
    while True:
        for _ in range(_HOPS_PER_CHECKPOINT):
            messages = labels.join(edges, [*group_keys, "airport", "improved"])
            labels = messages.groupBy(dest_keys).agg(*aggregates)
        labels = checkpoint(labels)
        if labels.filter("improved").isEmpty():
            return labels.drop("improved")


def find_fewest_legs(flights: DataFrame) -> DataFrame:
    """Find the minimum number of legs and a first stop from each origin to every reachable airport.

    Runs a breadth-first search from all origins at once. A label packs the number of legs and the
    first stop's rank into one integer, so Spark can take the minimum without a sort aggregation.
    """
    rank = row_number().over(Window.partitionBy("origin").orderBy("dest"))
    routes = checkpoint(
        flights.select("origin", "dest")
        .filter(_has_distinct_endpoints())
        .distinct()
        .withColumn("stop_rank", rank)
    )
    leg_increment, label = 2**32, col("label")
    seeds = routes.select(
        "origin",
        col("dest").alias("airport"),
        (col("stop_rank") + leg_increment).alias("label"),
    )
    return (
        _propagate_min_labels(seeds, routes.drop("stop_rank"), label + leg_increment)
        .withColumn("stop_rank", label % leg_increment)
        .join(routes.withColumnRenamed("dest", "first_stop"), ["origin", "stop_rank"])
        .select(
            "origin",
            col("airport").alias("dest"),
            floor(label / leg_increment).cast("int").alias("num_legs"),
            "first_stop",
        )
        .filter(_has_distinct_endpoints())
    )


def find_least_delay_paths(flights: DataFrame, source: str) -> DataFrame:
    """Find each airport's minimum expected delay from ``source`` and its predecessor on that path.

    A leg's cost is the mean delay of its flights, counting early departures as zero. Ties are
    broken by the fewest legs, which prevents zero-cost legs from forming a cycle.
    """
    cost = avg(greatest("dep_delay", lit(0))).alias("cost")
    routes = checkpoint(flights.groupBy("origin", "dest").agg(cost))
    airports = _airports(routes)

    def build_label(
        total_delay: Column, num_legs: Column, predecessor: Column
    ) -> Column:
        return struct(
            total_delay.alias("total_delay"),
            num_legs.alias("num_legs"),
            predecessor.alias("previous"),
        )

    seeds = airports.filter(col("airport") == source).withColumn(
        "label", build_label(lit(0.0), lit(0), lit(None).cast("string"))
    )
    next_label = build_label(
        col("label.total_delay") + col("cost"),
        col("label.num_legs") + 1,
        col("airport"),
    )
    shortest_paths = _propagate_min_labels(seeds, routes, next_label)
    return airports.join(shortest_paths, "airport", "left").select(
        col("airport").alias("airport_code"),
        "label.total_delay",
        col("label.previous").alias("prev_airport"),
    )


def find_delayed_route_clusters(
    flights: DataFrame, threshold: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Find each month's connected components over routes with a mean delay above ``threshold``.

    A cluster is identified by its smallest airport code. All months are processed at once.
    """
    month_keys = ["flight_year", "flight_month"]
    delayed_routes = compute_route_stats(
        flights.filter(_has_distinct_endpoints()), by=month_keys
    ).filter(col("avg_delay") > threshold)
    both_directions = stack(lit(2), "origin", "dest", "dest", "origin").alias(
        "origin", "dest"
    )
    routes = checkpoint(delayed_routes.select(*month_keys, both_directions))
    seeds = _airports(routes, month_keys).withColumn("label", col("airport"))
    members = _propagate_min_labels(seeds, routes, col("label"), month_keys).toDF(
        *month_keys, "airport_code", "cluster_code"
    )
    cluster_keys = [*month_keys, "cluster_code"]
    cluster_sizes = members.groupBy(cluster_keys).agg(count("*").alias("cluster_size"))
    return members.join(cluster_sizes, cluster_keys).select(
        *members.columns, "cluster_size"
    )


def compute_delay_centrality(
    flights: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their number of delayed flights.

    Rank from teleportation and dangling nodes is distributed uniformly. A virtual node with a null
    code holds this shared component, so each iteration is a single join and sum, and no edges are
    needed between all pairs of airports.
    """
    num_delayed = count_if(is_delayed() & _has_distinct_endpoints()).alias("delayed")
    routes = checkpoint(flights.groupBy("origin", "dest").agg(num_delayed))
    airports = sum_by_airport(
        routes, "delayed", dest="delayed_in", origin="delayed_out"
    )
    uniform_share = 1 / max(airports.count(), 1)

    out_weight = F.sum("delayed").over(Window.partitionBy("origin"))
    route_edges = routes.filter(col("delayed") > 0).select(
        "origin", "dest", (damping * col("delayed") / out_weight).alias("share")
    )
    teleport_prob = when(col("delayed_out") > 0, 1 - damping).otherwise(1.0)
    virtual_node = lit(None).cast("string")
    airport_edges = route_edges.union(
        airports.select("airport_code", virtual_node, teleport_prob * uniform_share)
    )
    virtual_edges = airport_edges.groupBy(virtual_node, "dest").sum("share")
    edges = broadcast_if_small(airport_edges.union(virtual_edges))

    join_condition = col("airport_code").eqNullSafe(col("origin"))
    dest_key = col("dest").alias("airport_code")
    incoming_rank = F.sum(col("part") * col("share")).alias("part")
    partial_ranks = airports.select("airport_code", lit(uniform_share).alias("part"))
    for iteration in range(1, iterations + 1):
        partial_ranks = (
            partial_ranks.join(edges, join_condition)
            .groupBy(dest_key)
            .agg(incoming_rank)
        )
        if iteration % _HOPS_PER_CHECKPOINT == 0 or iteration == iterations:
            partial_ranks = checkpoint(partial_ranks)

    shared_rank = partial_ranks.filter(isnull("airport_code")).select("part").scalar()
    centrality = zeroifnull("part") + zeroifnull(shared_rank)
    return airports.join(partial_ranks, "airport_code", "left").select(
        *airports.columns, centrality.alias("centrality")
    )
