"""Connected components and PageRank over edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def _with_min_parent(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum parent of the node in ``endpoint_col``, or null if that node has no parent."""
    min_parents = edges.groupBy(F.col("child").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return lookup(edges, min_parents, [endpoint_col], "left")


def _rewire(edges: DataFrame) -> DataFrame:
    """Point each child to its grandparent, then link each child's other parents to its minimum parent."""
    child = F.col("child")
    parent = F.col("parent")
    min_parent = F.col("lowest")
    compressed = _with_min_parent(edges, "parent").select(
        child,
        F.coalesce(min_parent, parent).alias("parent"),
        min_parent.isNotNull().alias("moved"),
    )
    is_extra_parent = parent != min_parent
    merged = _with_min_parent(compressed, "child").select(
        F.when(is_extra_parent, parent).otherwise(child).alias("child"),
        min_parent.alias("parent"),
        (F.col("moved") | is_extra_parent).alias("moved"),
    )
    return merged.groupBy("child", "parent").agg(F.bool_or("moved").alias("moved"))


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` has endpoint columns ``a`` and ``b``. Edges point from the larger node to the smaller and are rewired
    until every component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Even long
    chains converge in few iterations, the edge count never grows, and adjacency lists are never collected.
    """
    edges = links.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b"), F.least("a", "b")
    )
    edges = materialize(edges.toDF("child", "parent").distinct(), "edges")
    while True:
        edges = materialize(_rewire(edges), "edges")
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("child").alias("node"), F.col("parent").alias("root")
            )


def connected_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node connected to each member's ``node``, and that component's ``size``.

    The size counts members, and many members may share a node. ``links`` has endpoint columns ``a`` and ``b``.
    """
    labelled = lookup(members, find_component_roots(links), ["node"], "left")
    labelled = labelled.select(
        *members.columns, F.coalesce("root", "node").alias("component")
    )
    return lookup(
        labelled,
        labelled.groupBy("component").agg(F.count("*").alias("size")),
        ["component"],
    )


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``target``.

    Null represents a virtual teleport node. It receives a copy of all flow into dangling nodes, so its score is always
    the sum of theirs, and redistributes it uniformly to all nodes. This avoids a global aggregation per iteration.
    """
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node"), F.lit(0).alias("weight"))
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outflow")), "nodes"
    )
    uniform_probability = F.lit(1 / max(nodes.count(), 1))

    edge_transitions = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select("node", "target", (F.col("weight") / F.col("outflow")).alias("share"))
    from_teleport = nodes.select(
        F.col("node").alias("target"), uniform_probability.alias("share")
    )
    transitions = edge_transitions.unionByName(from_teleport, allowMissingColumns=True)
    dangling_nodes = nodes.filter(F.col("outflow") == 0).select(
        F.col("node").alias("target")
    )
    # The teleport node also distributes the (1 - damping) term, so it needs a score even without dangling nodes.
    teleport_loop = nodes.sparkSession.range(1, numPartitions=1).select(
        F.lit(0.0).alias("share")
    )
    to_teleport = lookup(transitions, dangling_nodes, ["target"]).unionByName(
        teleport_loop, allowMissingColumns=True
    )
    to_teleport = to_teleport.groupBy("node").agg(F.sum("share").alias("share"))
    return transitions.unionByName(to_teleport, allowMissingColumns=True)


def compute_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and a positive ``weight``.

    Scores are initialised uniformly and always sum to 1. Dangling nodes distribute their score to all nodes.
    """
    transitions = materialize(
        _transition_probabilities(materialize(edges, "edges")), "shares"
    )
    is_teleport = F.col("node").isNull()
    contribution = F.col("share") * (
        damping * F.col("score") + F.when(is_teleport, 1 - damping).otherwise(0.0)
    )

    scores = transitions.filter(is_teleport).select(
        F.col("target").alias("node"), F.col("share").alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
        new_scores = (
            lookup(transitions, scores, ["node"])
            .groupBy("target")
            .agg(F.sum(contribution).alias("score"))
        )
        scores = new_scores.withColumnRenamed("target", "node")
    return scores.filter(~is_teleport)
