"""Resolve roots and connected components in a number of passes logarithmic in path length."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull

from rowtide.operators.keyed import aggregate
from rowtide.runtime.scratch import materialize

# Status of a parent chain: it reaches a root, references a missing parent, or enters a cycle.
ROOTED, ORPHAN, LOOP = "rooted", "orphan", "loop"

# Scopes with at most this many edges are solved in a single task, using a few hundred megabytes.
TASK_EDGES = 1_000_000
# Paths up to this length are built eagerly; longer ones only for nodes known to reach a root.
SHORT_PATH = 256
# Materializing a pass costs more than a join, so each pass performs several pointer jumps.
JUMPS_PER_PASS = 3


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve the root of each ``node`` in ``links`` by following its ``parent`` pointers.

    Returns ``node``, ``status``, ``top`` (the root or the missing parent) and ``hops`` (the distance
    to ``top``). The last two are undefined for chains that enter a cycle.
    """
    return _run_pointer_jumping(links, longest_path=0).drop("path")


def resolve_roots_with_paths(links: DataFrame) -> DataFrame:
    """Resolve roots like ``resolve_roots``, adding the ``path`` from the root for rooted nodes.

    Long cycles and orphaned chains would accumulate a quadratic number of unused ids. Paths are
    therefore limited to ``SHORT_PATH`` at first, then recomputed for rooted nodes only if needed.
    """
    is_rooted = col("status") == ROOTED
    resolved = _run_pointer_jumping(links, SHORT_PATH)
    if resolved.where(is_rooted & isnull("path")).count() == 0:
        return resolved
    rooted_links = links.join(resolved.where(is_rooted), "node", "left_semi")
    return resolved.where(~is_rooted).unionByName(
        _run_pointer_jumping(rooted_links, longest_path=None)
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id in its connected ``component``.

    ``edges`` has columns ``scope``, ``low`` and ``high``. Node ids are longs, ``low < high``, and no
    node is in two scopes. The result omits each component's minimum node. Small scopes are solved
    in one task each. Larger ones are first contracted by joins, as in Boruvka's algorithm.
    """
    edges = materialize(edges)
    edge_counts = aggregate(edges, ["scope"], count("*").alias("edges"))
    large_scopes = edge_counts.where(f"edges > {TASK_EDGES}")
    if large_scopes.isEmpty():
        return _find_local_components(edges)
    large_scopes = materialize(large_scopes)
    large_scope_edges = edges.join(large_scopes, "scope", "left_semi")
    parent_links = large_scope_edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    roots = resolve_roots(parent_links).select("node", "top")
    root_components = materialize(
        find_connected_components(_contract_edges(large_scope_edges, roots))
    )
    propagated_components = roots.join(
        root_components.withColumnRenamed("node", "top"), "top", "left"
    ).selectExpr("node", "coalesce(component, top) AS component")
    local_components = _find_local_components(
        edges.join(large_scopes, "scope", "left_anti")
    )
    return local_components.unionByName(propagated_components).unionByName(
        root_components
    )


def _run_pointer_jumping(links: DataFrame, longest_path: int | None) -> DataFrame:
    """Repeatedly advance each unresolved node (null status) using the state of its ``top`` ancestor."""
    state, unresolved_count = _stage_pass(
        links.selectExpr(
            "node",
            "coalesce(parent, node) AS top",
            "if(parent IS NULL, 0, 1) AS hops",
            f"if(parent IS NULL, '{ROOTED}', NULL) AS status",
            "array(node) AS path",
        )
    )
    resolved, previous_count = state.limit(0), None
    # Each pass resolves at least one node, unless all remaining nodes are in or lead to a cycle.
    while unresolved_count and unresolved_count != previous_count:
        ancestors = resolved.unionByName(state).selectExpr(
            "node AS reached", "struct(top, hops, status, path) AS above"
        )
        resolved = resolved.unionByName(state.where("status IS NOT NULL"))
        active_nodes = state.where("status IS NULL")
        for _ in range(JUMPS_PER_PASS):
            active_nodes = _jump_pointers(active_nodes, ancestors, longest_path)
        previous_count = unresolved_count
        state, unresolved_count = _stage_pass(active_nodes)
    return resolved.unionByName(state.fillna({"status": LOOP}))


def _jump_pointers(
    nodes: DataFrame, ancestors: DataFrame, longest_path: int | None
) -> DataFrame:
    within_limit = (
        "true"
        if longest_path is None
        else f"try_add(hops, above.hops) < {longest_path}"
    )
    return nodes.join(
        ancestors, expr("status IS NULL AND top = reached"), "left"
    ).selectExpr(
        "node",
        "coalesce(above.top, top) AS top",
        "try_add(hops, zeroifnull(above.hops)) AS hops",
        f"coalesce(status, if(above IS NULL, '{ORPHAN}', above.status)) AS status",
        f"CASE WHEN above IS NULL THEN path WHEN {within_limit} THEN above.path || path END AS path",
    )


def _stage_pass(state: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the result of a pass and count its unresolved nodes in the same action."""
    observation = Observation()
    materialized = materialize(
        state.observe(observation, expr("count_if(status IS NULL) AS still_open"))
    )
    return materialized, observation.get["still_open"]


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its root (``top``), dropping self-loops and duplicates."""
    for endpoint in ("low", "high"):
        edges = (
            edges.join(roots.withColumnRenamed("node", endpoint), endpoint, "left")
            .withColumn(endpoint, coalesce("top", endpoint))
            .drop("top")
        )
    return (
        edges.where("low != high")
        .selectExpr("scope", "least(low, high) AS low", "greatest(low, high) AS high")
        .distinct()
    )


def _find_local_components(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors do not need this package.
    def label_components(table):
        import numpy as np
        import pyarrow as pa

        endpoints = np.stack([table["low"].to_numpy(), table["high"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        non_root_mask = nodes != nodes[parent]
        return pa.table(
            {"node": nodes[non_root_mask], "component": nodes[parent][non_root_mask]}
        )

    return edges.groupBy("scope").applyInArrow(
        label_components, "node long, component long"
    )
