"""Connected components of a graph with string or numeric node ids."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from tillgate.operators.keys import skew_aware_join
from tillgate.sources.scratch import materialize
from tillgate.sources.shipping import ship_package


def connected_components(edges: DataFrame, links_at_once: int = 500_000) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Each iteration contracts the graph: tasks compute local components, which become the next
    iteration's nodes and are connected where they share a node. Edges are partitioned by one
    endpoint, chosen by a reseeded hash, so a path shrinks by at least about a third per iteration
    and a high-degree node is split like any skewed partition. Tasks merge ``links_at_once`` edges
    at a time, and a single task finishes once at most that many remain. Every iteration is
    materialized to survive executor loss.
    """
    ship_package(edges.sparkSession)
    dtype = edges.schema["a"].dataType.simpleString()
    merge = partial(_merge_links, links_at_once)
    schema = f"node {dtype}, local_root {dtype}"
    levels = []
    for seed in count():
        edges = materialize(edges.select("a", "b"))
        if edges.count() <= links_at_once:
            break
        key_by_a = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
        keyed = edges.withColumn("end", when(key_by_a, col("a")).otherwise(col("b")))
        partitioned = (
            keyed.hint("rebalance", "end").sortWithinPartitions("end").select("a", "b")
        )
        local_roots = materialize(partitioned.mapInPandas(merge, schema))
        levels.append(
            local_roots.groupBy("node").agg(F.min("local_root").alias("root"))
        )
        root_pairs = skew_aware_join(local_roots, levels[-1], ["node"], "inner").select(
            "local_root", "root"
        )
        edges = root_pairs.toDF("a", "b").where(col("a") != col("b")).distinct()

    roots = materialize(
        edges.coalesce(1).mapInPandas(merge, schema).toDF("node", "root")
    )
    for level in reversed(levels):
        joined = skew_aware_join(level, roots.toDF("root", "top"), ["root"])
        roots = materialize(
            joined.select("node", coalesce("top", "root").alias("root"))
        )
    return roots


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest reachable via edges ``(a, b)``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _merge_links(
    links_at_once: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_at_once:
            yield _find_local_roots(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _find_local_roots(pd.concat(buffer))


def _find_local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    root = find_component_roots(*np.split(codes, 2), len(nodes))
    return pd.DataFrame({"node": nodes, "local_root": nodes[root]})
