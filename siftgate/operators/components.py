"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and
the number of iterations is logarithmic rather than linear in the length of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siftgate.functions.sql import aliased
from siftgate.operators.joins import salted_join
from siftgate.sources.scratch import IterationCheckpointer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by its smallest node. That root node gets no row of its own.

    `edges_df` must have two non-null columns of the same type. Direction, self-loops and duplicates are ignored.
    """
    normalized_df = (
        edges_df.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    checkpointer = IterationCheckpointer()
    edges_df = checkpointer.replace(normalized_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpointer.replace(
            _small_star(checkpointer.replace(_large_star(edges_df)))
        )
    return edges_df.toDF("node", "component")


def _summarise_neighbourhoods(edges_df: DataFrame) -> DataFrame:
    """Return each node's degree and the `smallest` node in its neighbourhood, including itself."""
    return (
        edges_df.selectExpr("explode(array(high, low)) AS node", "low")
        .groupBy("node")
        .agg(*aliased(smallest="min(low)", _key_rows="count(*)"))
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _summarise_neighbourhoods(edges_df)
        .filter("smallest < node AND _key_rows > 1")
        .isEmpty()
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbourhoods_df = _summarise_neighbourhoods(edges_df).withColumnRenamed(
        "node", "low"
    )
    return (
        salted_join(edges_df, neighbourhoods_df, ["low"], "inner")
        .selectExpr("high", "smallest AS low")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("high").agg(
        *aliased(smallest="min(low)", _key_rows="count(*)")
    )
    joined_df = salted_join(edges_df, min_neighbours_df, ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()
