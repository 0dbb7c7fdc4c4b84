"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
step maps every vertex to the minimum of its closed neighbourhood. Ordering by a reseeded hash
shrinks any graph by a constant fraction, so even a long chain needs only a logarithmic number of
steps. Alternate steps order by vertex id, which collapses a star centred on its minimum vertex
in one step. A component is dropped from the graph once it has contracted to a single vertex.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ledgergate.operators.skew import hot_keys_aggregate, salted_join, get_split_count
from ledgergate.sources.scratch import ScratchTable


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `vertex` and `component` for both endpoints of each edge `a`, `b`, ignoring self-loops.

    Each component is labelled with an arbitrary one of its vertices.
    """
    graph = _deduplicate_edges(edges_df)
    contractions = []
    while not contractions or graph.measured["edges"]:
        contraction = _choose_representatives(graph, step=len(contractions))
        contractions.append(contraction)
        edges_df = graph.rows
        for endpoint in "ab":
            edges_df = _relabel_vertices(
                edges_df, endpoint, contraction.rows, contraction
            )
        graph, previous_graph = _deduplicate_edges(edges_df), graph
        previous_graph.release()
    graph.release()

    # Compose the mappings in reverse order so that each is only joined with a smaller one.
    labels = contractions.pop()
    while contractions:
        earlier, later = contractions.pop(), labels
        labels = ScratchTable(
            _relabel_vertices(earlier.rows, "component", later.rows, earlier)
        )
        earlier.release()
        later.release()
    return labels.rows.select("vertex", "component")


def _deduplicate_edges(edges_df: DataFrame) -> ScratchTable:
    """Drop self-loops and duplicate edges, and materialize the result to truncate the lineage."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    distinct_edges_df = (
        edges_df.where(col("a") != col("b")).select(*endpoints).distinct()
    )
    return ScratchTable(distinct_edges_df, edges=count("*"))


def _choose_representatives(graph: ScratchTable, step: int) -> ScratchTable:
    """Map each vertex to its component after one step, and detect hot vertices by degree."""
    sort_keys = [
        struct(
            xxhash64(lit(step), endpoint) * (step % 2), col(endpoint).alias("vertex")
        )
        for endpoint in "ab"
    ]
    endpoints_df = graph.rows.withColumn("vertex", explode(array("a", "b")))
    vertices_df = endpoints_df.groupBy("vertex").agg(
        F.min(least(*sort_keys))["vertex"].alias("component"),
        count("*").alias("degree"),
    )
    total_degree = 2 * graph.measured["edges"]
    hot_keys = hot_keys_aggregate(
        xxhash64("vertex"), col("degree"), total_degree, get_split_count(endpoints_df)
    )
    return ScratchTable(vertices_df, hot=hot_keys)


def _relabel_vertices(
    df: DataFrame, column: str, mapping_df: DataFrame, step: ScratchTable
) -> DataFrame:
    """Replace the vertices in `column` with their components, leaving unmapped ones unchanged.

    A vertex can only represent its neighbours, so the hot vertices of `step` also cover any
    component that many vertices were mapped to in that step.
    """
    changed_df = mapping_df.where(col("vertex") != col("component"))
    lookup_df = changed_df.select(
        col("vertex").alias(column), col("component").alias("_target")
    )
    joined_df = salted_join(
        df, lookup_df, [column], df.columns, dict(step.measured["hot"])
    )
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")
