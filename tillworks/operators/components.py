"""Connected components of rows linked by shared values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import all_not_null
from tillworks.operators.joins import lookup_join, with_shuffle_hint
from tillworks.runtime.scratch import materialize

# The first passes rank nodes by id. Shared values produce star graphs centred on their lowest id, and
# this ordering contracts a star in a single pass.
PASSES_IN_ID_ORDER = 2


def find_linked_groups(
    df: DataFrame, id_column: str, link_columns: Sequence[str]
) -> DataFrame:
    """Return each id with the `group_id` (lowest id) and `group_size` of its connected component.

    Two rows are linked if they have the same non-null value in one of the `link_columns`, and links
    are followed transitively. Each row gets an edge only to the lowest id that shares its value, so a
    value shared by n rows produces n - 1 edges rather than one per pair.
    """
    nodes = df.withColumnRenamed(id_column, "node")
    link_values = nodes.unpivot("node", list(link_columns), "link", "value").where(
        all_not_null("value")
    )
    min_nodes = (
        link_values.groupBy("link", "value")
        .agg(F.min("node").alias("neighbour"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = lookup_join(link_values, min_nodes, ["link", "value"], "inner").select(
        "node", "neighbour"
    )

    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    linked_nodes = lookup_join(components, component_stats, ["component"], "inner")
    return (
        nodes.select("node")
        .join(linked_nodes, "node", "left")
        .select(
            F.col("node").alias(id_column),
            F.coalesce("lowest", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    `edges` has the columns `node` and `neighbour`. Every pass maps each node to the lowest-ranked of itself
    and its neighbours, ranking by id at first and then in a new pseudo-random order per pass. Randomised
    contraction shrinks any graph, including long chains, by a constant factor, so the number of passes is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges = materialize(edges.where("node <> neighbour"))
    while not edges.isEmpty():
        node_mapping = materialize(_min_rank_neighbours(edges, pass_no=len(mappings)))
        mappings.append(node_mapping)
        edges = materialize(_contract_edges(edges, node_mapping))
    if not mappings:
        return edges.toDF("node", "component")

    # Later passes have fewer nodes, so composing the mappings in reverse keeps the joins small.
    components = mappings.pop()
    for node_mapping in reversed(mappings):
        composed = lookup_join(
            node_mapping,
            with_shuffle_hint(components.toDF("component", "final")),
            ["component"],
        )
        components = composed.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components) if mappings else components


def _min_rank_neighbours(edges: DataFrame, pass_no: int) -> DataFrame:
    def rank(column: str) -> Column:
        return (
            F.col(column)
            if pass_no < PASSES_IN_ID_ORDER
            else F.xxhash64(F.lit(pass_no), column)
        )

    min_endpoint = F.when(rank("node") <= rank("neighbour"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    candidates = edges.select(
        min_endpoint.alias("first"),
        F.explode(F.array("node", "neighbour")).alias("end"),
    )
    return (
        candidates.groupBy("end")
        .agg(F.min_by("first", rank("first")))
        .toDF("node", "component")
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    remapped = lookup_join(
        edges, with_shuffle_hint(node_mapping.toDF("node", "one")), ["node"], "inner"
    )
    remapped = lookup_join(
        remapped,
        with_shuffle_hint(node_mapping.toDF("neighbour", "other")),
        ["neighbour"],
        "inner",
    )
    endpoints = [
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("neighbour"),
    ]
    return remapped.where("one <> other").select(*endpoints).distinct()
