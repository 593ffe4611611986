"""Track a survey question across years, through variable renames and label changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook.workspace import checkpoint, drop_size_estimates


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` link a ``node`` to a smaller ``root``. Root nodes have no output row. This is the
    alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the iteration count is logarithmic in path length, the edge count
    never grows, and a node's neighbours are only aggregated to their minimum, whatever its degree.
    """
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = drop_size_estimates(checkpoint(_small_star(_large_star(edges))))
    return edges


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node with a root has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (name, has_root)"
    )
    node_status = endpoints.groupBy("name").agg(
        F.expr("any(has_root) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _with_smallest_root(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``smallest``, the minimum root of the node in ``endpoint_col``, or null if it has none."""
    min_roots = edges.groupBy(F.col("node").alias("owner")).agg(
        F.min("root").alias("smallest")
    )
    # A null-safe join key is shuffled separately from the aggregation, so the skewed partitions of
    # high-degree nodes can be split.
    return edges.join(min_roots, F.col(endpoint_col).eqNullSafe(F.col("owner")), "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    return _with_smallest_root(edges, "root").selectExpr(
        "node", "nvl(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_root(edges, "node")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def group_variable_families(layouts: DataFrame) -> DataFrame:
    """Group variable names that are connected by shared labels, through chains of any length."""
    normalized_label = "nullif(regexp_replace(trim(lower(var_label)), ' +', ' '), '')"
    var_labels = checkpoint(
        layouts.groupBy("var_name", F.expr(f"{normalized_label} AS wording")).agg(
            F.expr("min(survey_year) AS first_year"),
            F.expr("max(survey_year) AS last_year"),
        )
    )
    # Link each name only to the smallest name with the same label, avoiding all-pairs edges.
    label_roots = var_labels.groupBy("wording").agg(F.min("var_name").alias("root"))
    edges = (
        var_labels.join(label_roots, "wording")
        .selectExpr("var_name AS node", "root")
        .filter("node > root")
    )
    roots = connected_components(edges).withColumnRenamed("node", "var_name")

    year_range_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    variables = (
        var_labels.groupBy("var_name")
        .agg(*year_range_aggs)
        .join(roots, "var_name", "left")
    )
    members = variables.withColumn("family", F.coalesce("root", "var_name"))
    families = members.groupBy("family").agg(
        F.expr("count(*) AS n_names"), *year_range_aggs
    )
    members_with_stats = members.select("var_name", "family").join(families, "family")
    return members_with_stats.select("var_name", *families.columns)
