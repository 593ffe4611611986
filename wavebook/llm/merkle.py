"""Merkle manifests: one root digest for a whole dataset, and a short inclusion proof for each row.

Each source has a tree over its rows, and a top-level tree combines the per-source *subroots* into
the root. Each level is built with a pivot: conditional aggregates turn each group of children into
one column per slot. The parent is the hash of the concatenated columns, and a child's siblings are
all the columns but its own. Digests are lowercase hex SHA-256 strings, and parents hash that text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook import storage
from wavebook.functions.text import quote_name
from wavebook.llm.columns import join_lookup_table
from wavebook.operators.scaling import broadcast_if_small, running_totals
from wavebook.session import run_concurrently
from wavebook.workspace import checkpoint, qualify_path

FANOUT = 16
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, from leaf to root: the concatenated digests of the left and right siblings.
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Hash a row, encoding each value as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""

    def encode_column(name: str) -> Column:
        value = F.col(quote_name(name)).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.sha2(F.concat(*map(encode_column, columns)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof, without the rest of the manifest."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_with_siblings)


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a dataset. ``root`` is None if the dataset is empty.

    Each node has a ``digest`` and is identified within its level by ``tree`` and ``index``.
    ``levels`` holds the internal nodes, bottom-up, each with its child digests in slot columns.
    """

    columns: Sequence[str]
    fanout: int
    root: str | None
    leaves: DataFrame
    levels: Sequence[DataFrame]

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``, which changes whenever the source does."""
        [subroot_level] = (level for level in self.levels if "subroot" in level.columns)
        return subroot_level.selectExpr("child_tree AS source", "subroot")

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf."""
        return self._proven(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row, returning its stored proof, ``folded_root`` and a ``verified`` flag.

        Each row is matched to the leaf with the same digest, falling back to the first leaf with
        the same id. A row with an unknown id gets only the ``root`` and fails verification. Only
        digests are shuffled.
        """
        first_leaf = F.min(F.struct("tree", "index", "digest"))
        leaves_by_digest = self.leaves.groupBy("digest").agg(first_leaf.alias("equal"))
        leaves_by_id = self.leaves.groupBy("doc_id").agg(first_leaf.alias("namesake"))
        hashed = docs.select("doc_id", leaf_digest(self.columns).alias("found"))
        hashed = join_lookup_table(hashed, leaves_by_digest, {"digest": F.col("found")})
        hashed = join_lookup_table(hashed, leaves_by_id, {"doc_id": F.col("doc_id")})
        matched = hashed.selectExpr(
            "doc_id", "found", "nvl(equal, namesake) AS recorded"
        )
        return (
            self._proven(matched.select("doc_id", "found", "recorded.*"), "found")
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("found"), F.col("proof"))
            )
            .withColumn("verified", F.expr("(folded_root = root) IS TRUE"))
            .drop("found")
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``leaf`` for manifest rows missing from or modified in ``docs``."""
        current_leaves = docs.select("doc_id", leaf_digest(self.columns))
        return self.leaves.selectExpr("doc_id", "digest AS leaf").exceptAll(
            current_leaves
        )

    def changes(self, newer: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ, with its ``change``: added, removed or changed.

        No text is read, and only the leaves of sources whose subroots differ are shuffled. An id
        whose only change is gaining or losing a duplicate row is reported as added or removed.
        """
        if list(self.columns) != list(newer.columns):
            raise ValueError("Expected manifests of the same columns")
        subroot_counts = (
            self.subroots().union(newer.subroots()).groupBy("source", "subroot").count()
        )
        changed_sources = broadcast_if_small(
            subroot_counts.filter("count = 1").select("source").distinct()
        )
        leaf_deltas = self.leaves.selectExpr(
            "tree", "doc_id", "digest", "-1 AS gain"
        ).union(newer.leaves.selectExpr("tree", "doc_id", "digest", "1 AS gain"))
        change_expr = "if(min(gain) > 0, 'added', if(max(gain) < 0, 'removed', 'changed')) AS change"
        return (
            leaf_deltas.join(changed_sources, F.expr("tree <=> source"), "left_semi")
            .groupBy("doc_id", "digest")
            .agg(F.sum("gain").alias("gain"))
            .filter("gain != 0")
            .groupBy("doc_id")
            .agg(F.expr(change_expr))
        )

    def updated(
        self, docs: DataFrame, removed: DataFrame | None = None, source: str = "source"
    ) -> "Manifest":
        """Return a new manifest with the ids in ``removed`` deleted and ``docs`` upserted.

        Upserted rows replace all existing rows with the same ``doc_id``, including a null one, and
        take precedence over deletes. Unknown ids in ``removed`` are ignored. Only the texts in
        ``docs`` are read, and the result is identical to a full rebuild.
        """
        upserts = _hash_rows(docs, self.columns, source)
        stale_ids = upserts.select("doc_id")
        if removed is not None:
            stale_ids = stale_ids.union(removed.select("doc_id"))
        stale_ids = broadcast_if_small(stale_ids.distinct().toDF("outdated_id"))
        unchanged = self.leaves.join(
            stale_ids, F.expr("doc_id <=> outdated_id"), "left_anti"
        )
        leaves = checkpoint(upserts.union(unchanged.select(*upserts.columns)))
        return _build_manifest_from_leaves(leaves, self.columns, self.fanout)

    def is_vouched_by(self, trusted_root: str | None) -> bool:
        """Check that both the stored root and the root of the leaves match ``trusted_root``.

        A proof covers only its own row, so deleting a row along with its leaf goes undetected by
        :meth:`verify` and :meth:`missing`. This check rebuilds the trees from the leaves.
        """
        leaves = self.leaves.select("doc_id", "tree", "digest")
        return (
            self.root == trusted_root
            and _build_manifest_from_leaves(leaves, self.columns, self.fanout).root
            == trusted_root
        )

    def write(self, path: str) -> None:
        """Write to a new directory. ``manifest.json`` contains the root and is written last."""
        spark = self.leaves.sparkSession
        tables = enumerate([self.leaves, *self.levels])
        run_concurrently(
            spark, (partial(df.write.parquet, f"{path}/level_{n}") for n, df in tables)
        )
        header = {
            "columns": list(self.columns),
            "fanout": self.fanout,
            "root": self.root,
        }
        storage.write_json(
            _header_path(spark, path), header | {"height": len(self.levels)}
        )

    def _proven(self, leaves: DataFrame, *extra_columns: str) -> DataFrame:
        """Propagate proofs top-down. Leaf proofs are assembled after the last shuffle."""
        empty_proof = {
            "proof": F.array().cast(PROOF_TYPE),
            "subroot": F.lit(None).cast("string"),
        }
        current_level = self.levels[-1].withColumns(empty_proof)
        for nodes in [*self.levels[-2::-1], leaves]:
            current_level = _with_proofs(nodes, current_level, self.fanout)
        leaf = F.col("digest").alias("leaf")
        root = F.lit(self.root).cast("string").alias("root")
        return current_level.select(
            "doc_id", leaf, "subroot", root, "proof", *extra_columns
        )


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    source: str = "source",
    fanout: int = FANOUT,
) -> Manifest:
    """Build a Merkle tree per ``source`` over the given columns, and combine them into one root.

    Leaves are sorted by ``doc_id``. At each level, every group of ``fanout`` consecutive nodes is
    hashed into a parent, including a final partial group of even one node. The last remaining node
    is the subroot, so a single leaf is its own subroot. Subroots are sorted bytewise by source and
    combined in the same way. Texts are read once, large sources and heavily duplicated rows are
    indexed across many tasks, and the number of sources is unlimited.

    Null sources and ids sort first. Rows with the same id are ordered by digest, and each duplicate
    row gets its own leaf. Null and empty text hash differently. Other columns are ignored.
    """
    if fanout < 2 or not columns:
        raise ValueError("Expected a fanout of two or more, and at least one column")
    return _build_manifest_from_leaves(
        _hash_rows(docs, columns, source), columns, fanout
    )


def _hash_rows(docs: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    tree = F.col(quote_name(source)).cast("string").alias("tree")
    # Checkpoint so that the extra pass to compute range boundaries does not rehash the texts.
    return checkpoint(docs.select("doc_id", tree, leaf_digest(columns).alias("digest")))


def _build_manifest_from_leaves(
    hashed: DataFrame, columns: Sequence[str], fanout: int
) -> Manifest:
    # Add a tiebreaker so duplicate rows can be split across tasks; their order does not matter.
    with_tiebreaker = hashed.withColumn("repeat", F.monotonically_increasing_id())
    leaves = checkpoint(
        _numbered(with_tiebreaker, ["tree"], ["doc_id", "digest", "repeat"]).drop(
            "repeat"
        )
    )
    *lower_levels, subroot_level = _build_levels(leaves, fanout)
    top_tree_columns = {"subroot": F.col("digest"), "tree": F.lit(None).cast("string")}
    subroot_level = checkpoint(
        _numbered(subroot_level, [], ["tree"]).withColumns(top_tree_columns)
    )
    upper_levels = _build_levels(subroot_level, fanout)
    root = upper_levels[-1].agg(F.max("digest")).first()[0]
    return Manifest(
        columns, fanout, root, leaves, [*lower_levels, subroot_level, *upper_levels]
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest saved by ``Manifest.write``."""
    header = storage.read_json(_header_path(spark, path))
    if header is None:
        raise FileNotFoundError(f"No complete manifest at {path}")
    leaves, *levels = (
        spark.read.parquet(f"{path}/level_{n}") for n in range(header["height"] + 1)
    )
    return Manifest(header["columns"], header["fanout"], header["root"], leaves, levels)


def _header_path(spark: SparkSession, path: str) -> str:
    return qualify_path(spark, f"{path}/manifest.json")


def _slot_columns(fanout: int) -> list[str]:
    return [f"slot_{n}" for n in range(fanout)]


def _numbered(
    nodes: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each node's zero-based ``index`` within its group, and the group size as ``n_nodes``."""
    with_counts = running_totals(nodes, partition_by, order_by, nodes=F.lit(1))
    index_columns = {
        "index": F.col("running_nodes") - 1,
        "n_nodes": F.col("total_nodes"),
    }
    return with_counts.withColumns(index_columns).drop("running_nodes", "total_nodes")


def _build_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build one or more levels above ``nodes``, until every tree is reduced to a single node."""
    max_width = nodes.agg(F.max("n_nodes")).first()[0] or 0
    levels = [checkpoint(_build_parent_level(nodes, fanout))]
    while fanout ** len(levels) < max_width:
        levels.append(checkpoint(_build_parent_level(levels[-1], fanout)))
    return levels


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Pivot each sibling group into its parent. The root of a shorter tree is promoted unhashed."""
    slots = _slot_columns(fanout)
    slot = F.col("index") % fanout
    pivot_aggs = (
        F.max(F.when(slot == n, F.col("digest"))).alias(name)
        for n, name in enumerate(slots)
    )
    sibling_groups = nodes.groupBy(
        "tree", "n_nodes", F.expr(f"index DIV {fanout} AS run")
    ).agg(*pivot_aggs)
    child_digests = F.concat_ws("", *slots)
    is_hashed = F.col("n_nodes") > 1
    return sibling_groups.withColumns(
        {
            "child_tree": F.col("tree"),
            "is_hashed": is_hashed,
            "index": F.col("run"),
            "n_nodes": F.expr(f"(n_nodes + {fanout - 1}) DIV {fanout}"),
            "digest": F.when(is_hashed, F.sha2(child_digests, 256)).otherwise(
                child_digests
            ),
        }
    )


def _with_proofs(nodes: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``subroot`` and ``proof`` (its siblings, followed by its parent's proof)."""
    slots = _slot_columns(fanout)
    slot = F.col("index") % fanout
    parent = F.col("parent")
    parent_struct = F.struct(*slots, "is_hashed", "proof", "subroot").alias("parent")
    join_keys = {"child_tree": F.col("tree"), "run": F.expr(f"index DIV {fanout}")}
    joined = join_lookup_table(
        nodes, parents.select(*join_keys, parent_struct), join_keys
    )

    left_siblings = F.concat_ws(
        "", *(F.when(slot > n, parent[name]) for n, name in enumerate(slots))
    )
    right_siblings = F.concat_ws(
        "", *(F.when(slot < n, parent[name]) for n, name in enumerate(slots))
    )
    step = F.struct(left_siblings.alias("before"), right_siblings.alias("after"))
    extended_proof = F.concat(F.array(step), parent["proof"])
    proof_columns = {
        "proof": F.when(parent["is_hashed"], extended_proof).otherwise(parent["proof"]),
        "subroot": (
            F.col("subroot") if "subroot" in nodes.columns else parent["subroot"]
        ),
    }
    return joined.withColumns(proof_columns).drop("parent")
