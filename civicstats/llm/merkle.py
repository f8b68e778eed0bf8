"""Build a Merkle manifest of a corpus, stored as a postorder append log, and generate inclusion proofs.

Each source has a tree over its documents, and a top tree combines their subroots. A tree's log stores its nodes in
postorder, so a parent directly follows its last child. Nodes are grouped into aligned chunks of bounded size,
regardless of source size, and each chunk's part of the log is built independently. No pointers are stored: a node's
:func:`position` is computed from the sizes of the preceding subtrees, and proofs look up siblings by position.
Positions do not depend on later nodes, so documents can be appended without rebuilding the log.

Digests are lowercase hex SHA-256 strings. A parent's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from hashlib import sha256
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstats.llm.corpus import broadcast_or_salted_join
from civicstats.operators.joins import lookup, never_broadcast
from civicstats.operators.ranking import number_rows
from civicstats.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
# Maximum input nodes per chunk. Each chunk builds all levels that depend only on its own nodes (one tier).
BUILDER_NODES = 4_096
# Source trees are numbered from 0, ordered by source name.
TOP_TREE = -1

_NODE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("tree", "size", "level", "index", "position")
        ),
        ("digest", pa.string()),
    ]
)
_PROOF_SCHEMA = "array<struct<place int, siblings array<string>>>"
_LEAF_SORT_COLUMNS = ["doc_id", "leaf"]
_MANIFEST_TABLES = ("entries", "trees", "log")


class Manifest(NamedTuple):
    """The Merkle manifest of a corpus snapshot.

    ``entries`` holds each document's ``doc_id``, ``leaf`` digest and ``index``, plus its ``tree`` and tree ``size``.
    ``trees`` holds each ``tree`` with its ``source``, ``size`` and ``subroot``. ``log`` holds every node's ``digest``,
    keyed by ``tree`` and ``position``. ``sources`` is the source count and ``largest`` is the largest source's size.
    """

    entries: DataFrame
    trees: DataFrame
    log: DataFrame
    root: str | None
    sources: int
    largest: int
    fan_out: int
    fields: Sequence[str]


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Build a manifest over the ``fields`` of all documents. Text is hashed in full, map-side, and never shuffled.

    Within a ``source``, leaves are sorted by ``doc_id`` and then by digest; duplicate rows each get their own leaf.
    Sources are sorted in byte order. Null ids and the null source sort first, and a null field hashes differently
    from an empty one. Other columns are ignored. Empty input produces no entries and no root.
    """
    if not 2 <= fan_out <= BUILDER_NODES:
        raise ValueError(f"fan_out must be from 2 to {BUILDER_NODES}.")
    leaves = _build_leaves(docs, fields)
    sizes, sources, largest = _assign_tree_ids(
        leaves.groupBy("origin").agg(F.count("*").alias("size"))
    )
    entries = broadcast_or_salted_join(
        _with_row_index(leaves, "origin", _LEAF_SORT_COLUMNS, "index"),
        sizes,
        sources,
        "origin",
    )
    entries = materialize(entries.drop("origin"), "entries")
    log = _build_append_log(
        entries.withColumnRenamed("leaf", "digest"), largest, fan_out
    )
    return Manifest(
        entries,
        *_build_top_tree(sizes, log, sources, fan_out),
        sources,
        largest,
        fan_out,
        list(fields),
    )


def extend_manifest(manifest: Manifest, docs: DataFrame) -> Manifest:
    """Add documents incrementally, matching a full :func:`build_manifest` without reading the existing text.

    A tree's log is reused up to the chunk containing its first new leaf. Documents with ids above the existing ones
    rebuild one chunk per tier, and unchanged sources rebuild none. Inserting a lower id shifts the leaves after it.
    """
    leaves = _build_leaves(docs, manifest.fields)
    fan_out = manifest.fan_out
    added = leaves.groupBy("origin").agg(
        F.count("*").alias("added"), F.min(F.struct(*_LEAF_SORT_COLUMNS)).alias("first")
    )
    sizes = manifest.trees.select(
        _null_safe_source_key(), F.col("tree").alias("sealed"), "size"
    ).join(added, "origin", "full")
    sizes, sources, largest = _assign_tree_ids(
        sizes.withColumn("size", F.zeroifnull("size") + F.zeroifnull("added"))
    )

    def remap_tree_ids(rows: DataFrame, trees: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            rows.withColumnRenamed("tree", "sealed").drop("size"),
            trees,
            sources,
            "sealed",
        )

    existing = remap_tree_ids(manifest.entries, sizes)
    is_unchanged = F.col("first").isNull() | (
        F.struct(*_LEAF_SORT_COLUMNS) <= F.col("first")
    )
    unchanged_counts = (
        existing.filter(is_unchanged).groupBy("tree").agg(F.count("*").alias("kept"))
    )
    sizes = materialize(
        sizes.join(unchanged_counts, "tree", "left").fillna(0, ["kept"]), "kept"
    )
    suffix = materialize(
        existing.filter(~is_unchanged).select(leaves.columns).union(leaves), "later"
    )
    suffix = broadcast_or_salted_join(
        _with_row_index(suffix, "origin", _LEAF_SORT_COLUMNS, "index"),
        sizes,
        sources,
        "origin",
    )
    suffix = suffix.withColumn("index", F.col("index") + F.col("kept")).select(
        manifest.entries.columns
    )
    suffix = materialize(suffix, "entries")

    log = _build_append_log(
        suffix.withColumnRenamed("leaf", "digest"),
        largest,
        fan_out,
        remap_tree_ids(manifest.log, sizes),
    )
    trees, log, root = _build_top_tree(sizes, log, sources, fan_out)
    entries = existing.filter(is_unchanged).select(suffix.columns).union(suffix)
    return manifest._replace(
        entries=entries,
        trees=trees,
        log=log,
        root=root,
        sources=sources,
        largest=largest,
    )


def compare_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Return each changed ``source`` and ``doc_id`` with its ``change``: ``added``, ``removed`` or ``edited``.

    Sources with equal subroots are skipped, and no document text is read. A new duplicate of a row counts as added.
    A row that moved between sources counts as removed from one and added to the other.
    """
    if list(before.fields) != list(after.fields):
        raise ValueError("The manifests must seal the same fields.")
    old, new = (
        manifest.trees.select(_null_safe_source_key(), "subroot", "tree")
        for manifest in (before, after)
    )

    def get_changed_tree_leaves(
        manifest: Manifest, trees: DataFrame, other_trees: DataFrame, sign: int
    ) -> DataFrame:
        trees = trees.join(other_trees.drop("tree"), ["origin", "subroot"], "left_anti")
        entries = broadcast_or_salted_join(
            manifest.entries, trees, manifest.sources, "tree"
        )
        return entries.select(
            "origin.source", *_LEAF_SORT_COLUMNS, F.lit(sign).alias("sign")
        )

    leaves = get_changed_tree_leaves(before, old, new, -1).union(
        get_changed_tree_leaves(after, new, old, 1)
    )
    leaves = (
        leaves.groupBy("source", *_LEAF_SORT_COLUMNS)
        .agg(F.sum("sign").alias("gain"))
        .filter("gain != 0")
    )
    change = (
        F.when(F.min("gain") > 0, "added")
        .when(F.max("gain") < 0, "removed")
        .otherwise("edited")
    )
    return leaves.groupBy("source", "doc_id").agg(change.alias("change"))


def with_proofs(manifest: Manifest, entries: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` to some or all of the manifest's entries, fetching only the required siblings.

    A proof has one step per level from leaf to root. Each step holds the node's ``siblings``, left to right, and
    ``place``, the node's zero-based index among its parent's children.
    """
    required_trees = manifest.trees.join(
        entries.select("tree").distinct(), "tree", "left_semi"
    )
    top_root = entries.sparkSession.range(TOP_TREE, 0).select(
        F.col("id").alias("tree"), _empty_proof().alias("proof")
    )
    subroots = _build_proofs_top_down(
        manifest,
        _as_top_tree_leaves(required_trees, manifest.sources),
        top_root,
        manifest.sources,
    )
    return _build_proofs_top_down(
        manifest,
        entries,
        subroots.selectExpr("index AS tree", "subroot", "proof"),
        manifest.largest,
    )


def verify_corpus(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify every row of a full or partial copy of the corpus against the manifest.

    Returns ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``, the ``folded_root`` computed from
    the row's own digest and that proof, and ``verified``, which is true if the two roots match. Each row is matched to
    the first entry with the same digest, falling back to the same id. Unmatched rows get nulls and are not verified.
    """
    id_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    first_entry = F.min(F.struct("tree", "index", "size", "leaf"))
    digests = materialize(
        docs.select(id_key.alias("key"), leaf_digest(manifest.fields).alias("shown")),
        "shown",
    )
    by_leaf = manifest.entries.groupBy(F.col("leaf").alias("shown")).agg(
        first_entry.alias("equal")
    )
    by_id = manifest.entries.groupBy(id_key.alias("key")).agg(
        first_entry.alias("namesake")
    )
    joined = lookup(lookup(digests, by_leaf, "shown"), by_id, "key").withColumn(
        "entry", F.coalesce("equal", "namesake")
    )
    joined = materialize(joined.select("key.doc_id", "shown", "entry.*"), "held")

    proofs = with_proofs(manifest, joined.filter("leaf IS NOT NULL"))
    rows = proofs.unionByName(joined.filter("leaf IS NULL"), allowMissingColumns=True)
    root = F.lit(manifest.root).cast("string")
    computed_root = compute_root_from_proof(F.col("shown"), F.col("proof"))
    rows = rows.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        "proof",
        computed_root.alias("folded_root"),
    )
    return rows.withColumn(
        "verified", F.coalesce(F.col("folded_root") == root, F.lit(False))
    )


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest to a new directory as Parquet tables. ``summary`` is written last as a completion marker."""
    for name in _MANIFEST_TABLES:
        getattr(manifest, name).write.parquet(f"{path}/{name}")
    schema = (
        "root string, sources long, largest long, fan_out int, fields array<string>"
    )
    manifest.log.sparkSession.createDataFrame(
        [manifest[len(_MANIFEST_TABLES) :]], schema
    ).write.parquet(f"{path}/summary")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by :func:`write_manifest`."""
    summary = spark.read.parquet(f"{path}/summary").first()
    return Manifest(
        *(spark.read.parquet(f"{path}/{name}") for name in _MANIFEST_TABLES), *summary
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (F.col(name).cast("string") for name in fields)
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(
            F.concat_ws("", F.array_insert(step["siblings"], step["place"] + 1, node)),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def position(level: Column, last_leaf: Column, largest: int, fan_out: int) -> Column:
    """Return a node's log position from its ``level`` and ``last_leaf``, in a tree of at most ``largest`` leaves.

    That leaf is preceded by all complete subtrees to its left: ``last_leaf // fan_out**h`` roots at each height ``h``.
    It is followed by the ancestors it completes, one per level.
    """
    return level + sum(
        _integer_divide(last_leaf, fan_out**height)
        for height in range(_tree_height(largest, fan_out))
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct for use as a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    leaves = docs.select(
        F.col("doc_id").cast("long"),
        _null_safe_source_key(),
        leaf_digest(fields).alias("leaf"),
    )
    return materialize(leaves, "leaves")


def _assign_tree_ids(sizes: DataFrame) -> tuple[DataFrame, int, int]:
    """Return ``sizes`` with a ``tree`` id per ``origin``, the number of trees, and the maximum ``size``."""
    sizes = materialize(sizes.withColumn("all", F.lit(0)), "sources")
    sizes = materialize(
        _with_row_index(sizes, "all", ["origin"], "tree").drop("all"), "trees"
    )
    return sizes, *sizes.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()


def _build_top_tree(
    sizes: DataFrame, log: DataFrame, sources: int, fan_out: int
) -> tuple[DataFrame, DataFrame, str | None]:
    """Build the top tree and return the source trees with their subroots, the combined log, and the root digest."""
    subroots = _select_roots(log, fan_out).selectExpr("tree", "digest AS subroot")
    trees = materialize(
        sizes.join(subroots, "tree").select("tree", "origin.source", "size", "subroot"),
        "subroots",
    )
    top_log = _build_append_log(
        _as_top_tree_leaves(trees, sources).withColumnRenamed("subroot", "digest"),
        sources,
        fan_out,
    )
    root = _select_roots(top_log, fan_out).first()
    return trees, log.union(top_log), root and root.digest


def _build_append_log(
    leaves: DataFrame, largest: int, fan_out: int, old_log: DataFrame | None = None
) -> DataFrame:
    """Build each tree's postorder log from leaves with ``tree``, ``size``, ``index`` and ``digest`` columns.

    For an incremental update, ``old_log`` holds the existing nodes with each tree's new size and its number of
    unchanged leading leaves (``kept``). ``leaves`` then holds only the leaves after that prefix.
    """
    tier_height = _tree_height(BUILDER_NODES + 1, fan_out) - 1

    def build_chunk_log(chunk: pa.Table) -> pa.Table:
        nodes = zip(
            *chunk.sort_by("index").select(_NODE_SCHEMA.names).to_pydict().values()
        )
        return pa.table(
            list(zip(*_iter_nodes_postorder(nodes, tier_height, fan_out))), _NODE_SCHEMA
        )

    leaf_level = F.lit(0).cast("long")
    nodes = leaves.withColumns(
        {
            "level": leaf_level,
            "position": position(leaf_level, F.col("index"), largest, fan_out),
        }
    )
    nodes, log_parts = nodes.select(_NODE_SCHEMA.names), []
    for top_level in range(
        tier_height, max(_tree_height(largest, fan_out), 1) + tier_height, tier_height
    ):
        if old_log is not None:
            reusable, rebuild_inputs = _split_tier_nodes(
                old_log, top_level - tier_height, top_level, fan_out
            )
            log_parts.append(reusable)
            nodes = nodes.union(rebuild_inputs)
        chunks = nodes.withColumn(
            "stretch", _integer_divide(F.col("index"), fan_out**tier_height)
        ).groupBy("tree", "stretch")
        log_parts.append(
            materialize(
                chunks.applyInArrow(build_chunk_log, nodes.schema.toNullable()), "log"
            )
        )
        nodes = log_parts[-1].filter(
            (F.col("level") == top_level) & (F.col("size") > fan_out**top_level)
        )
    return reduce(DataFrame.union, log_parts)


def _split_tier_nodes(
    old_log: DataFrame, base: int, top: int, fan_out: int
) -> tuple[DataFrame, DataFrame]:
    """Split a tier's existing nodes into reusable output of unchanged chunks and inputs for chunks to rebuild."""
    level = F.col("level")
    index = F.col("index")
    num_unchanged = F.col("kept")
    chunk_width = F.get(
        F.lit([fan_out ** (top - lvl) for lvl in range(base, top + 1)]),
        (level - base).cast("int"),
    )
    is_reusable = (num_unchanged == F.col("size")) | (
        _integer_divide(index, chunk_width)
        < _integer_divide(num_unchanged, fan_out**top)
    )
    reusable = old_log.filter(level.between(base + 1 if base else 0, top) & is_reusable)
    rebuild_inputs = old_log.filter(
        (level == base)
        & ~is_reusable
        & (index < _integer_divide(num_unchanged, fan_out**base))
    )
    return reusable.select(_NODE_SCHEMA.names), rebuild_inputs.select(
        _NODE_SCHEMA.names
    )


def _iter_nodes_postorder(
    nodes: Iterable[tuple], tier_height: int, fan_out: int
) -> Iterator[tuple]:
    """Yield a chunk's nodes in postorder: each input node (only if it is a leaf), then the ancestors it completes."""
    pending = defaultdict(list)
    for tree, size, base, index, pos, digest in nodes:
        if base == 0:
            yield tree, size, base, index, pos, digest
        for level in range(base, min(base + tier_height, _tree_height(size, fan_out))):
            pending[level].append(digest)
            if len(pending[level]) < fan_out and (index + 1) * fan_out**level < size:
                break
            index = index // fan_out
            pos = pos + 1
            digest = sha256("".join(pending.pop(level)).encode()).hexdigest()
            yield tree, size, level + 1, index, pos, digest


def _build_proofs_top_down(
    manifest: Manifest, leaves: DataFrame, roots: DataFrame, largest: int
) -> DataFrame:
    """Propagate each tree's columns from ``roots`` down to its ``leaves``, adding one ``proof`` step per level.

    The bounded fan-out avoids hot join keys, and long proofs are shuffled once per sibling group rather than per leaf.
    """
    height = max(_tree_height(largest, manifest.fan_out), 1)
    fan_out = manifest.fan_out
    ancestors = materialize(
        _collect_ancestor_children(manifest, leaves, largest), "runs"
    )
    proofs = roots.withColumn("index", F.lit(0))
    child_offset = F.pmod("index", F.lit(fan_out)).cast("int")
    siblings = F.concat(
        F.slice("run", 1, child_offset), F.slice("run", child_offset + 2, fan_out)
    )
    step = F.array(F.struct(child_offset.alias("place"), siblings.alias("siblings")))
    # Levels above the root of a shorter tree have no child digests, so they add no proof step.
    proof = F.concat(F.when(F.size("run") > 0, step).otherwise(_empty_proof()), "proof")
    for level in reversed(range(height)):
        parents = ancestors.filter(F.col("level") == level + 1).join(
            never_broadcast(proofs), ["tree", "index"]
        )
        parents = never_broadcast(
            parents.drop("level").withColumnRenamed("index", "parent")
        )
        nodes = (
            ancestors.filter(F.col("level") == level).select("tree", "index")
            if level
            else leaves
        )
        nodes = nodes.withColumn("parent", _integer_divide(F.col("index"), fan_out))
        # The leaf-level join can be skewed, as any number of rows may reference the same leaf.
        joined = (
            nodes.join(parents, ["tree", "parent"])
            if level
            else lookup(nodes, parents, ["tree", "parent"])
        )
        proofs = joined.withColumn("proof", proof).drop("parent", "run")
    return proofs


def _collect_ancestor_children(
    manifest: Manifest, leaves: DataFrame, largest: int
) -> DataFrame:
    """Return the leaves' ancestors by ``tree``, ``level`` and ``index``, with their child digests in ``run``."""
    fan_out = manifest.fan_out
    ancestor_structs = (
        F.struct(
            F.lit(level + 1).alias("level"),
            _integer_divide(F.col("index"), fan_out ** (level + 1)).alias("index"),
            F.lit(fan_out**level).cast("long").alias("child_leaves"),
        )
        for level in range(max(_tree_height(largest, fan_out), 1))
    )
    ancestors = leaves.select(
        "tree", "size", F.inline(F.array(*ancestor_structs))
    ).distinct()
    first_child = F.col("index") * fan_out
    span = F.col("child_leaves")
    size = F.col("size")
    child_indices = F.sequence(
        first_child, F.least(first_child + fan_out - 1, _integer_divide(size - 1, span))
    )
    child_position = position(
        F.col("level") - 1,
        F.least((F.col("child") + 1) * span, size) - 1,
        largest,
        fan_out,
    )
    children = ancestors.withColumn("child", F.explode(child_indices)).withColumn(
        "position", child_position
    )
    joined = children.join(
        manifest.log.select("tree", "position", "digest"), ["tree", "position"], "left"
    )
    child_digests = F.sort_array(
        F.collect_list(F.when(size > span, F.struct("position", "digest")))
    )["digest"]
    return joined.groupBy("tree", "level", "index").agg(child_digests.alias("run"))


def _with_row_index(
    rows: DataFrame, partition_col: str, order: list[str], name: str
) -> DataFrame:
    return number_rows(rows, [partition_col], order, name, "long").withColumn(
        name, F.col(name) - 1
    )


def _as_top_tree_leaves(trees: DataFrame, sources: int) -> DataFrame:
    return trees.selectExpr(
        f"bigint({TOP_TREE}) AS tree",
        f"bigint({sources}) AS size",
        "tree AS index",
        "subroot",
    )


def _select_roots(log: DataFrame, fan_out: int) -> DataFrame:
    return log.filter(F.pow(F.lit(fan_out), "level") >= F.col("size"))


def _empty_proof() -> Column:
    return F.array().cast(_PROOF_SCHEMA)


def _tree_height(num_leaves: int, fan_out: int) -> int:
    return next(height for height in count() if fan_out**height >= num_leaves)


def _integer_divide(number: Column, divisor: Column | int) -> Column:
    return F.call_function("div", number, F.lit(divisor))
