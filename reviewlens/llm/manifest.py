"""Merkle manifest of a table of documents.

Each document is a leaf; the leaves of a source form a tree in which runs of
``FANOUT`` neighbours share a parent, and the roots of the sources form a last
tree on top. A level is one grouped aggregate: conditional aggregates spread
the children of a parent into ``FANOUT`` slot columns. Hashing all slots gives
the parent, and leaving out a child's own slot gives its siblings, so the way
back from the root to the leaves collects every document's proof.

A manifest tells whether a document still is what was published: its digest,
folded with the siblings of its proof, gives the root only if nothing changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import stored
from reviewlens.operators.ranking import global_positions
from reviewlens.sources.tables import read_table

FANOUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SLOTS = [f"slot{s}" for s in range(FANOUT)]
#: Digests to the left and right of a node among its parent's children, from the leaf upwards.
PATH = "array<struct<left:string,right:string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(*values: Column) -> Column:
    """SHA-256 of the concatenated values, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def record_digest(values: list[Column]) -> Column:
    """The digest of a record: every value as its UTF-8 length, a colon and
    itself, so that no two records give the same bytes; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


class Manifest(NamedTuple):
    """The levels of both trees, each from the leaves upwards, and the root (null for no leaves)."""

    within: list[DataFrame]
    above: list[DataFrame]
    root: str | None


def _climb(nodes: DataFrame, payload: list[str], most: int) -> tuple[list[DataFrame], DataFrame]:
    """Pivot the children of every parent into slots, level by level, until
    each tree has one node. ``nodes``: tree, place, siblings (nodes of the tree
    on that level), digest and, on the lowest level, the payload columns."""
    levels = []
    while most > 1:
        child = F.struct("digest", *payload)
        slots = [F.max(F.when(F.col("place") % FANOUT == s, child)).alias(name) for s, name in enumerate(SLOTS)]
        level = stored(nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
                       .agg(F.max("siblings").alias("siblings"), *slots), "manifest-level")
        levels.append(level)
        # A tree that is down to one node waits for the others unchanged.
        parent = F.when(F.col("siblings") == 1, F.col("slot0.digest")).otherwise(
            F.sha2(F.concat_ws("", *[F.col(name)["digest"] for name in SLOTS]).cast("binary"), 256))
        nodes = level.select("tree", "place", F.ceil(F.col("siblings") / FANOUT).alias("siblings"), parent.alias("digest"))
        payload, most = [], -(-most // FANOUT)
    return levels, nodes


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: ``source``, ``doc_id``, ``digest`` and any
    further columns, which stay with their leaf.

    Leaves are ordered by id within a source, then by digest; sources by their
    bytes, null first. Positions are found by range partitioning, so a source
    with a large share of all documents is spread over many tasks.
    """
    payload = [c for c in leaves.columns if c not in ("source", "digest")]
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("digest")]
    placed = global_positions(leaves, order, "position")
    sources = placed.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("siblings"))
    sources = stored(global_positions(sources, [F.asc("first")], "tree"), "manifest-sources")
    n_sources, most = sources.agg(F.count(F.lit(1)), F.max("siblings")).first()
    nodes = placed.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    # A single leaf still needs one level, which holds its payload.
    within, roots = _climb(nodes.select("tree", (F.col("position") - F.col("first")).alias("place"), "siblings", "digest",
                                        *payload), payload, max(most or 0, 2))
    roots = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                         F.lit(n_sources).cast("long").alias("siblings"), "digest")
    above, top = _climb(roots, [], n_sources)
    first = top.first()
    return Manifest(within, above, first and first["digest"])


def _children(level: DataFrame, paths: DataFrame) -> DataFrame:
    """The children of every node with their digests and paths; ``slot`` holds a child's columns."""
    slots = F.array(*SLOTS)
    digests = F.transform(slots, lambda c: c["digest"])
    ahead, behind = (lambda s: F.slice(F.col("digests"), F.lit(1), s)), (lambda s: F.slice(F.col("digests"), s + 2, F.lit(FANOUT)))
    rows = (level.join(paths.withColumnsRenamed({"tree": "_tree", "place": "_place"}),
                       (F.col("tree") == F.col("_tree")) & (F.col("place") == F.col("_place")))
            .select("tree", "place", "siblings", "subroot", "path", slots.alias("slots"), digests.alias("digests")))
    each = F.filter(F.transform("slots", lambda c, s: F.struct(
        s.alias("at"), c.alias("slot"), F.array_join(ahead(s), "").alias("left"), F.array_join(behind(s), "").alias("right"))),
        lambda c: c["slot"].isNotNull())
    step = F.array(F.struct(F.col("child.left").alias("left"), F.col("child.right").alias("right")))
    return rows.select("tree", "place", "siblings", "subroot", "path", F.explode(each).alias("child")).select(
        "tree", (F.col("place") * FANOUT + F.col("child.at")).alias("place"), "subroot", F.col("child.slot").alias("slot"),
        F.when(F.col("siblings") > 1, F.concat(step, "path")).otherwise(F.col("path")).alias("path"))


def leaf_proofs(manifest: Manifest) -> DataFrame:
    """Every leaf as ``slot`` (its digest and payload), with the root of its source and its path."""
    spark = manifest.within[0].sparkSession
    paths = spark.range(1).select(F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("place"),
                                  F.lit(manifest.root).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    for level in reversed(manifest.above):
        paths = _children(level, paths).withColumn("subroot", F.col("slot.digest")).drop("slot")
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "path")
    for level in reversed(manifest.within[1:]):
        paths = _children(level, paths).drop("slot")
    return _children(manifest.within[0], paths).select("slot", "subroot", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["left"], node, step["right"]))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, with one document in five checked in a
    form whose capital letters A to Z were lost, which its proof must refute.

    One row per document, repeated rows included. Null values and empty or
    very long texts are hashed as they are; an empty table gives no rows.
    """
    docs = read_table(spark, tables_dir, "documents").select(*COLUMNS)
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    lost = [F.translate(c, UPPER, LOWER) if c == "text" else F.col(c) for c in COLUMNS]
    leaves = docs.select("source", "doc_id", record_digest([F.col(c) for c in COLUMNS]).alias("digest"),
                         F.when(changed, record_digest(lost)).alias("found"))
    manifest = build_manifest(stored(leaves, "manifest-leaves"))
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p["left"], p["right"])), "")
    root = F.lit(manifest.root).cast("string")
    proofs = leaf_proofs(manifest).select(
        "slot.doc_id", F.col("slot.digest").alias("leaf"), "subroot", root.alias("root"), digest(siblings).alias("proof_sha256"),
        fold(F.coalesce("slot.found", "slot.digest"), F.col("path")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
