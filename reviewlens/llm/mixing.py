"""Mixing sources to target weights.

Targets share the corpus' words by weight, and no source gives more than a set
number of copies of itself. Each source's documents are put in a random order
and their words are counted through, copy after copy, until the target is
reached; only the document at that point is cut. Runs of this order form
blocks. A splitting tree deals the exact number of blocks of every source out
to the output shards: each node draws, without replacement (multivariate
hypergeometric), how many blocks of each source go to its left half. Any task
can walk the tree from its root by itself, as all draws are seeded by node.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import count_words
from reviewlens.sources.tables import read_table

MAX_COPIES = 3
BLOCK_WORDS = 1 << 15
SHARD_WORDS = 1 << 22
#: Weights are set per source, so every task may hold one number for each.
MAX_SOURCES = 1 << 16
_DOCS_PER_BUCKET = 4096
_STEP = 1_500_450_271  # a prime above any block count: i * _STEP mod n visits each of n blocks once


class Quota(NamedTuple):
    source: str | None
    words: int      # in the source
    documents: int
    target: float   # words to take


def share_words(sources: list[tuple[str | None, int, int]], weight_of, max_copies: int = MAX_COPIES) -> list[Quota]:
    """Targets for (source, words, documents) rows, by code point, null last:
    all words shared by ``weight_of(place)``; what exceeds ``max_copies``
    times a source is shared again among the others."""
    ordered = sorted(sources, key=lambda s: (s[0] is None, s[0] or ""))
    weights = [weight_of(i) for i in range(len(ordered))]
    left, free, target = float(sum(s[1] for s in ordered)), set(range(len(ordered))), {}
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > max_copies * ordered[i][1]}
        for i in full or free:
            target[i] = float(max_copies * ordered[i][1]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(target[i] for i in full)
        free -= full
    return [Quota(*s, target[i]) for i, s in enumerate(ordered)]


class SplittingTree:
    """Which shard each block of each source goes to."""

    def __init__(self, blocks: list[int], shards: int, seed: int):
        self.blocks, self.shards, self.seed = np.array(blocks, dtype=np.int64), shards, seed
        self.total, self._left = int(sum(blocks)), {}

    def _before(self, shard: int) -> int:
        return shard * self.total // self.shards

    def _left_half(self, low: int, high: int, counts: np.ndarray) -> np.ndarray:
        if (low, high) not in self._left:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            self._left[low, high] = rng.multivariate_hypergeometric(
                counts, self._before(middle) - self._before(low), method="marginals")
        return self._left[low, high]

    def shard_of(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The shards of blocks, given as source places and block numbers."""
        n = self.blocks[source]
        place = (block * _STEP + self.seed) % np.maximum(n, 1)
        shard = np.zeros(len(block), dtype=np.int64)
        nodes = [(0, self.shards, self.blocks, np.zeros_like(self.blocks), np.arange(len(block)))]
        while nodes:
            low, high, counts, first, rows = nodes.pop()
            if not len(rows):
                continue
            if high - low == 1:
                shard[rows] = low
                continue
            left, middle = self._left_half(low, high, counts), (low + high) // 2
            goes_left = place[rows] < (first + left)[source[rows]]
            nodes.append((low, middle, left, first, rows[goes_left]))
            nodes.append((middle, high, counts - left, first + left, rows[~goes_left]))
        return shard


def mix_sources(docs: DataFrame, weight_of=lambda place: place % 3 + 1, max_copies: int = MAX_COPIES,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every input row as ``row`` with ``doc_id``, ``size`` (its words),
    ``source_size`` and ``target`` (of its source), ``taken`` (words the mix
    takes, copies counted), ``copies`` (words taken by each copy, zeros left
    out) and ``shards`` (where each copy goes).

    ``weight_of`` gives the weight of the source at a place in code point
    order, null last. Null texts have no words and are not taken. Repeated
    rows are separate documents. Equal inputs give equal mixes.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       count_words(F.col(text_col)).alias("size"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents"))
    found = totals.limit(MAX_SOURCES + 1).collect()
    if len(found) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before weighting")
    quotas = share_words([tuple(r) for r in found], weight_of, max_copies)
    blocks = [math.ceil(round(q.target) / block_words) for q in quotas]
    tree = SplittingTree(blocks, max(1, round(sum(q.target for q in quotas) / shard_words)), seed)

    # Documents in random order: a bucket, then a hash within it. Buckets hold
    # a few thousand documents each, however large their source is.
    plan = docs.sparkSession.createDataFrame(
        [(i, *q, math.ceil(q.documents / _DOCS_PER_BUCKET)) for i, q in enumerate(quotas)],
        "place long, source string, source_size long, documents long, target double, buckets long")
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = (rows.join(F.broadcast(plan.drop("documents")), rows["source"].eqNullSafe(plan["source"]))
              .drop("source").withColumn("order", order).withColumn("bucket", F.pmod("order", "buckets")))
    sums = placed.groupBy("place", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sums.select("place", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("place", "bucket").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = placed.join(ahead, ["place", "bucket"]).withColumn(
        "start", F.col("ahead") + F.sum("size").over(within) - F.col("size"))

    at = lambda copy: F.col("start") + copy * F.col("source_size")
    target = F.round("target").cast("long")
    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_copies - 1)), lambda c: F.struct(
        F.greatest(F.lit(0), F.least("size", target - at(c))).alias("words"),
        F.floor(at(c) / block_words).alias("block"))), lambda c: c["words"] > 0)

    @F.pandas_udf("array<bigint>")
    def shards_of(place: pd.Series, block: pd.Series) -> pd.Series:
        counts = block.str.len().to_numpy(dtype=np.int64)
        if not counts.sum():
            return pd.Series([[]] * len(block))
        found = tree.shard_of(np.repeat(place.to_numpy(), counts), np.concatenate(block.to_numpy()).astype(np.int64))
        return pd.Series(np.split(found, counts.cumsum()[:-1]))

    return starts.withColumn("taking", copies).select(
        "row", "doc_id", "size", "source_size", "target",
        F.aggregate("taking.words", F.lit(0).cast("long"), lambda s, w: s + w).alias("taken"),
        F.col("taking.words").alias("copies"), shards_of("place", "taking.block").alias("shards"))


def first_words(text, n):
    """``text`` up to and including its ``n``-th word."""
    end = F.regexp_extract(text, r"^[\x20\x09-\x0D]*+", 0)
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    return F.concat(end, F.array_join(F.slice(words, F.lit(1), n.cast("int")), ""))


def mixed_documents(mixed: DataFrame, seed: int = 17, text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: the taken copies of every row, dealt out to
    their shards and shuffled within each, with the columns of the input."""
    copies = mixed.select("row", "size", F.explode(F.arrays_zip("copies", "shards")).alias("copy"))
    columns = mixed.schema["row"].dataType.names
    text = F.when(F.col("copy.copies") < F.col("size"),
                  first_words(F.col("row")[text_col], F.col("copy.copies"))).otherwise(F.col("row")[text_col])
    shuffled = copies.repartition("copy.shards").sortWithinPartitions(
        "copy.shards", F.xxhash64(F.lit(seed), "copy", F.col("row")[text_col]))
    return shuffled.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh
    1, 2, 3 and so on in turn."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "shards")
