"""Resampling of documents towards a target text distribution.

Words and word runs are hashed into a fixed number of buckets, whose counts
over all documents and over the target texts tell how much likelier a bucket
is in the target. A document weighs the sum over its features, and a draw
without replacement takes the highest weights after adding Gumbel noise that
depends on the document's id alone (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import stored
from reviewlens.operators.ranking import global_positions
from reviewlens.sources.tables import read_table

BUCKETS = 10_000
MIN_WORDS = 20
#: UTF-8 bytes: A to Z in lower case, other letters, digits and bytes beyond ASCII as they are, the rest blank.
TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b > 127 else 32 for b in range(256))


def features(text: bytes | None, run_words: int = 1) -> tuple[int, list[int]]:
    """The number of words of a text, and the CRC-32 of each run of 1 to
    ``run_words`` words joined by spaces. A run's hash goes on from that of the
    run one word shorter."""
    words = (text or b"").translate(TABLE).split()
    runs = list(map(crc32, words))
    found = list(runs)
    for n in range(1, run_words):
        runs = [crc32(word, crc32(b" ", run)) for run, word in zip(runs, words[n:])]
        found += runs
    return len(words), found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, run_words: int = 1) -> list[int]:
    """How many features of the ``text`` column fall into each bucket. Every
    task adds up its own texts first, so only one small table per task moves."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update([f % buckets for f in features(text, run_words)[1]])
        yield pd.DataFrame(list(total.items()), columns=["bucket", "n"]).astype("int64")

    rows = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = [0] * buckets
    for r in rows:
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and source."""
    n, all_source, all_target = len(source), float(sum(source)), float(sum(target))
    return [math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
            for s, t in zip(source, target)]


def weigh_documents(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, run_words: int = 1) -> DataFrame:
    """The input rows as ``row`` with ``n_words``, ``n_features`` and ``weight``.
    Null and empty texts have no features and weigh 0."""
    gains = bucket_gains(bucket_counts(docs, buckets, run_words), bucket_counts(target, buckets, run_words))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n, found = features(text, run_words)
            rows.append((n, len(found), sum([gains[f % buckets] for f in found])))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]).astype("int64")

    return docs.select(F.struct("*").alias("row"), weigh(F.col("text").cast("binary")).alias("w")).select("row", "w.*")


def draw_documents(weighed: DataFrame, percent: int = 10, min_words: int = MIN_WORDS, seed: int = 2024) -> DataFrame:
    """Add ``score`` and ``rank``: 1, 2, 3 and so on for the drawn ``percent``
    of the documents with at least ``min_words`` words, null for the others.

    ``weighed`` has ``doc_id``, ``n_words`` and ``weight``. Ranks come from
    range partitioning, so no task sorts all documents; ties go to the smaller
    id, and reruns draw the same documents. An empty table gives no rows.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance")
    long_enough = F.col("n_words") >= min_words
    n = scored.where(long_enough).count() * percent // 100
    ranked = global_positions(scored.where(long_enough), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < n, F.col("rank") + 1))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble the benchmark's."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weighed = weigh_documents(docs, read_table(spark, tables_dir, "benchmark").select("text"))
    drawn = draw_documents(weighed.select("row.doc_id", "n_words", "n_features", "weight"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
