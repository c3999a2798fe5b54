"""Removal of benchmark passages from training documents.

The benchmark's texts are cut into windows of consecutive normalised words.
Their set is broadcast to wherever the documents lie, every window of every
document is looked up in it, and a lookup compares whole windows, so nothing
is found by a hash collision. Only hits are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.common import row_keys, stored
from reviewlens.sources.tables import read_table

WINDOW_WORDS = 10
#: A word is a run of ASCII letters and digits and of characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Text of benchmark windows that is broadcast at once. A larger benchmark is looked up part by part.
BROADCAST_BYTES = 64 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def normalised_words(text: Column) -> Column:
    """The words of a text with A to Z in lower case; none for null."""
    return split_words(F.translate(text, UPPER, LOWER))


def windows(words: Column, length: int | Column) -> Column:
    """All runs of ``length`` consecutive words, as (``at``, ``window``)."""
    length = F.lit(length) if isinstance(length, int) else length
    places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(words, i + 1, length), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window``, its number of words ``n`` and the ``items`` that hold it.
    An item of fewer words than a window, but not none, is one window."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words"))
    words = words.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window_words)))
    found = words.select("item", "n", F.explode(windows(F.col("words"), F.col("n"))).alias("w"))
    return found.groupBy("w.window", "n").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The documents that share a window with the benchmark, named by the keys
    of ``row_keys``: ``n_hit`` words inside shared windows, their ``spans``
    (``start`` and ``end`` in words, merged and in order) and the ``items``.

    Items without an id count as hits but are not listed. An empty benchmark,
    or texts without words, give no rows.
    """
    grams = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    size, lengths = grams.agg(F.sum(F.octet_length("window")), F.collect_set("n")).first()
    parts = max(1, -(-(size or 0) // broadcast_bytes))
    words = docs.select(*[k.alias(n) for n, k in row_keys(F.col("doc_id"), F.col("text")).items()],
                        normalised_words(F.col("text")).alias("words"))
    every = F.concat(*[windows(F.col("words"), n) for n in sorted(lengths)]) if lengths else windows(F.col("words"), window_words)
    scanned = words.select("key", "id_key", F.explode(every).alias("w")).select("key", "id_key", "w.at", "w.window")
    hits = None
    for part in range(parts):
        some = grams.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        found = scanned.join(F.broadcast(some), "window").select("key", "id_key", "at", (F.col("at") + F.col("n")).alias("end"), "items")
        hits = found if hits is None else hits.union(found)

    # Hits of one document, in order: each begins a new span or extends the one before.
    ordered = Window.partitionBy("key", "id_key").orderBy("at", "end")
    reach = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    spans = (hits.withColumn("reach", reach)
             .withColumn("span", F.count(F.when(F.col("reach").isNull() | (F.col("at") > F.col("reach")), 1)).over(ordered))
             .groupBy("key", "id_key", "span").agg(F.min("at").alias("start"), F.max("end").alias("end"),
                                                   F.flatten(F.collect_set("items")).alias("items")))
    return spans.groupBy("key", "id_key").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans`` and the characters ahead of each of these."""
    pieces = F.zip_with(F.split(text, WORD, -1), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                        lambda gap, word: F.concat(gap, F.coalesce(word, F.lit(""))))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.size(pieces)))
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    kept = F.flatten(F.zip_with(ends, starts, lambda a, b: F.slice(pieces, a + 1, b - a)))
    return F.array_join(kept, "")


def decontaminate(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5) -> DataFrame:
    """The documents without the passages they share with the benchmark. A
    document with more than ``drop_share`` of its words in such passages goes."""
    found = find_contamination(docs, benchmark)
    rows = docs.select(F.struct("*").alias("row"), *[k.alias(n) for n, k in row_keys(F.col("doc_id"), F.col("text")).items()])
    share = F.col("n_hit") / F.size(split_words(F.col("row.text")))
    text = F.when(F.col("n_hit").isNull(), F.col("row.text")).otherwise(without_spans(F.col("row.text"), F.col("spans")))
    return (rows.join(found, ["key", "id_key"], "left").where(F.col("n_hit").isNull() | (share <= drop_share))
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the benchmark also holds, and a digest of the items concerned."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark")).drop("spans")
    rows = docs.select("doc_id", F.size(split_words(F.col("text"))).cast("long").alias("n_words"),
                       *[k.alias(n) for n, k in row_keys(F.col("doc_id"), F.col("text")).items()])
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(found, ["key", "id_key"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
