"""Removal of passages that repeat across the corpus.

From every sentence on, the shortest run of several sentences with enough
words is hashed. Runs with equal hashes are joined over the whole corpus, and
every sentence that lies in a repeated run, other than its first occurrence,
is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import row_keys
from reviewlens.sources.tables import read_table

MIN_SENTENCES = 2
MIN_WORDS = 20
LONG_SENTENCE_WORDS = 20
_BOUNDARY = re.compile(r"(?<=[.!?])(?=\s)|(?<=\n)")
_CLAUSE = re.compile(r"(?<=[,;:])(?=\s)")


def sentences(text: str) -> list[str]:
    """A text cut after sentence ends and line breaks, and long sentences also
    into their clauses, so that a repeat that begins or ends within one is
    found; joined, it is the text again."""
    return [part for sentence in _BOUNDARY.split(text) for part in (
        _CLAUSE.split(sentence) if sentence.count(" ") >= LONG_SENTENCE_WORDS else (sentence,))]


def runs(parts: list[str], min_sentences: int, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(first sentence, end, hash) of the shortest long enough run from each sentence on."""
    words = [" ".join(p.split()) for p in parts]
    filled = [i for i, w in enumerate(words) if w]
    total = np.concatenate([[0], np.cumsum([words[i].count(" ") + 1 for i in filled])]).astype(int)
    ends = np.maximum(np.searchsorted(total, total + min_words), np.arange(len(total)) + min_sentences)
    for k, end in enumerate(ends):
        if end <= len(filled):
            run = " ".join(words[i] for i in filled[k:end])
            yield filled[k], filled[end - 1] + 1, xxhash.xxh3_128_digest(run.encode("utf-8", "surrogatepass"))


def drop_repeated_passages(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row`` (as it came), ``doc_id``, ``text`` with
    repeated passages removed, and ``n_removed`` (sentences removed).

    The first occurrence by id, then position, stays. Rows equal in id and
    text are one document and come out alike. Null texts stay null.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumns(row_keys(F.col("doc_id"), F.col("text")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, key, id_key, *run) for i, text, key, id_key in zip(
                batch["doc_id"], batch["text"], batch["key"], batch["id_key"])
                for run in runs(sentences(text), min_sentences, min_words)]
            yield pd.DataFrame(found, columns=["doc_id", "key", "id_key", "first", "end", "hash"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    spans = rows.where("text is not null").select("doc_id", "text", "key", "id_key").mapInPandas(
        hashed, f"doc_id {id_type}, key long, id_key long, first int, end int, hash binary")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "id_key", "first")
    repeated = spans.groupBy("hash").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    covered = (spans.join(repeated, "hash").where(~place.eqNullSafe(F.col("kept")))
               .groupBy("key", "id_key").agg(F.collect_set(F.struct("first", "end")).alias("ranges")))

    @F.pandas_udf("text string, n_removed int")
    def without(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for whole, found in zip(text, ranges):
            if found is None or whole is None:
                out.append((whole, 0))
                continue
            parts = sentences(whole)
            kept = np.ones(len(parts), dtype=bool)
            for r in found:
                kept[r["first"]:r["end"]] = False
            out.append(("".join(p for p, k in zip(parts, kept) if k), int((~kept).sum())))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    return (rows.join(covered, ["key", "id_key"], "left")
            .select("row", "doc_id", without("text", "ranges").alias("left")).select("row", "doc_id", "left.*"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already holds."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).drop("row")
