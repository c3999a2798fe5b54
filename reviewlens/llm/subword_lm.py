"""Scoring texts with a subword lattice language model.

The pieces of a public subword vocabulary span a lattice over every word, and
the word's probability sums over all its segmentations (a forward recursion in
log space). Piece probabilities start from the order of the vocabulary's scores
and are refined by expectation-maximisation over all training words, each as
often as it occurs. The end of a text is a piece of its own. Single bytes are
pieces too, so no word is impossible.

Frequent words, a fixed number of them, are looked up inside each task; the
others are joined to the word table.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import id_fold, stored
from reviewlens.sources.tables import read_table

HEAD_WORDS = 1 << 18
EM_STEPS = 2
MAX_PIECE_BYTES = 16
_FLUSH_WORDS = 300_000
_LN10 = np.log(10.0)


class PieceTable:
    """Log probabilities of byte pieces, found by a rolling hash of their bytes."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.pieces, self.log_p, bits = pieces, np.append(log_p, -np.inf), 20
        multiplier = 0x9E3779B97F4A7C15
        while True:  # until every piece has a slot of its own in one of two tables
            self.multiplier = np.uint64(multiplier)
            hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
            self.shifts, self.keys, self.ids = (np.uint64(64 - bits), np.uint64(40 - bits)), [], []
            rest = np.arange(len(pieces))
            for shift in self.shifts:
                slot = (hashes[rest] >> shift) & np.uint64((1 << bits) - 1)
                _, first = np.unique(slot, return_index=True)
                keys, ids = np.zeros(1 << bits, dtype=np.uint64), np.full(1 << bits, len(pieces), dtype=np.int32)
                keys[slot[first]], ids[slot[first]] = hashes[rest[first]], rest[first]
                self.keys.append(keys)
                self.ids.append(ids)
                rest = np.delete(rest, first)
            if not len(rest):
                break
            multiplier = (multiplier * 6364136223846793005 + 1442695040888963407) % (1 << 64) | 1
        self.mask = np.uint64((1 << bits) - 1)

    def _hash(self, piece: bytes) -> int:
        h = 0
        for b in piece:
            h = ((h ^ (b + 1)) * int(self.multiplier) + (h >> 29)) % (1 << 64)
        return h

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers of hashes; the number of pieces where there is none."""
        found = np.full(len(hashes), len(self.pieces), dtype=np.int32)
        for shift, keys, ids in zip(self.shifts, self.keys, self.ids):
            slot = ((hashes >> shift) & self.mask).astype(np.int64)
            hit = keys[slot] == hashes
            found[hit] = ids[slot[hit]]
        return found

    def lattice(self, words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Piece numbers of every (start, end) in words of one length, a row of bytes each."""
        edges = {}
        for start in range(words.shape[1]):
            h = np.zeros(len(words), dtype=np.uint64)
            for end in range(start + 1, min(words.shape[1], start + MAX_PIECE_BYTES) + 1):
                h = (h ^ (words[:, end - 1].astype(np.uint64) + np.uint64(1))) * self.multiplier + (h >> np.uint64(29))
                piece = self.find(h)
                if (piece < len(self.pieces)).any():
                    edges[start, end] = piece
        return edges

    def forward(self, edges: dict, n: int, length: int) -> np.ndarray:
        """Log probability of every prefix, summed over its segmentations."""
        alpha = np.full((length + 1, n), -np.inf)
        alpha[0] = 0.0
        for (start, end), piece in sorted(edges.items(), key=lambda e: e[0][1]):
            alpha[end] = np.logaddexp(alpha[end], alpha[start] + self.log_p[piece])
        return alpha

    def log_words(self, words: list[bytes]) -> np.ndarray:
        """Natural log probability of each word."""
        out = np.empty(len(words))
        for rows, block in by_length(words):
            out[rows] = self.forward(self.lattice(block), len(block), block.shape[1])[-1]
        return out

    def expected_uses(self, words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
        """How often each piece is expected in segmentations of the words, each
        of which occurs once or as often as ``counts`` says."""
        counts = np.ones(len(words)) if counts is None else counts
        uses = np.zeros(len(self.pieces) + 1)
        for rows, block in by_length(words):
            n, length = block.shape
            edges = self.lattice(block)
            alpha = self.forward(edges, n, length)
            beta = np.full((length + 1, n), -np.inf)
            beta[length] = 0.0
            for (start, end), piece in sorted(edges.items(), key=lambda e: -e[0][0]):
                beta[start] = np.logaddexp(beta[start], beta[end] + self.log_p[piece])
            for (start, end), piece in edges.items():
                share = np.exp(alpha[start] + self.log_p[piece] + beta[end] - alpha[length])
                uses += np.bincount(piece, share * counts[rows], len(uses))
        return uses[:-1]


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words, each after a space, grouped by length into rows of bytes."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(rows):
            per_block = max(1, 4_000_000 // (lengths[rows[0]] + 1))
            for part in np.split(rows, range(per_block, len(rows), per_block)):
                block = np.frombuffer(b"".join(b" " + words[i] for i in part), dtype=np.uint8)
                yield part, block.reshape(len(part), -1)


def vocabulary_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a subword model as lower-case bytes, a space for the word
    start mark, and log probabilities from its scores. Single bytes complete
    the list, so that every word has a segmentation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    order = sorted(range(model.get_piece_size()), key=lambda i: -model.get_score(i))
    pieces = {}
    for i in order:
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) and piece == piece.lower() and \
                len(piece) <= MAX_PIECE_BYTES:
            pieces.setdefault(piece, 1 / (len(pieces) + 10))
    for b in range(256):
        pieces.setdefault(bytes([b]), 1e-6)
    weight = np.array(list(pieces.values()))
    return list(pieces), np.log(weight / weight.sum())


def words_of(text: str | None) -> list[bytes]:
    """Words at ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def score_texts(docs: DataFrame, in_training: Column, model_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (of them seen in training), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word counts) and ``score`` (under the
    lattice model). ``in_training`` says which documents are learned from.

    Null texts are empty: they hold the end alone. Repeated rows are scored,
    and learned from, one by one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), in_training.alias("train"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        flush = lambda: pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()),
                                                    "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for text, train in zip(batch.column("text"), batch.column("train").to_pylist()):
                words = words_of(text.as_py())
                counts.update(words if train else dict.fromkeys(words, 0))
                if len(counts) > _FLUSH_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    words = stored(rows.select("text", "train").mapInArrow(count, "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "words")
    seen = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("types")).first()
    ends = rows.where("train").count()
    total, types = (seen["tokens"] or 0) + ends, seen["types"]
    floor = total + 0.5 * (types + (ends > 0) + 1)

    pieces, log_p = vocabulary_pieces(model_file)
    end_uses, all_uses = max(ends, 0.5), 1 + max(ends, 0.5)
    for _ in range(EM_STEPS if types else 0):
        def uses(batches: Iterator[pd.DataFrame], table=(pieces, log_p)) -> Iterator[pd.DataFrame]:
            lattice = PieceTable(*table)
            total_uses = sum((lattice.expected_uses(b["word"].tolist(), b["n"].to_numpy()) for b in batches), np.zeros(len(pieces)))
            yield pd.DataFrame({"piece": np.arange(len(pieces)), "uses": total_uses}).query("uses > 0")

        found = (words.where("n > 0").mapInPandas(uses, "piece int, uses double")
                 .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
        weight = np.full(len(pieces), 0.01)
        weight[found["piece"].to_numpy()] += found["uses"].to_numpy()
        all_uses = weight.sum() + end_uses
        log_p = np.log(weight / all_uses)
    if not types:
        log_p = log_p - np.log(all_uses)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceTable(pieces, log_p)
        for b in batches:
            n = b["n"].to_numpy()
            log_word = lattice.log_words(b["word"].tolist())
            yield pd.DataFrame({"word": b["word"], "known": (n > 0).astype("int64"),
                                "base": np.log10((n + 0.5) / floor), "score": log_word / _LN10, "n": n})

    judged = stored(words.mapInPandas(judge, "word binary, known long, base double, score double, n long"), "word-scores")
    head = judged.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).drop("n").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast(
        (head["word"].tolist(), head[["known", "base", "score"]].to_numpy(dtype=float)))
    end = (int(ends > 0), float(np.log10((ends + 0.5) / floor)), float(np.log10(end_uses / all_uses)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values = shared.value
        place = {w: i for i, w in enumerate(frequent)}
        values = np.vstack([values, np.zeros(3)])
        for batch in batches:
            sums, rare, sizes = [], [], []
            for text in batch.column("text"):
                found = words_of(text.as_py())
                at = [place.get(w, -1) for w in found]
                sums.append(values[at].sum(axis=0) + end if at else np.array(end, dtype=float))
                rare.append([w for w, i in zip(found, at) if i < 0])
                sizes.append(len(found) + 1)
            known, base, score = np.array(sums).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(known.astype("int64")), pa.array(base),
                 pa.array(score), pa.array(rare, pa.list_(pa.binary()))],
                names=["doc_id", "n_tokens", "known", "base", "score", "rare"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    partial = stored(rows.select("doc_id", "text").mapInArrow(
        look_up, f"doc_id {id_type}, n_tokens long, known long, base double, score double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    others = (partial.select("row", F.explode("rare").alias("word")).join(judged.drop("n"), "word").groupBy("row")
              .agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score"))))
    whole = lambda c: F.col(c) + F.coalesce(F.col(f"rare_{c}"), F.lit(0))
    return partial.join(others, "row", "left").select(
        "doc_id", "n_tokens", whole("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"), whole("score").alias("score"))


def document_likelihood(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The log10 probability of every document under word counts and under the
    subword lattice, learned from four fifths of the documents."""
    held_out = id_fold(F.col("doc_id")) == 1
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out,
                         os.path.join(folder, "piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
