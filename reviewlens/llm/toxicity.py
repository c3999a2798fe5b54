"""Toxicity of texts after undoing disguises.

Words written with look-alike signs, stretched letters or spaced-out letters
are read as a noisy channel: each sign may stand for several letters, and a
Viterbi search over that lattice picks the likeliest word under a character
model learned from the corpus. A classifier over word beginnings and character
runs, trained on labelled documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import id_fold
from reviewlens.sources.tables import read_table

#: Letters that a sign may stand for, besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou", "#": "aeiou"}
#: Signs that may be left out, as in "w.o.r.d".
SEPARATORS = ".-_*'~"
MAX_WORD_CHARS = 40
MIN_DOCS = 4          # labelled documents that must hold a feature
MAX_FEATURES = 50_000  # the strongest are kept, which bounds what each task holds
CACHED_WORDS = 300_000
_EDGES = " \t\n\r\x0b\x0c.,;:!?\"'()[]{}«»…"
_SPACED = re.compile(r"(?<!\w)\w(?:[ .\-_*]\w){3,}(?!\w)")
_PLAIN = re.compile(r"[^\W\d_]+")
_STRETCHED = re.compile(r"(.)\1\1")
#: Signs that join words into one token, as in paths, names and text without spaces.
_JOINTS = re.compile(r"[/\\._\-~,;:&=?…·，。、！？；：]+")


class CharModel(dict):
    """Log probabilities of letter trigrams, with padding of spaces; each is computed when first asked for."""

    def __init__(self, counts: dict[str, int]):
        super().__init__()
        self.counts, self.context = counts, {}
        for gram, n in counts.items():
            self.context[gram[:2]] = self.context.get(gram[:2], 0) + n

    def __missing__(self, gram: str) -> float:
        found = math.log((self.counts.get(gram, 0) + 0.05) / (self.context.get(gram[:2], 0) + 5.0))
        if len(self) < CACHED_WORDS:
            self[gram] = found
        return found


def restore(word: str, model: CharModel) -> str:
    """The likeliest plain word behind ``word``, however long. Each sign is read
    as itself, as a letter it resembles, as a repeat of the letter before, or as
    nothing."""
    # The letters of a path are linked from its end, so time grows with the length only.
    states: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
    worst = (-math.inf, None)
    for sign in word:
        ahead: dict[str, tuple[float, tuple | None]] = {}
        alike = LOOK_ALIKES.get(sign, "")
        letters = (sign if sign.isalpha() else "") + alike
        for state, (score, path) in states.items():
            for letter in letters:
                found = score + model[state + letter] - (0.0 if letter == sign else 0.7)
                if ahead.get(state[1] + letter, worst)[0] < found:
                    ahead[state[1] + letter] = (found, (path, letter))
            if sign in SEPARATORS or not letters:
                if ahead.get(state, worst)[0] < score - 1.0:
                    ahead[state] = (score - 1.0, path)
            if path and (sign == path[1] or path[1] in alike):
                if ahead.get(state, worst)[0] < score - 1.5:
                    ahead[state] = (score - 1.5, path)
        states = ahead
    path, text = max(states.items(), key=lambda s: s[1][0] + model[s[0] + " "])[1][1], []
    while path:
        path, letter = path
        text.append(letter)
    return "".join(reversed(text))


def read_token(token: str, model: CharModel) -> tuple[str, ...]:
    """The plain word behind a token and, where signs join several words, behind each of these."""
    plain = token.strip(_EDGES)
    if not plain or _PLAIN.fullmatch(plain) and not _STRETCHED.search(plain):
        return (plain,)
    whole = restore(token.strip(" .,;:?\"'()"), model)
    parts = [part for part in _JOINTS.split(token) if len(part) > 1]
    return (whole, *(word for part in parts for word in read_token(part, model))) if len(parts) > 1 else (whole,)


def plain_words(text: str, model: CharModel, cache: dict[str, tuple[str, ...]]) -> set[str]:
    """The distinct words of a text, lower-cased, with disguises undone."""
    text = text.lower()
    found = set(text.split())
    for run in _SPACED.findall(text):
        found.add("".join(c for c in run if c.isalnum()))
    words = set()
    for token in found:
        plain = cache.get(token)
        if plain is None:
            plain = read_token(token, model)
            if len(cache) > CACHED_WORDS:
                cache.clear()
            cache[token] = plain
        words.update(plain)
    words.discard("")
    return words


def features(word: str) -> Iterator[str]:
    """The word itself, its beginnings and its inner runs of letters."""
    yield "=" + word
    for n in (4, 5, 6):
        if len(word) >= n:
            yield "^" + word[:n]
    for i in range(1, len(word) - 4):
        yield word[i:i + 5]


class ToxicityModel(NamedTuple):
    """Everything a task needs to score texts; its size does not grow with the corpus."""

    chars: dict[str, int]
    weights: dict[str, float]
    logit: tuple[float, float, float]  # bias, weight of the strongest word, weight of the share of toxic words

    def evidence(self, text: str, chars: CharModel, cache: dict, scores: dict) -> tuple[float, float]:
        """The strongest word score of a text, and how many words are toxic for its length."""
        words, best, toxic = plain_words(text, chars, cache), 0.0, 0
        for word in words:
            score = scores.get(word)
            if score is None:
                score = max((self.weights.get(f, 0.0) for f in features(word)), default=0.0)
                if len(scores) > CACHED_WORDS:
                    scores.clear()
                scores[word] = score
            best = score if score > best else best
            toxic += score > 2.0
        return best, toxic / math.sqrt(len(words) + 1)


def _fit_logit(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Ridge logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (y - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), gradient)
    return tuple(float(v) for v in w)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 200_000, id_col: str = "doc_id",
                   text_col: str = "text") -> ToxicityModel:
    """Learn from ``labels`` (id and ``toxic`` 0 or 1) of ``docs``.

    Letter statistics are counted over words of up to ``MAX_WORD_CHARS`` letters
    in all documents, and the ``MAX_FEATURES`` most frequent trigrams are kept.
    With large alphabets, as in Chinese or Korean, rarer ones count as unseen,
    which can change how disguised words are decoded. The classifier is fitted on all
    labelled ids up to ``max_labelled``; of more, that many are chosen by hash.
    So the labels are small enough to go to where the texts lie. Without
    labelled documents of both kinds every text scores by the bias alone.
    """
    words = (F.explode(F.split(F.lower(F.col(text_col)), r"[\x20\x09-\x0D]+")))
    grams = (docs.select(words.alias("word")).groupBy("word").count().where(F.length("word").between(1, MAX_WORD_CHARS))
             .where(F.col("word").rlike(r"^\p{L}+$"))
             .select("count", F.concat(F.lit("  "), "word", F.lit(" ")).alias("word"))
             .select("count", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 2),
                                                    lambda i: F.substring("word", i, F.lit(3)))).alias("gram"))
             .groupBy("gram").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "gram").limit(MAX_FEATURES).collect())
    chars = {r["gram"]: r["n"] for r in grams}

    known = labels.where("toxic in (0, 1)").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labelled / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    known = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text")).join(F.broadcast(known), id_col)

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, cache = CharModel(chars), {}
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for f in {f for w in plain_words(text, model, cache) for f in features(w)}:
                    counts.setdefault(f, [0, 0])[toxic] += 1
            yield pd.DataFrame([(f, *n) for f, n in counts.items()], columns=["feature", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel(chars, {}, (2.0 if n_toxic else -2.0, 0.0, 0.0))
    odds = F.log((F.col("toxic") + 0.1) / (n_toxic + 0.2)) - F.log((F.col("clean") + 0.1) / (n_clean + 0.2))
    strong = (known.select("text", "toxic").mapInPandas(seen, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where((F.col("toxic") >= MIN_DOCS)).withColumn("odds", odds).where("odds > 1")
              .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature").limit(MAX_FEATURES).collect())
    model = ToxicityModel(chars, {r["feature"]: r["odds"] for r in strong}, (0.0, 1.0, 1.0))

    # One row for every labelled id, however many documents bear it.
    evidence = (known.select(id_col, evidence_of(model)(F.col("text")).alias("e"), "toxic").groupBy(id_col)
                .agg(F.avg("e.strongest").alias("strongest"), F.avg("e.share").alias("share"), F.max("toxic").alias("toxic"))
                .drop(id_col).toPandas().sort_values(["strongest", "share", "toxic"]))
    return model._replace(logit=_fit_logit(evidence[["strongest", "share"]].to_numpy(), evidence["toxic"].to_numpy()))


def evidence_of(model: ToxicityModel):
    """A column function: the strongest toxic word of a text and the share of such words."""
    @F.pandas_udf("strongest double, share double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chars, cache, scores = CharModel(model.chars), {}, {}
        for texts in batches:
            yield pd.DataFrame([model.evidence(t or "", chars, cache, scores) for t in texts],
                               columns=["strongest", "share"])
    return evidence


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The input rows as ``row`` with their ``score`` from 0 to 1; null counts as empty."""
    bias, strongest, share = model.logit
    scored = docs.select(F.struct("*").alias("row"), evidence_of(model)(F.col(text_col)).alias("e"))
    z = F.lit(bias) + F.lit(strongest) * F.col("e.strongest") + F.lit(share) * F.col("e.share")
    return scored.select("row", (1 / (1 + F.exp(-z))).alias("score"))


def training_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The labels to learn from; one fold in five is held out."""
    return labels.where(id_fold(F.col(id_col)) != 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).select(
        "row.doc_id", (id_fold(F.col("row.doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
