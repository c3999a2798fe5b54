"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of lengths, symbols, stop words or lines. All
measures and the verdict are SQL functions of the text, so the filter is a
single scan without shuffles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.common import ASCII_SPACE, bind
from reviewlens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by are this from at an or have not "
    "le la les de des du et un une en que qui dans pour sur au par avec est pas ne "
    "der die das und ist in den von mit auf für ein eine zu dem im nicht sich es "
    "el los las y que en un una por con para se del es no su al lo").split()


class Rule(NamedTuple):
    """A document passes when its measure lies within the bounds."""

    measure: str
    minimum: float | None
    maximum: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_chars", 2.0, 14.0),
    Rule("symbol_ratio", None, 0.05),
    Rule("stop_word_ratio", 0.05, None),
    Rule("duplicate_line_ratio", None, 0.5),
)
#: The rules that alone decide ``base_failed``.
BASE_MEASURES = ("n_words", "repeat_word_ratio")


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    def positions(windows: Column) -> Column:
        def repeated(w, i):
            same = lambda other: F.coalesce(other["h"] == w["h"], F.lit(False))
            return F.when(same(F.get(windows, i - 1)) | same(F.get(windows, i + 1)), w["i"])
        return F.array_compact(F.transform(windows, repeated))

    def covered(windows: Column) -> Column:
        found = bind(F.sort_array(windows), positions)
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda p: F.array(p, p + 1, p + 2)))))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    distinct = lambda ws: F.size(F.array_distinct(F.transform(ws, lambda w: w["h"])))
    return bind(windows, lambda ws: F.when(distinct(ws) < F.size(ws), covered(ws)).otherwise(0))


def measures(text: Column) -> dict[str, Column]:
    """The counts that the rules' ratios are made of; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    return {
        "n_words": F.size(words),
        "word_chars": without(ASCII_SPACE),
        "n_symbols": F.length(text) - without(SYMBOLS),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
        "n_repeat_words": bind(words, _repeat_words),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*dict.fromkeys(STOP_WORDS)))),
    }


def _ratios() -> dict[str, Column]:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "word_chars"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "duplicate_line_ratio": per("n_dup_lines", "n_lines"),
    }


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole table of rules."""
    ratios, verdict = _ratios(), F.lit(True)
    for rule in rules:
        value = ratios[rule.measure]
        if rule.minimum is not None:
            verdict = verdict & (value >= rule.minimum)
        if rule.maximum is not None:
            verdict = verdict & (value <= rule.maximum)
    return verdict


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, the measures, ``base_failed`` (too
    short or mostly repeated) and ``kept`` (every rule passed).

    Null and empty texts have no words and fail. Repeated rows are judged one
    by one; other columns are ignored.
    """
    counts = docs.select(F.col(id_col).alias("doc_id"),
                         *(c.cast("long").alias(name) for name, c in measures(F.col(text_col)).items()))
    base = tuple(r for r in rules if r.measure in BASE_MEASURES)
    return counts.withColumn("base_failed", ~passes(base)).withColumn("kept", passes(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the
    quality rules keep it."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
