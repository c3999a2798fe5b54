"""Merging a new delivery of reviews into the stored review table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.schemas import REVIEW_COLUMNS

#: Votes go on after a review is written; all other columns say which review it is.
VOTES = ("helpfulness_agreed", "helpfulness_reviewed")
IDENTITY = [c for c in REVIEW_COLUMNS if c not in VOTES]


def delivered_reviews(delivery: DataFrame) -> DataFrame:
    """Each delivered review once, with its highest votes."""
    votes = F.max(F.struct("helpfulness_reviewed", "helpfulness_agreed")).alias("votes")
    return delivery.groupBy(*IDENTITY).agg(votes).select(*IDENTITY, *[F.col(f"votes.{c}").alias(c) for c in VOTES]).select(*REVIEW_COLUMNS)


def _same_review(left: DataFrame, right: DataFrame):
    """Equal in all identity columns, where null equals null and NaN equals NaN."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in IDENTITY])


def merge_delivery(stored: DataFrame, delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged table, and each delivered review with ``replaced``, the number
    of stored rows whose place it takes.

    Stored reviews that were not delivered stay, repeats included. Merging the
    same delivery once more changes nothing.
    """
    new = delivered_reviews(delivery)
    kept = stored.select(*REVIEW_COLUMNS).join(new, _same_review(stored, new), "left_anti")
    rows = stored.groupBy(*IDENTITY).agg(F.count(F.lit(1)).alias("rows"))
    replaced = F.coalesce(rows["rows"], F.lit(0)).alias("replaced")
    report = new.join(rows, _same_review(new, rows), "left").select(*[new[c] for c in REVIEW_COLUMNS], replaced)
    return kept.unionByName(new), report
