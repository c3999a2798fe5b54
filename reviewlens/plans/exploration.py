"""Exploration jobs over the typed review and product tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import catalog as cat
from reviewlens.operators import density, editions, explore, history, keywords, networks, profiles
from reviewlens.session import checkpoint_root
from reviewlens.sources import tables


def _titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore.reviews_with_titles(tables.reviews(spark, tables_dir),
                                       tables.products(spark, tables_dir))


def _cells(spark, tables_dir):
    return explore.score_helpfulness_counts(_titled(spark, tables_dir))


def reviews_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _titled(spark, tables_dir)


def score_distribution(spark, tables_dir):
    return explore.score_distribution(_titled(spark, tables_dir))


def score_helpfulness_counts(spark, tables_dir):
    return _cells(spark, tables_dir)


def helpfulness_frequency(spark, tables_dir):
    return explore.helpfulness_frequency(_cells(spark, tables_dir))


def score_frequency(spark, tables_dir):
    return explore.score_frequency(_cells(spark, tables_dir))


def score_helpfulness_correlation(spark, tables_dir):
    return explore.score_helpfulness_correlation(_cells(spark, tables_dir))


def score_helpfulness_joint_density(spark, tables_dir):
    return density.joint_density(_cells(spark, tables_dir))


def score_helpfulness_marginal_density(spark, tables_dir):
    return density.marginal_density(_cells(spark, tables_dir))


def score_helpfulness_review_density(spark, tables_dir):
    """The joint density with every review counted, not every distinct cell."""
    return density.joint_density(_cells(spark, tables_dir), weight="count")


def copurchase_importance(spark, tables_dir):
    return networks.copurchase_importance(tables.products(spark, tables_dir))


def movie_edition_reviews(spark, tables_dir):
    return editions.edition_reviews(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))


def also_reviewed_products(spark, tables_dir):
    return networks.also_reviewed(tables.reviews(spark, tables_dir))


def score_year_counts(spark, tables_dir):
    return explore.score_year_counts(_titled(spark, tables_dir))


def score_year_pivot(spark, tables_dir):
    return explore.score_year_pivot(explore.score_year_counts(_titled(spark, tables_dir)))


def top_reviewers(spark, tables_dir):
    return explore.top_reviewers(_titled(spark, tables_dir))


def top_products(spark, tables_dir):
    return explore.top_products(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))


def reviews_preview(spark, tables_dir):
    return explore.preview(tables.reviews(spark, tables_dir), 20)


def product_review_stats(spark, tables_dir):
    return profiles.product_review_stats(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))


def reviewer_activity(spark, tables_dir):
    return profiles.reviewer_activity(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))


def yearly_review_activity(spark, tables_dir):
    return profiles.yearly_review_activity(_titled(spark, tables_dir))


def unknown_product_reviews(spark, tables_dir):
    return profiles.unknown_product_reviews(tables.reviews(spark, tables_dir),
                                            tables.products(spark, tables_dir))


def repeated_review_rows(spark, tables_dir):
    return profiles.repeated_review_rows(tables.reviews(spark, tables_dir))


def approx_distinct_reviewers_per_product(spark, tables_dir):
    return profiles.approx_distinct_reviewers_per_product(tables.reviews(spark, tables_dir))


def approx_review_quartiles(spark, tables_dir):
    return profiles.approx_review_quartiles(tables.reviews(spark, tables_dir))


def duplicate_title_products(spark, tables_dir):
    return cat.duplicate_title_products(tables.products(spark, tables_dir))


def catalog_group_summary(spark, tables_dir):
    return cat.catalog_group_summary(tables.products(spark, tables_dir))


def embedded_review_rating_counts(spark, tables_dir):
    return cat.embedded_review_rating_counts(tables.products(spark, tables_dir))


def similar_items_in_catalog(spark, tables_dir):
    return cat.similar_items_in_catalog(tables.products(spark, tables_dir))


def category_top_level_counts(spark, tables_dir):
    return cat.category_top_level_counts(tables.products(spark, tables_dir))


def helpfulness_ratio_by_score(spark, tables_dir):
    return explore.helpfulness_ratio_by_score(_titled(spark, tables_dir))


def category_depth_counts(spark, tables_dir):
    return cat.category_depth_counts(tables.products(spark, tables_dir))


def category_tree_reviews(spark, tables_dir):
    return cat.category_tree_reviews(tables.products(spark, tables_dir), tables.reviews(spark, tables_dir))


def product_review_keywords(spark, tables_dir):
    return keywords.product_keywords(tables.reviews(spark, tables_dir))


def rating_history_features(spark, tables_dir):
    return history.rating_history(tables.reviews(spark, tables_dir))


def review_length_by_score(spark, tables_dir):
    return explore.review_length_by_score(_titled(spark, tables_dir))


def reviewer_catalog_overlap(spark, tables_dir):
    return cat.reviewer_catalog_overlap(tables.reviews(spark, tables_dir), tables.products(spark, tables_dir))


def review_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploration job as one labelled long table.

    The titled join is computed once and persisted in a narrow form: the
    columns the summaries read plus a flag for rows complete in all ten
    columns, so the wide review text is never cached. Every summary (score
    distribution and frequencies, helpfulness frequency, correlation, joint
    and marginal densities, year counts and pivot, top reviewers and top
    products) reads it; each summary's rows become ``(summary, key, value)``
    records.
    """
    from pyspark.sql import functions as F

    from reviewlens.operators.explore import TITLED_COLUMNS

    titled = _titled(spark, tables_dir)
    narrow = titled.select(
        "product_id", "user_id", "score", "helpfulness_agreed", "reviewed_at", "title",
        F.coalesce(_complete_flag(titled.select(*TITLED_COLUMNS)), F.lit(False)).alias("_complete")).persist()
    complete = narrow.where("_complete").drop("_complete")
    cells = explore.score_helpfulness_counts(narrow).persist()
    parts = {
        "score_distribution": (explore.score_distribution(complete), ["score"], "count"),
        "score_frequency": (explore.score_frequency(cells), ["score"], "count"),
        "helpfulness_frequency": (explore.helpfulness_frequency(cells), ["helpfulness_agreed"], "count"),
        "score_helpfulness_correlation": (explore.score_helpfulness_correlation(cells), ["n_cells"], "r"),
        "score_year_counts": (explore.score_year_counts(complete), ["score", "year"], "count"),
        "score_helpfulness_joint_density": (density.joint_density(cells), ["i", "j"], "density"),
        "score_helpfulness_marginal_density": (density.marginal_density(cells), ["axis", "i"], "density"),
        "top_reviewers": (explore.top_reviewers(narrow), ["rank", "user_id"], "count"),
        "top_products": (top_products(spark, tables_dir), ["rank", "product_id", "title"], "count"),
    }
    pivot = explore.score_year_pivot(explore.score_year_counts(complete))
    for k in range(1, 6):
        parts[f"score_year_pivot_score_{k}"] = (pivot, ["year"], f"score_{k}")
    out = None
    for name, (df, keys, value) in parts.items():
        part = df.select(F.lit(name).alias("summary"),
                         F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]).alias("key"),
                         F.col(value).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    # The summaries are small: materialize them, then release the shared inputs.
    checkpoint_root(spark)
    out = out.checkpoint()
    narrow.unpersist()
    cells.unpersist()
    return out


def _complete_flag(df: DataFrame):
    from pyspark.sql import functions as F

    flag = F.lit(True)
    types = dict(df.dtypes)
    for c in df.columns:
        term = F.col(c).isNotNull()
        if types[c] in ("float", "double"):
            term = term & ~F.isnan(F.col(c))
        flag = flag & term
    return flag
