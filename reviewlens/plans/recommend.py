"""Feature, split and ALS jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.models import als, evaluate, ranking
from reviewlens.operators import explore, features, profiles
from reviewlens.sources import tables


def _reviews(spark, tables_dir):
    return tables.reviews(spark, tables_dir)


def _products(spark, tables_dir):
    return tables.products(spark, tables_dir)


def rating_interactions(spark, tables_dir):
    return features.rating_interactions(_reviews(spark, tables_dir))


def interaction_matrix_summary(spark, tables_dir):
    return profiles.interaction_matrix_summary(rating_interactions(spark, tables_dir))


def id_indexing(spark, tables_dir):
    return features.index_ids(rating_interactions(spark, tables_dir))


def als_dataset(spark, tables_dir):
    return features.als_dataset(_reviews(spark, tables_dir), _products(spark, tables_dir))


def hash_holdout_split(spark, tables_dir) -> DataFrame:
    return features.hash_split(als_dataset(spark, tables_dir))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ALS split, persisted because every ALS job reads it several times."""
    return hash_holdout_split(spark, tables_dir).persist()


def fm_dataset(spark, tables_dir):
    return features.fm_dataset(_reviews(spark, tables_dir), _products(spark, tables_dir))


def score_distribution_by_group(spark, tables_dir):
    return fm_dataset(spark, tables_dir).groupBy("product_group", "score").count()


def exact_holdout_split(spark, tables_dir):
    return features.exact_split(fm_dataset(spark, tables_dir))


def test_score_stddev(spark, tables_dir):
    return explore.score_stddev(hash_holdout_split(spark, tables_dir).where(F.col("side") == "test"))


def split_preview(spark, tables_dir):
    train = hash_holdout_split(spark, tables_dir).where(F.col("side") == "train").select(
        "user_id_index", "product_id_index", "score", "reviewed_at", "title")
    return explore.preview(train, 20, ["user_id_index", "product_id_index", "reviewed_at", "score",
                                       "title"])


def fm_design_matrix(spark, tables_dir, columns=("user_id", "product_id", "sales_rank", "product_group")):
    rows = fm_dataset(spark, tables_dir).withColumn("row_id", F.monotonically_increasing_id())
    return features.design_vocabulary(features.design_entries(rows, list(columns)))


def standardized_labels(spark, tables_dir):
    split = hash_holdout_split(spark, tables_dir)
    return features.standardize_label(split).select(
        "user_id", "product_id", "reviewed_at", "score", "side", "score_z", "train_mean", "train_sd")


def user_mean_baseline_rmse(spark, tables_dir):
    return evaluate.user_mean_baseline(hash_holdout_split(spark, tables_dir))


def als_cold_start_rows(spark, tables_dir):
    split = hash_holdout_split(spark, tables_dir)
    flagged = evaluate.cold_flags(split.where(F.col("side") == "test"),
                                  split.where(F.col("side") == "train"))
    return flagged.agg(F.count(F.lit(1)).alias("n_test"),
                       F.count(F.when(F.col("cold_user"), 1)).alias("n_cold_user"),
                       F.count(F.when(F.col("cold_item"), 1)).alias("n_cold_item"),
                       F.count(F.when(F.col("cold"), 1)).alias("n_cold"))


def als_reg_param_tuning(spark, tables_dir):
    split = _split(spark, tables_dir)
    tuning = als.tune_als(split.where(F.col("side") == "train"))
    split.unpersist()
    return tuning


def als_factors(spark, tables_dir):
    split = hash_holdout_split(spark, tables_dir)
    return als.factor_table(als.fit_als(split.where(F.col("side") == "train"), reg=0.1))


def als_test_predictions(spark, tables_dir):
    split = _split(spark, tables_dir)
    _, predictions, _ = als.evaluate(split)
    # Materialize the scored rows so the shared split can be released.
    out = predictions.select("user_id_index", "product_id_index", "score", "reviewed_at", "title",
                             "cold", "prediction", "prediction_filled").checkpoint()
    split.unpersist()
    return out


def als_recommender_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ALS job: index, split, tune on an inner holdout, refit, score
    the test rows with cold rows as 0, and report errors and counts."""
    split = _split(spark, tables_dir)
    _, predictions, reg = als.evaluate(split)
    result = als.summary(split, predictions, reg)
    split.unpersist()
    return result


def als_cold_start_policy_rmse(spark, tables_dir):
    split = _split(spark, tables_dir)
    _, predictions, _ = als.evaluate(split)
    mean, _ = features.train_statistics(split)
    result = als.cold_start_policies(predictions, mean)
    split.unpersist()
    return result


def als_rank_sweep(spark, tables_dir, ranks=(5, 10, 20)):
    """Test error of ALS at several ranks on the hash split, with the
    regularization chosen by the rank-10 tuning and cold rows scored as 0."""
    split = _split(spark, tables_dir)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    reg = als.best_reg(als.tune_als(train))
    rows = []
    for rank in ranks:
        preds = als.predict_test(als.fit_als(train, rank=rank, reg=reg), train, test)
        err = F.pow(F.col("prediction_filled").cast("double") - F.col("score").cast("double"), 2)
        r = preds.agg(F.sqrt(F.avg(err)).alias("a"),
                      F.sqrt(F.avg(F.when(~F.col("cold"), err))).alias("w")).first()
        rows.append((rank, float(reg), r["a"], r["w"]))
    split.unpersist()
    return spark.createDataFrame(rows, "rank INT, reg_param DOUBLE, test_rmse DOUBLE, test_rmse_warm DOUBLE")


def _factors(model, rows: DataFrame, kind: str) -> DataFrame:
    """The ids of ``rows`` with their factors in an ALS model."""
    table = model.userFactors if kind == "user_id" else model.itemFactors
    ids = rows.select(kind, F.col(f"{kind}_index").cast("int").alias("id")).distinct()
    return ids.join(table, "id").select(kind, F.col("features").alias("factors"))


def recommend_unseen_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The whole recommendation job: tune ALS on the training side, fit it on all
    ratings, and give every user the best products they have not reviewed."""
    split = _split(spark, tables_dir)
    model = als.fit_als(split, reg=als.best_reg(als.tune_als(split.where(F.col("side") == "train"))))
    seen = tables.reviews(spark, tables_dir).select("user_id", "product_id").dropna().distinct()
    best = ranking.top_unseen(_factors(model, split, "user_id"), _factors(model, split, "product_id"), seen, k).checkpoint()
    split.unpersist()
    titles = tables.products(spark, tables_dir).groupBy("product_id").agg(F.min("title").alias("title"))
    return best.join(titles, "product_id", "left").select("user_id", "position", "product_id", "title", "prediction")


def recommendation_ranking_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """How many of ``k`` recommended products users went on to review, by ALS and by popularity."""
    split = _split(spark, tables_dir)
    train, test = (split.where(F.col("side") == side) for side in ("train", "test"))
    pairs, counts = train.select("user_id", "product_id").distinct(), train.groupBy("product_id").count()
    relevant = (test.select("user_id", "product_id").distinct().join(pairs, ["user_id", "product_id"], "left_anti")
                .join(counts, "product_id", "left_semi").join(pairs, "user_id", "left_semi").persist())
    users = relevant.select("user_id").distinct()
    model = als.fit_als(train, reg=als.best_reg(als.tune_als(train)))
    asked = pairs.join(users, "user_id", "left_semi")
    lists = {"popular": ranking.popular_unseen(asked, counts, k),
             "als": ranking.top_unseen(_factors(model, train.join(users, "user_id", "left_semi"), "user_id"),
                                       _factors(model, train, "product_id"), asked, k)}
    result = ranking.ranking_quality(relevant, lists, k).checkpoint()
    relevant.unpersist()
    split.unpersist()
    return result
