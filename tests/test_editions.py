"""Movies and their editions, with expected rows written by hand. Titles are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.operators import editions


def test_titles_lose_closed_brackets_only(spark):
    titles = {
        "The  Long Night [VHS]": "the long night",
        "(Special Edition) The Long Night\n(1999) [DVD]": "the long night",
        "Nested (a (b) c) Tale": "nested c) tale",
        "Mixed (a [b) c] Tale": "mixed c] tale",
        "Open (never closed": "open (never closed",
        "Open (never [closed] here": "open (never here",
        "Shut) first (gone)": "shut) first",
        "[REC]": "[rec]", "() []": "() []", "": None, " \t ": None, None: None,
        "ÉTÉ [x]": "été",
    }
    rows = spark.createDataFrame(list(enumerate(titles)), "i int, title string")
    got = {r["title"]: r["movie"] for r in rows.select("title", editions.movie_name(F.col("title")).alias("movie")).collect()}
    assert got == titles


def test_reviews_count_once_per_movie(spark):
    products = spark.createDataFrame(
        [("p1", "Dawn [VHS]"), ("p1", "Dawn [VHS]"), ("p1", "DAWN"), ("p2", "Dawn (DVD)"), ("p2", "Dusk"), ("p3", None), ("p4", "Unseen")],
        "product_id string, title string")
    reviews = spark.createDataFrame(
        [("p1", 5.0), ("p1", 5.0), ("p1", None), ("p2", 2.0), ("p2", float("nan")), ("p3", 1.0), (None, 1.0), ("p9", 3.0)],
        "product_id string, score float")
    got = {r["movie"]: tuple(r)[1:] for r in editions.edition_reviews(reviews, products).collect()}
    assert got == {"dawn": (["p1", "p2"], 5, 4.0), "dusk": (["p2"], 2, 2.0)}
    assert editions.edition_reviews(reviews.where("score IS NULL"), products).first()["mean_score"] is None
