"""Links between products: co-purchases listed in the catalog and shared reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root

DAMPING = 0.85
#: Products of one reviewer that meet in one task; more are split into parts.
PRODUCTS_PER_PART = 1000


def copurchase_links(products: DataFrame) -> DataFrame:
    """Distinct links ``(source, target)`` from a listed product to its similar items, without self-links."""
    links = products.select(F.col("product_id").alias("source"), F.explode("similar_items").alias("target"))
    return links.where("source <> target").distinct()


def link_importance(nodes: DataFrame, links: DataFrame, tolerance: float = 1e-6, steps: int = 8) -> DataFrame:
    """PageRank of ``nodes`` (``node``) over distinct ``links`` (``source``, ``target``).

    The weight that leaves through nodes without links comes back to all nodes
    alike, so it only scales the result. It is therefore left out while the
    weights ``s = 1 + damping * sum(s / links out)`` are summed up, and one
    division makes them add up to 1. Every step is a join and a sum per target
    with partial sums first, so a node with very many links in needs no task of
    its own. Each query runs ``steps`` steps; the sums only grow, and the
    search ends when a whole query adds less than ``tolerance`` to any node.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    shares = links.join(out, "source").select("source", "target", (DAMPING / F.col("n")).alias("share")).checkpoint()
    ones = nodes.select("node", F.lit(1.0).alias("weight")).checkpoint()
    weights = ones
    while True:
        following = weights
        for _ in range(steps):
            passed = shares.join(following, F.col("source") == F.col("node")).select(
                F.col("target").alias("node"), (F.col("weight") * F.col("share")).alias("weight"))
            following = ones.union(passed).groupBy("node").agg(F.sum("weight").alias("weight"))
        following = following.join(weights.withColumnRenamed("weight", "before"), "node").checkpoint()
        change, total = following.agg(F.max(1 - F.col("before") / F.col("weight")), F.sum("weight")).first()
        weights = following.drop("before")
        if not change or change < tolerance:
            return weights.select("node", (F.col("weight") / F.lit(total)).alias("importance"))


def copurchase_importance(products: DataFrame) -> DataFrame:
    """Every listed or linked product with its links and its importance."""
    links = copurchase_links(products)
    listed = products.select("product_id").distinct()
    linked = products.select(F.explode("similar_items").alias("product_id")).where("product_id IS NOT NULL")
    every = listed.withColumn("listed", F.lit(True)).unionByName(linked.withColumn("listed", F.lit(False)))
    every = every.groupBy("product_id").agg(F.max("listed").alias("listed"))
    ranks = link_importance(every.select(F.col("product_id").alias("node")), links)
    degrees = (links.select(F.col("source").alias("product_id"), F.lit(1).alias("o"), F.lit(0).alias("i"))
               .union(links.select("target", F.lit(0), F.lit(1)))
               .groupBy("product_id").agg(F.sum("i").alias("links_in"), F.sum("o").alias("links_out")))
    return (every.join(ranks.withColumnRenamed("node", "product_id"), "product_id").join(degrees, "product_id", "left")
            .select("product_id", "listed", F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"),
                    F.coalesce("links_out", F.lit(0)).cast("long").alias("links_out"), "importance"))


def also_reviewed(reviews: DataFrame, k: int = 10, per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """For each product, the ``k`` products that most of its reviewers also reviewed.

    The anonymous ``unknown`` reviewer stands for many people and is left out.
    A reviewer's products are dealt into parts, and parts meet in pairs, so the
    pairs of a very active reviewer are spread over many tasks. Counts are
    summed before they are shuffled.
    """
    pairs = (reviews.where("user_id IS NOT NULL AND user_id <> 'unknown' AND product_id IS NOT NULL")
             .select("user_id", "product_id").distinct())
    active = pairs.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / per_part).alias("parts"))
    dealt = pairs.join(active, "user_id").withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    left = dealt.select("user_id", F.col("part").alias("a"), others.alias("b"), F.col("product_id").alias("first"))
    right = dealt.select("user_id", others.alias("a"), F.col("part").alias("b"), F.col("product_id").alias("second"))
    # Each unordered pair is counted once and then read both ways.
    shared = (left.join(right, ["user_id", "a", "b"]).where("first < second")
              .groupBy("first", "second").agg(F.count(F.lit(1)).alias("shared_reviewers")))
    ways = [F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id")) for a, b in (("first", "second"), ("second", "first"))]
    both = shared.select(F.explode(F.array(*ways)).alias("p"), "shared_reviewers")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_reviewers"), "other_product_id")
    top = both.select("p.*", "shared_reviewers").withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    sizes = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))
    return (top.join(sizes, "product_id")
            .join(sizes.select(F.col("product_id").alias("other_product_id"), F.col("reviewers").alias("other_reviewers")), "other_product_id")
            .select("product_id", "position", "other_product_id", "shared_reviewers", "reviewers", "other_reviewers"))


ALSO_REVIEWED_SQL = """
WITH r AS (SELECT DISTINCT user_id, product_id FROM movie_reviews
           WHERE user_id IS NOT NULL AND user_id <> 'unknown' AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS reviewers FROM r GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_reviewers
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
t AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_reviewers DESC, other_product_id) AS position FROM p)
SELECT t.product_id, CAST(position AS INTEGER) AS position, other_product_id, shared_reviewers, n.reviewers,
       o.reviewers AS other_reviewers
FROM t JOIN n ON n.product_id = t.product_id JOIN n o ON o.product_id = t.other_product_id WHERE position <= 10
"""
