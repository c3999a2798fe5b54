"""Product networks against dense and brute-force versions, weighted densities,
and tables that another process reads by name. All rows here are made up."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import density, networks, prepare
from reviewlens.plans import exploration, ingest
from reviewlens.sources import tables
from tests.conftest import assert_same, data_dir, duck


def dense_importance(listings):
    nodes = sorted({p for p, _ in listings} | {t for _, ts in listings for t in ts or [] if t is not None})
    at = {n: i for i, n in enumerate(nodes)}
    links = {(at[p], at[t]) for p, ts in listings for t in ts or [] if t is not None and t != p}
    n = len(nodes)
    m = np.full((n, n), 1 / n)  # column: where a node's weight goes
    for a in {a for a, _ in links}:
        targets = [b for x, b in links if x == a]
        m[:, a] = 0
        m[targets, a] = 1 / len(targets)
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    return {name: (sum(b == i for _, b in links), sum(a == i for a, _ in links), r[i]) for name, i in at.items()}


def test_importance_equals_the_dense_solution(spark):
    listings = [("a", ["b", "c", "b", None, "a"]), ("a", ["d"]), ("b", ["a"]), ("c", []), ("e", None), ("f", ["a", "x"]),
                ("c2", ["a"]), ("g", ["g"]), ("", ["a"])] + [(f"n{i}", ["a", f"n{i + 1}"]) for i in range(30)]
    products = spark.createDataFrame(listings, "product_id string, similar_items array<string>").repartition(3)
    got = {r["product_id"]: r for r in networks.copurchase_importance(products).collect()}
    expected = dense_importance(listings)
    assert got.keys() == expected.keys()
    for name, (links_in, links_out, importance) in expected.items():
        assert (got[name]["links_in"], got[name]["links_out"]) == (links_in, links_out)
        assert abs(got[name]["importance"] - importance) < 1e-5 * importance
        assert got[name]["listed"] == (name in {p for p, _ in listings})
    assert abs(sum(r["importance"] for r in got.values()) - 1) < 1e-9


def test_importance_without_products_or_links(spark):
    schema = "product_id string, similar_items array<string>"
    assert networks.copurchase_importance(spark.createDataFrame([], schema)).count() == 0
    alone = networks.copurchase_importance(spark.createDataFrame([("a", None), ("b", [])], schema)).collect()
    assert [r["importance"] for r in alone] == [0.5, 0.5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_also_reviewed_and_review_density_match_sql(spark, folder):
    where = data_dir(folder)
    assert_same(exploration.also_reviewed_products(spark, where), duck(where, networks.ALSO_REVIEWED_SQL))
    assert_same(exploration.score_helpfulness_review_density(spark, where), duck(where, density.REVIEW_DENSITY_SQL))


def test_active_reviewers_are_split_without_changing_counts(spark):
    rows = [(f"u{u}", f"p{(u * k) % 23}") for u in range(12) for k in range(1, 15)]
    rows += [("unknown", "p1"), ("unknown", "p2"), (None, "p1"), ("u1", None)] + rows[:20]
    reviews = spark.createDataFrame(rows, "user_id string, product_id string")
    whole = sorted(map(tuple, networks.also_reviewed(reviews, k=3).collect()))
    assert sorted(map(tuple, networks.also_reviewed(reviews, k=3, per_part=4).collect())) == whole
    users = {}
    for u, p in rows:
        if u not in (None, "unknown") and p:
            users.setdefault(p, set()).add(u)
    for p, position, other, shared, n, m in whole:
        ranked = sorted(((-len(users[p] & users[q]), q) for q in users if q != p and users[p] & users[q]))
        assert ranked[position - 1] == (-shared, other) and (n, m) == (len(users[p]), len(users[other]))


def test_density_grid_and_equal_weights(spark):
    cells = spark.createDataFrame([(1.0, 3, 2), (4.0, 1, 2), (5.0, 9, 2)], "score float, helpfulness_agreed int, count long")
    plain, weighted = (density.joint_density(cells, grid=7, weight=w).orderBy("i", "j").toPandas() for w in (None, "count"))
    assert len(plain) == 49 and np.allclose(plain, weighted)
    assert density.marginal_density(cells, grid=5, weight="count").count() == 10


def test_named_tables_outlive_the_session(spark, sf0001):
    first = sorted(map(tuple, ingest.prepare_named_tables(spark, sf0001).collect()))
    assert sorted(map(tuple, ingest.prepare_named_tables(spark, sf0001).collect())) == first and len(first) == 16
    code = ("import sys; from pyspark.sql import SparkSession; from reviewlens.sources.tables import read_named\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            ".config('spark.sql.warehouse.dir', sys.argv[1]).getOrCreate()\n"
            "print('rows', read_named(s, 'reviews').count(), read_named(s, 'products').count())")
    done = subprocess.run([sys.executable, "-c", code, spark.conf.get("spark.sql.warehouse.dir")], capture_output=True, text=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, timeout=120)
    counts = {r[0]: r[3] for r in first}
    assert f"rows {counts['reviews']} {counts['products']}" in done.stdout
    with pytest.raises(ValueError):
        tables.read_named(spark, "../reviews")


def test_only_integral_numbers_become_integers(spark):
    values = ["5", "5.0", "5.0000001", "4e-19", "5e2", "1.5E1", "-3.00", "9007199254740993.0", "1.5", "x", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(prepare.integral_long(F.col("v"))).collect()
    assert [r[0] for r in rows] == [5, 5, None, None, 500, 15, -3, 9007199254740993, None, None, None]
