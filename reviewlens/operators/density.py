"""Gaussian kernel densities of score against helpful votes over the cells.

Bandwidths follow Silverman's rule per axis, ``1.059 * min(sd, IQR / 1.349)
* n^(-1/5)`` (``sd`` alone when the IQR is 0), and each axis has a grid of
100 points reaching three bandwidths past the data.

The kernel is separable, so the joint density is computed without pairing
grid points with data points: each point expands into its 100 kernel values
on one axis (a generator, not a join), those are summed per distinct value of
the other coordinate, and only then expanded over the second axis. Work is
``n * 100 + distinct_x * 100 * 100`` rows, all in hash aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.explore import complete_rows

GRID = 100  # grid values per axis
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _points(cells: DataFrame, weight: str | None = None) -> DataFrame:
    return (complete_rows(cells, ["score", "helpfulness_agreed"])
            .select(F.col("score").cast("double").alias("x"),
                    F.col("helpfulness_agreed").cast("double").alias("y"),
                    (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight")))


def bandwidths(cells: DataFrame) -> dict | None:
    """Per-axis bandwidth and grid bounds, or None when no density is defined.

    One small aggregate; only these scalars reach the driver.
    """
    pts = _points(cells)
    row = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.75))).alias("qx"),
        F.percentile("y", F.array(F.lit(0.25), F.lit(0.75))).alias("qy"),
        F.min("x").alias("x0"), F.max("x").alias("x1"),
        F.min("y").alias("y0"), F.max("y").alias("y1"),
    ).first()
    n = row["n"]
    if n < 2:
        return None
    out = {"n": n}
    for axis, sd, q, lo, hi in (("x", row["sx"], row["qx"], row["x0"], row["x1"]),
                                ("y", row["sy"], row["qy"], row["y0"], row["y1"])):
        iqr = q[1] - q[0]
        spread = min(sd, iqr / 1.349) if iqr > 0 else sd
        h = 1.059 * spread * n ** (-0.2)
        if not h > 0:
            return None
        out[axis] = {"h": h, "lo": lo - 3 * h, "hi": hi + 3 * h}
    return out


def _grid_value(axis: dict, i, grid: int) -> object:
    step = (axis["hi"] - axis["lo"]) / max(grid - 1, 1)
    return F.lit(axis["lo"]) + i.cast("double") * F.lit(step)


def _kernel_values(value_col: str, axis: dict, grid: int) -> object:
    """Array of the standard-normal kernel values of one coordinate at the grid points."""
    h = axis["h"]
    return F.transform(
        F.sequence(F.lit(0), F.lit(grid - 1)),
        lambda i: F.exp(-0.5 * F.pow((_grid_value(axis, i, grid) - F.col(value_col)) / F.lit(h), 2))
        * F.lit(_INV_SQRT_2PI))


def joint_density(cells: DataFrame, grid: int = GRID, weight: str | None = None) -> DataFrame:
    """The density at ``grid`` by ``grid`` points. Each cell counts once, or as
    much as its column ``weight`` says; bandwidths and grid are the same for both."""
    spark = cells.sparkSession
    bw = bandwidths(cells)
    schema = "i INT, j INT, score DOUBLE, helpfulness_agreed DOUBLE, density DOUBLE"
    if bw is None:
        return spark.createDataFrame([], schema)
    ax, ay = bw["x"], bw["y"]
    points = _points(cells, weight)
    n = points.agg(F.sum("weight")).first()[0] if weight else bw["n"]
    # Sum the y-kernel rows per distinct x: (x, j, sum_k phi_y).
    by_x = (points
            .select("x", "weight", F.posexplode(_kernel_values("y", ay, grid)).alias("j", "ky"))
            .groupBy("x", "j").agg(F.sum(F.col("ky") * F.col("weight")).alias("sy")))
    # Expand each (x, j) over the x grid and sum per (i, j).
    joint = (by_x
             .select("j", "sy", F.posexplode(_kernel_values("x", ax, grid)).alias("i", "kx"))
             .groupBy("i", "j").agg(F.sum(F.col("kx") * F.col("sy")).alias("s")))
    norm = 1.0 / (n * ax["h"] * ay["h"])
    return joint.select(
        F.col("i").cast("int").alias("i"), F.col("j").cast("int").alias("j"),
        _grid_value(ax, F.col("i"), grid).alias("score"),
        _grid_value(ay, F.col("j"), grid).alias("helpfulness_agreed"),
        (F.col("s") * F.lit(norm)).alias("density"))


def marginal_density(cells: DataFrame, grid: int = GRID, weight: str | None = None) -> DataFrame:
    """The density of either coordinate alone, with ``grid`` and ``weight`` as in ``joint_density``."""
    spark = cells.sparkSession
    bw = bandwidths(cells)
    schema = "axis STRING, i INT, value DOUBLE, density DOUBLE"
    if bw is None:
        return spark.createDataFrame([], schema)
    points = _points(cells, weight)
    n = points.agg(F.sum("weight")).first()[0] if weight else bw["n"]
    parts = []
    for name, col, axis in (("score", "x", bw["x"]), ("helpfulness_agreed", "y", bw["y"])):
        curve = (points
                 .select("weight", F.posexplode(_kernel_values(col, axis, grid)).alias("i", "k"))
                 .groupBy("i").agg(F.sum(F.col("k") * F.col("weight")).alias("s")))
        parts.append(curve.select(
            F.lit(name).alias("axis"), F.col("i").cast("int").alias("i"),
            _grid_value(axis, F.col("i"), grid).alias("value"),
            (F.col("s") / F.lit(n * axis["h"])).alias("density")))
    return parts[0].unionByName(parts[1])


_DENSITY_INPUTS_SQL = """
WITH titled AS (
  SELECT r.score, r.helpfulness_agreed
  FROM movie_reviews r JOIN product_catalog p ON r.product_id = p.product_id),
pts AS (
  SELECT DISTINCT CAST(score AS DOUBLE) AS x, CAST(helpfulness_agreed AS DOUBLE) AS y
  FROM titled WHERE score IS NOT NULL AND NOT isnan(score) AND helpfulness_agreed IS NOT NULL),
st AS (
  SELECT count(*) AS n, stddev_samp(x) AS sx, stddev_samp(y) AS sy,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqx,
         quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqy,
         min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM pts),
bw AS (
  SELECT n, x0, x1, y0, y1,
         1.059 * (CASE WHEN iqx > 0 THEN least(sx, iqx / 1.349) ELSE sx END) * pow(n, -0.2) AS hx,
         1.059 * (CASE WHEN iqy > 0 THEN least(sy, iqy / 1.349) ELSE sy END) * pow(n, -0.2) AS hy
  FROM st WHERE n >= 2),
g AS (
  SELECT n, hx, hy, i, x0 - 3 * hx + i * ((x1 + 3 * hx) - (x0 - 3 * hx)) / 99 AS gx,
         y0 - 3 * hy + i * ((y1 + 3 * hy) - (y0 - 3 * hy)) / 99 AS gy
  FROM bw, range(100) t(i) WHERE hx > 0 AND hy > 0)
"""

# Check SQL (DuckDB): the expected result: brute force over every grid pair and point.
JOINT_DENSITY_SQL = _DENSITY_INPUTS_SQL + """
SELECT CAST(gi.i AS INTEGER) AS i, CAST(gj.i AS INTEGER) AS j, gi.gx AS score, gj.gy AS helpfulness_agreed,
       sum(exp(-0.5 * pow((gi.gx - p.x) / gi.hx, 2)) * exp(-0.5 * pow((gj.gy - p.y) / gi.hy, 2)))
         / (2 * pi()) / (gi.n * gi.hx * gi.hy) AS density
FROM g gi, g gj, pts p
GROUP BY gi.i, gj.i, gi.gx, gj.gy, gi.n, gi.hx, gi.hy
"""

REVIEW_DENSITY_SQL = _DENSITY_INPUTS_SQL + """
, c AS (SELECT CAST(score AS DOUBLE) AS x, CAST(helpfulness_agreed AS DOUBLE) AS y, count(*) AS c FROM titled
        WHERE score IS NOT NULL AND NOT isnan(score) AND helpfulness_agreed IS NOT NULL GROUP BY 1, 2)
SELECT CAST(gi.i AS INTEGER) AS i, CAST(gj.i AS INTEGER) AS j, gi.gx AS score, gj.gy AS helpfulness_agreed,
       sum(c.c * exp(-0.5 * pow((gi.gx - c.x) / gi.hx, 2)) * exp(-0.5 * pow((gj.gy - c.y) / gi.hy, 2)))
         / (2 * pi()) / ((SELECT sum(c) FROM c) * gi.hx * gi.hy) AS density
FROM g gi, g gj, c GROUP BY gi.i, gj.i, gi.gx, gj.gy, gi.hx, gi.hy
"""

MARGINAL_DENSITY_SQL = _DENSITY_INPUTS_SQL + """
SELECT 'score' AS axis, CAST(g.i AS INTEGER) AS i, g.gx AS value,
       sum(exp(-0.5 * pow((g.gx - p.x) / g.hx, 2))) / sqrt(2 * pi()) / (g.n * g.hx) AS density
FROM g, pts p GROUP BY g.i, g.gx, g.n, g.hx
UNION ALL
SELECT 'helpfulness_agreed', CAST(g.i AS INTEGER), g.gy,
       sum(exp(-0.5 * pow((g.gy - p.y) / g.hy, 2))) / sqrt(2 * pi()) / (g.n * g.hy)
FROM g, pts p GROUP BY g.i, g.gy, g.n, g.hy
"""
