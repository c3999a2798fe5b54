"""Exact global positions in a total order, without a single-partition window.

Rows are range-partitioned on the order and sorted within partitions; each
row's id then encodes its partition and its place within it. One row per
partition gives the count of earlier partitions, a table whose size is the
partition count (a bound we choose), so it is broadcast. The tagged rows are
checkpointed first, so both uses see the same ids, and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root

_PART_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None, split_ties: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    Rows tied on every order column get distinct consecutive positions in an
    unspecified arrangement. With ``split_ties``, a row id joins the order, so
    a large group of identical rows is spread over several range partitions
    instead of landing in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        order = list(order) + [F.col("_tie")]
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint())
    if split_ties:
        tagged = tagged.drop("_tie")
    part = F.shiftright(F.col("_rid"), _PART_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(name, F.col("_offset") + F.col("_rid") - F.col("_first"))
            .drop("_rid", "_part", "_first", "_offset"))
