"""Reading and writing the typed catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import replace_text


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder of tables (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the session catalog."""
    return spark.table(name)


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_reviews")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def save_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Overwrite a Parquet table at ``path``; with ``name`` it is also a table
    of the catalog, which later sessions read with ``catalog_table``. Returns a
    fresh scan of what was written."""
    writer = df.write.mode("overwrite").format("parquet")
    if name:
        writer.option("path", path).saveAsTable(name)
        return catalog_table(df.sparkSession, name)
    writer.save(path)
    return df.sparkSession.read.parquet(path)


def named_path(spark: SparkSession, name: str) -> str:
    """The folder of a named table, below the session's warehouse."""
    if not name.isidentifier():
        raise ValueError(f"not a table name: {name!r}")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/reviewlens/{name}"


def save_named(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as the table ``name``, replacing what the name held, and read it back.

    Every session with the same warehouse folder reads the table by its name,
    without a metastore. A new version is written whole before the name points
    to it, so readers see the old or the new table, never a part. Earlier
    versions stay until somebody removes them, as readers may still use them.
    """
    version = f"version-{uuid.uuid4().hex[:12]}"
    folder = named_path(df.sparkSession, name)
    df.write.parquet(f"{folder}/{version}")
    replace_text(df.sparkSession, f"{folder}/current", version)
    return read_named(df.sparkSession, name)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """The latest version of a table saved by ``save_named`` in any session."""
    folder = named_path(spark, name)
    return spark.read.parquet(f"{folder}/{spark.read.text(f'{folder}/current').first()[0]}")
