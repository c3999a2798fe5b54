"""Ingest jobs: dump text and staged JSON to typed Parquet tables, plus the
line-level views and validation reports of the dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import deliveries, framing, original_text, prepare, product_dump, review_dump
from reviewlens.schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS
from reviewlens.session import scratch_path
from reviewlens.sources import dump_text, tables


def _review_lines(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "review_dump_lines")


def _product_lines(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "product_dump_lines")


# Jobs over dump text files and JSON-lines files.

def read_text_records(spark: SparkSession, path: str, first_key: str) -> DataFrame:
    """Frame dump text files into multi-line records that begin at lines whose
    left-trimmed text starts with ``first_key``; identical for any file split."""
    return framing.frame_records(dump_text.read_dump_lines(spark, path), first_key)


def ingest_review_dump_files(spark: SparkSession, dump_path: str, table_path: str) -> DataFrame:
    """Parse review dump text files (plain or gzip, LF or CRLF) into the typed
    review table and save it as Parquet at ``table_path``, overwriting."""
    lines = dump_text.read_dump_lines(spark, dump_path)
    return tables.save_table(review_dump.ingest_review_lines(lines), table_path)


def ingest_product_dump_files(spark: SparkSession, dump_path: str, table_path: str) -> DataFrame:
    """Parse product dump text files into the typed nested product table."""
    lines = dump_text.read_dump_lines(spark, dump_path)
    return tables.save_table(product_dump.ingest_product_lines(lines), table_path)


def stage_review_dump(lines: DataFrame, json_path: str) -> DataFrame:
    """Write one JSON object per review record (the dump's keys, string
    values, absent keys omitted) and read the folder back as maps."""
    maps = review_dump.review_field_maps(lines)
    dump_text.write_json_lines(maps.select(F.to_json("fields").alias("value")), json_path)
    back = dump_text.read_json_lines(lines.sparkSession, json_path)
    return back.select(F.from_json("value", "map<string,string>").alias("fields"))


def stage_product_dump(lines: DataFrame, json_path: str) -> DataFrame:
    """Write one flat JSON object per product block and read the folder back."""
    staged = product_dump.product_staging_records(lines)
    dump_text.write_json_lines(product_dump.staged_product_json(staged), json_path)
    back = dump_text.read_json_lines(lines.sparkSession, json_path)
    return prepare.read_staged_products(back)


def prepare_reviews_table(values: DataFrame, table_path: str) -> DataFrame:
    return tables.save_table(prepare.prepare_reviews(values), table_path)


def prepare_products_table(values: DataFrame, table_path: str) -> DataFrame:
    return tables.save_table(prepare.prepare_products(values), table_path)


# Jobs over a folder of tables.

def frame_review_records(spark, tables_dir):
    return framing.frame_records(_review_lines(spark, tables_dir), "product/productId")


def frame_product_records(spark, tables_dir):
    return framing.frame_records(_product_lines(spark, tables_dir), "Id")


def ingest_review_type_failures(spark, tables_dir):
    return review_dump.review_type_failures(_review_lines(spark, tables_dir))


def product_attributes(spark, tables_dir):
    return product_dump.product_attributes(_product_lines(spark, tables_dir))


def product_similar_items(spark, tables_dir):
    return product_dump.product_similar_items(_product_lines(spark, tables_dir))


def product_category_paths(spark, tables_dir):
    return product_dump.product_category_paths(_product_lines(spark, tables_dir))


def product_embedded_reviews(spark, tables_dir):
    return product_dump.product_embedded_reviews(_product_lines(spark, tables_dir))


def product_dump_validation(spark, tables_dir):
    return product_dump.product_dump_validation(_product_lines(spark, tables_dir))


def stage_review_dump_json(spark, tables_dir):
    return stage_review_dump(_review_lines(spark, tables_dir),
                             scratch_path(spark, "staged-reviews"))


def stage_product_dump_json(spark, tables_dir):
    return stage_product_dump(_product_lines(spark, tables_dir),
                              scratch_path(spark, "staged-products"))


def describe_tables(found: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: all rows, and those whose value is not null."""
    parts = []
    for name, table in found.items():
        columns = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.count(c).alias("filled"))
                   for i, c in enumerate(table.columns, 1)]
        counts = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("columns"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "row_count", F.explode("columns").alias("c")))
    return reduce(DataFrame.union, parts).select("table_name", "c.position", "c.column_name", "row_count", "c.filled")


def prepare_named_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type both staged deliveries, save them as the tables ``reviews`` and
    ``products`` for later sessions, and report what these hold."""
    reviews = prepare.prepare_reviews(tables.read_table(spark, tables_dir, "review_json_lines"))
    products = prepare.prepare_products(tables.read_table(spark, tables_dir, "product_json_lines"))
    return describe_tables({"reviews": tables.save_named(reviews, "reviews"), "products": tables.save_named(products, "products")})


def prepare_reviews_from_staged(spark, tables_dir):
    values = tables.read_table(spark, tables_dir, "review_json_lines")
    return prepare_reviews_table(values, scratch_path(spark, "movie_reviews"))


def prepare_products_from_staged(spark, tables_dir):
    values = tables.read_table(spark, tables_dir, "product_json_lines")
    return prepare_products_table(values, scratch_path(spark, "product_catalog"))


def ingest_original_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save both dumps as the tables ``original_reviews`` and ``original_products``
    with names, titles and texts in any language kept whole, and report every
    value that the ASCII tables hold without some of its characters."""
    reports = []
    for dump, parsed, columns, texts in (
            ("review", original_text.original_reviews(_review_lines(spark, tables_dir)), REVIEW_COLUMNS, original_text.REVIEW_TEXT),
            ("product", original_text.original_products(_product_lines(spark, tables_dir)), PRODUCT_COLUMNS, original_text.PRODUCT_TEXT)):
        parsed = tables.save_table(parsed, scratch_path(spark, f"original-{dump}s"))
        tables.save_named(parsed.select(*columns), f"original_{dump}s")
        reports.append(original_text.damaged_values(parsed, dump, texts))
    return reports[0].unionByName(reports[1])


def merge_review_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a staged delivery into the stored reviews, save the result as the
    table ``merged_reviews`` and report every delivered review."""
    delivery = prepare.prepare_reviews(tables.read_table(spark, tables_dir, "review_json_lines"))
    merged, report = deliveries.merge_delivery(tables.reviews(spark, tables_dir), delivery)
    tables.save_named(merged, "merged_reviews")
    return report
