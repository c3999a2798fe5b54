"""Plan checks: ingest and summary queries run entirely on the JVM (no Python
evaluation), push their filters into the Parquet scan, and never gather
review-sized data into a single partition."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reviewlens.plans import exploration, ingest, recommend

QUERIES = [
    (exploration, "top_products"), (exploration, "score_distribution"),
    (exploration, "score_year_pivot"), (exploration, "reviewer_activity"),
    (exploration, "product_review_stats"), (exploration, "unknown_product_reviews"),
    (exploration, "similar_items_in_catalog"), (exploration, "approx_review_quartiles"),
    (ingest, "frame_review_records"), (ingest, "product_attributes"),
    (ingest, "ingest_review_type_failures"), (ingest, "product_dump_validation"),
    (recommend, "hash_holdout_split"), (recommend, "interaction_matrix_summary"),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_and_no_single_partition(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
    check_single_partition(plan)


def test_checker_flags_a_window_over_all_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = exploration.reviews_with_titles(spark, sf001)
    bad = df.withColumn("n", F.row_number().over(Window.orderBy("score")))
    with pytest.raises(AssertionError):
        check_single_partition(_plan(bad))


def check_single_partition(plan: str) -> None:
    sections = plan.split("\n\n")
    tree = sections[0].splitlines()

    def parent_of(node_id: str) -> str:
        for i, line in enumerate(tree):
            if line.rstrip().endswith(f"({node_id})"):
                return tree[i - 1]
        raise AssertionError(node_id)

    def child_of(node_id: str) -> str:
        for i, line in enumerate(tree):
            if line.rstrip().endswith(f"({node_id})"):
                return tree[i + 1]
        raise AssertionError(node_id)

    details = {}
    for section in sections[1:]:
        m = re.match(r"\((\d+)\) (\w+)", section.strip().split("\n")[0])
        if m:
            details[m.group(1)] = section

    def node_id(line: str) -> str:
        return re.search(r"\((\d+)\)\s*$", line).group(1)

    def over_partition_offsets(node: str) -> bool:
        # The ranking helper's offsets: one row per partition, ordered by ``_part``.
        up = parent_of(node)
        while "Sort" in up and "Window" not in up:
            up = parent_of(node_id(up))
        return "Window" in up and "_part" in details[node_id(up)]

    for section in sections[1:]:
        head = section.strip().split("\n")[0]
        m = re.match(r"\((\d+)\) (\w+)", head)
        if not m:
            continue
        node, kind = m.groups()
        args = next((x for x in section.splitlines() if x.startswith("Arguments:")), "")
        if kind == "Exchange" and args.startswith("Arguments: SinglePartition"):
            # Only partial aggregates (a row per task) may meet in one partition.
            assert re.search(r"(Hash|ObjectHash|Sort)Aggregate", parent_of(node)) or over_partition_offsets(node)
        if kind == "Window" and _top_level_lists(args) < 3:
            # A window without partition keys is allowed only over a top-k.
            assert re.search(r"TakeOrderedAndProject|Limit", child_of(node)) or "_part" in section


def _top_level_lists(args: str) -> int:
    depth, count = 0, 0
    for ch in args:
        if ch == "[":
            if depth == 0:
                count += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return count


def test_complete_row_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(exploration.top_products(spark, sf001))
    assert "PushedFilters: [IsNotNull(product_id), IsNotNull(profile_name)" in plan
    assert "ReadSchema: struct<product_id:string,title:string>" in plan
