"""Run one job over a folder of tables from the command line.

    python -m reviewlens JOB TABLES_DIR [--out PATH] [--master URL] [--show N]
    python -m reviewlens ingest REVIEW_DUMPS PRODUCT_DUMPS TABLES_DIR [--master URL]

JOB is a job of ``reviewlens.plans`` (for example ``top_products``,
``ingest_review_type_failures``, ``als_recommender_evaluation`` or
``fm_learning_curve``); ``--list`` prints them. With ``--out`` the result is
written as Parquet, otherwise its first rows are shown. ``ingest`` parses
review and product dump files (plain or gzip) into ``movie_reviews.parquet``
and ``product_catalog.parquet`` in a tables folder, ready for the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewlens.plans import exploration, factorization, ingest, recommend

MODULES = (exploration, ingest, recommend, factorization)


def jobs() -> dict:
    """Public functions of the plan modules that take ``(spark, tables_dir)``."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def ingest_dumps(spark, review_dumps: str, product_dumps: str, tables_dir: str) -> None:
    """Dump files to the two typed tables of a tables folder."""
    from reviewlens.sources.tables import table_path

    ingest.ingest_review_dump_files(spark, review_dumps, table_path(tables_dir, "movie_reviews"))
    ingest.ingest_product_dump_files(spark, product_dumps, table_path(tables_dir, "product_catalog"))


def main(argv=None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["ingest"]:
        cmd = argparse.ArgumentParser(prog="python -m reviewlens ingest")
        cmd.add_argument("review_dumps")
        cmd.add_argument("product_dumps")
        cmd.add_argument("tables_dir")
        cmd.add_argument("--master")
        a = cmd.parse_args(argv[1:])
        from reviewlens.session import build_session

        ingest_dumps(build_session(master=a.master), a.review_dumps, a.product_dumps, a.tables_dir)
        return 0
    parser = argparse.ArgumentParser(prog="python -m reviewlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    from reviewlens.session import build_session

    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
