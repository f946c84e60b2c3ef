"""Command line: run one named report or job over a folder of tables.

    python -m newsfacets list
    python -m newsfacets run top_words_by_topic /data/news_tables --show 20
    python -m newsfacets run word_count_job /data/news_tables --write /shared/out/words
    python -m newsfacets run news_per_topic /data/news_tables --checkpoint-dir /shared/ckpt

The session comes from spark-submit or the environment (``SparkSession.builder``);
``spark.checkpoint.dir`` must name a folder every executor can reach.  When the session
names none, ``--checkpoint-dir`` supplies it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from newsfacets.operators.common import staged_tables_removed
from newsfacets.plans.catalog import REPORTS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="newsfacets")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("tables_dir", help="folder holding news_items, feedback_series, stop_words")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--write", help="also write the result as Parquet to this folder")
    run.add_argument("--checkpoint-dir",
                     help="shared folder for staged tables and checkpoints, used when the "
                          "session sets no spark.checkpoint.dir")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    spark = SparkSession.builder.appName(f"newsfacets-{args.name}").getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
    # The result is consumed inside the block, so the tables staged for it can go after.
    with staged_tables_removed(spark):
        result = REPORTS[args.name](spark, args.tables_dir)
        if args.write:
            result.write.mode("overwrite").parquet(args.write)
        if args.show:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
