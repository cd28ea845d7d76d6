"""Command line: run the whole pipeline or one job over a folder of tables.

    python -m edital pipeline --source S --store T --marts M [--mode incremental] [--as-of D]
    python -m edital ask --marts M "select uf, valor_total from mart_por_uf"
    python -m edital answer --marts M questions/*.sql
    python -m edital job NAME --tables DIR --out PATH

``pipeline`` extracts collected notices from ``--source`` (Parquet), loads
them into the stored table ``--store`` and rebuilds views, marts and checks
under ``--marts``; it prints the check report and exits non-zero if a check
fails. ``ask`` answers one SQL query over the stored marts and prints the rows as
JSON lines. ``answer`` takes untrusted texts, one per file, answers those that only read the
marts and prints a line per cell. ``job`` runs one function of ``edital.plans.queries`` and writes its
result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from edital.plans import queries
from edital.plans.ask import answer_questions, ask_marts
from edital.plans.pipeline import run_pipeline
from edital.sources.notices import read_source


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="edital")
    sub = parser.add_subparsers(dest="command", required=True)
    pipe = sub.add_parser("pipeline", help="extract, load, build marts and run the checks")
    pipe.add_argument("--source", required=True)
    pipe.add_argument("--store", required=True)
    pipe.add_argument("--marts", required=True)
    pipe.add_argument("--mode", choices=["full", "incremental"], default="full")
    pipe.add_argument("--as-of", default=None)
    ask = sub.add_parser("ask", help="answer a SQL query over the stored marts")
    ask.add_argument("--marts", required=True)
    ask.add_argument("sql")
    answer = sub.add_parser("answer", help="answer or refuse SQL texts from outside, one per file")
    answer.add_argument("--marts", required=True)
    answer.add_argument("files", nargs="+")
    job = sub.add_parser("job", help="run one job over a folder of tables")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("edital").getOrCreate()
    if args.command == "pipeline":
        result = run_pipeline(spark, read_source(spark, args.source), args.store, args.marts, args.mode, args.as_of)
        checks = result.build.checks.collect()
        for row in checks:
            print(f"{row['check_name']:16} {row['column_name']:22} failures={row['failures']:<8} {'PASS' if row['passed'] else 'FAIL'}")
        print(f"loaded {result.load.rows_written} rows; {result.load.rows_stored} stored")
        return 0 if all(row["passed"] for row in checks) else 1
    if args.command == "ask":
        for line in ask_marts(spark, args.marts, args.sql).toJSON().toLocalIterator():
            print(line)
        return 0
    if args.command == "answer":
        texts = [Path(file).read_text(encoding="utf-8") for file in args.files]
        for line in answer_questions(spark, args.marts, texts).orderBy("question_no", "row_no").toJSON().toLocalIterator():
            print(line)
        return 0
    if not hasattr(queries, args.name) or args.name.startswith("_"):
        parser.error(f"unknown job {args.name!r}")
    getattr(queries, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
