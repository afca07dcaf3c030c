"""Command line: build the panel from raw exports, and train on a panel.

``python -m heapwatch etl MEMORY BUSY CPU REQUESTS OUTPUT`` reads the four
exports (Parquet, or CSV with ``--format csv``), writes the panel to
``OUTPUT.parquet`` and ``OUTPUT.csv`` and prints the row count, the peak
``cpu_rate`` and a preview of the breach rows.

``python -m heapwatch train INPUT OUTPUT`` reads a panel (CSV with a header
row, or Parquet with ``--format parquet``), builds the feature rows, fits the
classifier on about 80% of the pods and evaluates it on the rest. The model,
the test predictions and the metrics are written under ``OUTPUT``.

Both run in the session ``spark-submit`` provides; ``--master`` sets one
when the module is run directly.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from heapwatch.ml import classifier as C
from heapwatch.plans.features import build_features
from heapwatch.plans.panel_jobs import preview, run_etl
from heapwatch.sources.panel_files import read_panel_csv, write_parquet
from heapwatch.sources.workspace import shared_root
from heapwatch.spec import ENTITY, TIME, PanelConfig


def _session(name: str, master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(name)
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def etl(args: argparse.Namespace) -> int:
    spark = _session("heapwatch-etl", args.master)
    result = run_etl(
        spark,
        args.memory,
        args.busy,
        args.cpu,
        args.requests,
        args.output,
        fmt=args.format,
        single_csv=not args.many_csv_files,
    )
    print(f"panel rows: {result.rows}")
    print(f"peak cpu_rate: {result.peak_cpu_rate}")
    preview(result.breaches, [TIME, ENTITY], args.preview).show(args.preview, truncate=False)
    print(f"written: {result.parquet_path} {result.csv_path}")
    return 0


def train(args: argparse.Namespace) -> int:
    spark = _session("heapwatch-train", args.master)
    if args.format == "csv":
        panel = read_panel_csv(spark, args.input)
    else:
        panel = spark.read.parquet(args.input)
    config = PanelConfig(threshold=args.threshold)
    # Boosting passes over the feature rows once per tree; cut them from the
    # panel's windows once, into the shared checkpoint folder.
    features = build_features(panel, config, label=args.label).checkpoint(eager=True)
    ev = C.train_and_evaluate(features, C.TrainConfig(seed=args.seed, max_iter=args.iterations))
    ev.model.write().overwrite().save(os.path.join(args.output, "model"))
    write_parquet(
        ev.predictions.select(ENTITY, TIME, "label", "prediction", "probability"),
        os.path.join(args.output, "predictions"),
    )
    predictions = spark.read.parquet(os.path.join(args.output, "predictions"))
    metrics = C.metrics_report(predictions)
    write_parquet(metrics, os.path.join(args.output, "metrics"))
    spark.read.parquet(os.path.join(args.output, "metrics")).orderBy("metric").show(truncate=False)
    preview(predictions, [ENTITY, TIME], args.preview).select(
        ENTITY, TIME, "label", "prediction", F.col("probability")
    ).show(args.preview, truncate=False)
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="heapwatch", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", help="Spark master, when not run by spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    e = sub.add_parser("etl", help="raw exports to the per-pod panel")
    for name in ("memory", "busy", "cpu", "requests"):
        e.add_argument(name, help=f"the {name} export: a file, folder or glob")
    e.add_argument("output", help="output path; .parquet and .csv are appended")
    e.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    e.add_argument(
        "--many-csv-files",
        action="store_true",
        help="write the CSV copy in parallel part files instead of one file",
    )
    e.add_argument("--preview", type=int, default=20, help="breach rows to print")
    e.set_defaults(run=etl)

    t = sub.add_parser("train", help="train and evaluate the memory-pressure classifier")
    t.add_argument("input", help="the panel, as written by etl")
    t.add_argument("output", help="folder for the model, predictions and metrics")
    t.add_argument("--format", choices=("csv", "parquet"), default="csv")
    t.add_argument("--label", choices=("current", "future"), default="current")
    t.add_argument("--threshold", type=float, default=0.8)
    t.add_argument("--seed", type=int, default=42)
    t.add_argument("--iterations", type=int, default=50)
    t.add_argument("--preview", type=int, default=20, help="prediction rows to print")
    t.set_defaults(run=train)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    return args.run(args)


if __name__ == "__main__":
    sys.exit(main())
