"""The marketing reports job: source files to clean tables, attribution and reports.

Tasks (every task converts first; the report tasks also build attribution):

* ``convert``        source shards to clean Parquet tables
* ``attribute``      purchase attribution, written once as a table
* ``top-campaigns``  the ten campaigns with the most confirmed revenue
* ``top-channels``   each campaign's winning channel(s) by purchasing sessions
* ``all``            both reports

``mode`` chooses the session rules: ``compat`` (the established rules; the
default) or ``strict`` (sessions from an open to its close). Reports go to
``<output>/<report>`` as Parquet, or are printed when ``output`` is
``console``. Submit with the package shipped alongside::

    spark-submit --py-files clickcredit.zip clickcredit/plans/marketing.py \\
        --task all --mode compat --source s3a://bucket/raw \\
        --clean s3a://bucket/clean --output s3a://bucket/reports
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators import attribution as A
from clickcredit.operators import reports as R
from clickcredit.operators import sessions as S
from clickcredit.operators.chunks import chunks_for_one_job
from clickcredit.plans.prepare import clean_table_path, prepare_tables
from clickcredit.schemas import CLICKSTREAM, PURCHASES
from clickcredit.sources.parquet import write_table

TASKS = ("convert", "attribute", "top-campaigns", "top-channels", "all")
MODES = ("compat", "strict")
REPORT_COLUMNS = ["report", "campaignId", "channelId", "totalBilling"]


def attribution_from_clean_tables(spark: SparkSession, clean_root: str, mode: str) -> DataFrame:
    """Attribution read from the clean Parquet tables, by the chosen session rules."""
    events = spark.read.parquet(clean_table_path(clean_root, CLICKSTREAM))
    purchases = spark.read.parquet(clean_table_path(clean_root, PURCHASES))
    if mode == "compat":
        touches = S.sessionize(events)
    else:
        touches = S.purchase_touches_strict(S.sessionize_strict(events, purchases_only=True))
    return A.attribute_purchases(purchases, touches)


def run(
    spark: SparkSession,
    source_root: str,
    clean_root: str,
    output: str,
    task: str = "all",
    mode: str = "compat",
) -> DataFrame:
    """Runs ``task`` in ``mode``; returns the reports produced as one table
    (report, campaignId, channelId, totalBilling). Unknown tasks or modes raise."""
    if task not in TASKS:
        raise ValueError(f"unknown task {task!r}; choose one of {', '.join(TASKS)}")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    empty = spark.createDataFrame(
        [], "report string, campaignId string, channelId string, totalBilling double"
    )
    prepare_tables(
        spark, source_root, clean_root, mode=mode, quarantine_root=f"{clean_root.rstrip('/')}/quarantine"
    ).collect()
    if task == "convert":
        return empty
    attribution_path = f"{clean_root.rstrip('/')}/attribution_{mode}.parquet"
    with chunks_for_one_job(spark):
        write_table(attribution_from_clean_tables(spark, clean_root, mode), attribution_path)
    attribution = spark.read.parquet(attribution_path)
    if task == "attribute":
        _emit(attribution, output, f"attribution_{mode}")
        return empty
    parts = []
    if task in ("top-campaigns", "all"):
        top = R.top_campaigns(attribution)
        _emit(top, output, "top_campaigns")
        parts.append(
            top.select(
                F.lit("top_campaigns").alias("report"),
                "campaignId",
                F.lit(None).cast("string").alias("channelId"),
                "totalBilling",
            )
        )
    if task in ("top-channels", "all"):
        channels = R.top_channels(attribution)
        _emit(channels, output, "top_channels")
        parts.append(
            channels.select(
                F.lit("top_channels").alias("report"),
                "campaignId",
                "channelId",
                F.lit(None).cast("double").alias("totalBilling"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _emit(df: DataFrame, output: str, name: str) -> None:
    if output == "console":
        df.show(truncate=False)
    else:
        write_table(df, f"{output.rstrip('/')}/{name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Marketing campaign and channel reports.")
    parser.add_argument("--task", required=True, choices=TASKS)
    parser.add_argument("--mode", default="compat", choices=MODES)
    parser.add_argument("--source", required=True, help="folder of <table>/<table>_<n>.csv.gz files")
    parser.add_argument("--clean", required=True, help="folder for the clean Parquet tables")
    parser.add_argument("--output", required=True, help="report folder, or 'console'")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marketing-{args.task}").getOrCreate()
    run(spark, args.source, args.clean, args.output, args.task, args.mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
