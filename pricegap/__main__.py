"""Command line: run one job, or the whole refresh, on the current Spark session.

    spark-submit -m pricegap refresh --responses landed/ --root lake/ [--at "2026-04-01 00:00:00"]
    python -m pricegap bronze --urls urls.txt --root lake/
    python -m pricegap silver --root lake/
    python -m pricegap gold --root lake/ [--min-price 1 --min-gap-pct 20]
    python -m pricegap counts --root lake/
    python -m pricegap stream-bronze --responses landing/ --root lake/ [--once]
    python -m pricegap stream-silver --root lake/ [--once]

Responses come either from landed files (``--responses``, a Parquet table with ``body`` and
``response_id`` columns) or straight from the catalog API (``--urls``, a text file with one URL
per line, fetched on the executors).
"""

from __future__ import annotations

import argparse
import json
import logging
from decimal import Decimal

from pyspark.sql import SparkSession

from pricegap.plans import (
    Lakehouse,
    bronze_job,
    full_refresh,
    gold_job,
    land_responses,
    silver_gold_refresh,
    silver_job,
    validated_bronze_job,
    validated_full_refresh,
)
from pricegap.operators import layer_counts
from pricegap.sources import api_source, scan_table
from pricegap.streaming import bronze_stream_ingest, run_until_caught_up, silver_stream_dedup


def _responses(spark: SparkSession, args):
    if args.responses:
        return args.responses
    if args.urls:
        with open(args.urls, encoding="utf-8") as fh:
            urls = [line.strip() for line in fh if line.strip()]
        return api_source(spark, urls, timeout=args.timeout)
    raise SystemExit("give --responses or --urls")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pricegap", description=__doc__.split("\n")[0])
    parser.add_argument(
        "job",
        choices=[
            "land",
            "bronze",
            "validated-bronze",
            "silver",
            "gold",
            "silver-gold",
            "refresh",
            "validated-refresh",
            "counts",
            "stream-bronze",
            "stream-silver",
        ],
    )
    parser.add_argument("--root", required=True, help="folder holding the bronze, silver and gold layers")
    parser.add_argument("--responses", help="landed API responses (a table with body and response_id)")
    parser.add_argument("--urls", help="text file of catalog API URLs, one per line")
    parser.add_argument("--at", help="run stamp 'yyyy-MM-dd HH:mm:ss' (default: now)")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--timeout", type=float, default=30.0)
    parser.add_argument("--min-price", type=Decimal, default=Decimal(1))
    parser.add_argument("--min-gap-pct", type=Decimal, default=Decimal(20))
    parser.add_argument("--fields", help="comma-separated extra record fields to keep (default: all found)")
    parser.add_argument("--checkpoint", help="checkpoint folder of a stream (default: under --root)")
    parser.add_argument("--once", action="store_true", help="stream what has landed, then stop")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"pricegap-{args.job}").getOrCreate()
    lake = Lakehouse(args.root, args.format)
    thresholds = {"min_price": args.min_price, "min_gap_pct": args.min_gap_pct}
    fields = None if args.fields is None else [f for f in args.fields.split(",") if f]
    if args.job == "land":
        if not args.urls:
            raise SystemExit("land fetches answers: give --urls")
        result = {"responses": land_responses(spark, _responses(spark, args), lake)}
    elif args.job == "bronze":
        result = {"bronze": bronze_job(spark, _responses(spark, args), lake, args.at, fields=fields)}
    elif args.job == "validated-bronze":
        n, bad = validated_bronze_job(spark, _responses(spark, args), lake, args.at)
        result = {"bronze": n, "quarantine": bad}
    elif args.job == "silver":
        result = {"silver": silver_job(spark, lake.bronze, lake.silver, lake.format)}
    elif args.job == "gold":
        result = {"gold": gold_job(spark, lake.silver, lake.gold, lake.format, **thresholds)}
    elif args.job == "silver-gold":
        result = silver_gold_refresh(spark, lake.bronze, lake, **thresholds)
    elif args.job == "refresh":
        result = full_refresh(spark, _responses(spark, args), lake, args.at, fields=fields, **thresholds)
    elif args.job in ("stream-bronze", "stream-silver"):
        bronze_stream = args.job == "stream-bronze"
        checkpoint = args.checkpoint or f"{args.root}/_checkpoints/{args.job}"
        if bronze_stream:
            if not args.responses:
                raise SystemExit("stream-bronze reads landed responses: give --responses")
            query = bronze_stream_ingest(spark, args.responses, lake.bronze, checkpoint, args.format, available_now=args.once)
        else:
            query = silver_stream_dedup(spark, lake.bronze, lake.silver, checkpoint, args.format, available_now=args.once)
        run_until_caught_up(query)
        result = {"stream": args.job, "batches": query.lastProgress["batchId"] + 1 if query.lastProgress else 0}
    elif args.job == "counts":
        layers = {n: scan_table(spark, getattr(lake, n), lake.format) for n in ("bronze", "silver", "gold")}
        result = {r["layer"]: r["n_rows"] for r in layer_counts(layers).collect()}
    else:
        result = validated_full_refresh(spark, _responses(spark, args), lake, args.at, **thresholds)
    print(json.dumps(result))


if __name__ == "__main__":
    main()
