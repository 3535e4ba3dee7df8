"""The lakehouse jobs: responses to bronze, bronze to silver, silver to gold.

Every job reads its input from a path or a DataFrame, writes one layer as a whole and returns the
number of rows it wrote, counted during the write. A layer's old table stays until the new one is
complete and then gives way in one step, so a job that fails, or a process that dies, leaves every
layer readable. Running the refresh again rebuilds every layer from the responses.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.operators.contract import validate_records
from pricegap.operators.pricing import gold_rows, sort_by_gap
from pricegap.operators.refine import dedup_by_key, flatten_catalog, stamp_ingestion, stamp_text
from pricegap.sources.envelope import (
    bronze_records,
    check_bodies,
    distinct_responses,
    parse_records,
)
from pricegap.sources.tables import (
    EPOCH,
    delete_folder,
    overwrite_merge_schema,
    overwrite_table,
    replace_table,
    scan_table,
)

log = logging.getLogger("pricegap")


class EmptyFeedError(RuntimeError):
    """The responses hold no record (or no valid record) to land."""


@dataclass(frozen=True)
class Lakehouse:
    """Where the layers of one catalog live."""

    root: str
    format: str = "parquet"

    @property
    def responses(self) -> str:
        return f"{self.root.rstrip('/')}/landed/responses"

    @property
    def bronze(self) -> str:
        return f"{self.root.rstrip('/')}/bronze/cards"

    @property
    def silver(self) -> str:
        return f"{self.root.rstrip('/')}/silver/cards"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold/arbitrage_opportunities"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine/cards"

    @property
    def set_aside(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine/elements"

    @property
    def newest(self) -> str:
        return f"{self.root.rstrip('/')}/silver/newest_records"

    @property
    def live_gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold/live_opportunities"


def as_lake(lake: Lakehouse | str) -> Lakehouse:
    return lake if isinstance(lake, Lakehouse) else Lakehouse(lake)


@contextmanager
def stored(spark: SparkSession, responses: DataFrame | str, lake: Lakehouse, key: str | None = None) -> Iterator[DataFrame]:
    """The responses as stored rows, so that a job can read them more than once.

    A path names a table that is read as it is. The rows of a DataFrame, which may be answers still
    to be fetched, are computed once into a new folder of the lake, which goes when the job is done.
    With ``key`` that is done for a table too, and copies that share their key are dropped on the way;
    rows that have no such column are numbered.
    """
    if isinstance(responses, str):
        responses = scan_table(spark, responses, lake.format)
        if key is None:
            yield responses
            return
    path = f"{lake.root.rstrip('/')}/_landing/{uuid.uuid4().hex}"
    if key in responses.columns:
        responses = distinct_responses(responses, key)
    elif key:
        responses = responses.select(F.monotonically_increasing_id().alias(key), "body")
    try:
        responses.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        delete_folder(spark, path)


def land_responses(
    spark: SparkSession, answers: DataFrame, lake: Lakehouse | str, return_fields: bool = False
) -> int | tuple[int, list[str]]:
    """Fetch each answer once and store all as the lake's table of landed responses.

    ``answers`` has ``url`` and ``body``, as :func:`pricegap.sources.api_source` gives them. The
    table adds ``response_id``, unique in it, and ``fetched_at``. The new answers are written once, beside
    the last run's, and checked there before they take their place, so one that fails or is not a JSON
    object with a data list leaves that table, and bronze, as they were. Returns the number of responses.
    With ``return_fields`` the check also finds the names of the records' fields, and the result is the
    number and these names; given as its ``fields``, they save :func:`bronze_job` a pass over the bodies.
    """
    lake = as_lake(lake)
    rows = answers.select(
        F.monotonically_increasing_id().alias("response_id"), "url", F.current_timestamp().alias("fetched_at"), "body"
    )
    fields: list[str] = []

    def check(landed: DataFrame) -> None:
        fields.extend(check_bodies(landed, find_fields=return_fields)[1])

    if lake.format == "delta":
        # Delta makes rows current as it writes them, so they are stored and checked before that.
        with stored(spark, rows, lake) as landed:
            check(landed)
            n = replace_table(landed, lake.responses, lake.format)
    else:
        n = replace_table(rows, lake.responses, lake.format, check_rows=check)
    return (n, fields) if return_fields else n


def _refuse_empty(n_rows: int) -> None:
    if n_rows == 0:
        raise EmptyFeedError("the API responses hold no card record to land; bronze left as it was")


def bronze_job(
    spark: SparkSession,
    responses: DataFrame | str,
    lake: Lakehouse | str,
    at=None,
    response_key: str | None = "response_id",
    fields: Sequence[str] | None = None,
) -> int:
    """Land every card record of the API responses in bronze, stamped with one run time.

    ``responses`` has a ``body`` column (and ``response_key``, whose copies count once). It is the
    path of a table of landed responses, or a DataFrame such as
    :func:`pricegap.sources.api_source` gives, whose rows are fetched or computed once and kept for
    the time of the job. Every element of every body's ``data`` list becomes one row, repeated records
    kept; columns are the record's fields by name (see :func:`pricegap.sources.records_to_table`) and
    ``ingested_at`` is the run stamp text, replacing any record field of that name. Bronze is replaced
    whole, schema included, since optional API fields come and go between runs. Finding these fields
    takes a pass over the bodies of its own, which passing ``fields`` (the extra fields to keep) saves.
    Fails, leaving bronze as it was, when a body is not a JSON object with a data list or when no body
    holds a record.
    """
    lake = as_lake(lake)
    stamp = stamp_text(at, spark.conf.get("spark.sql.session.timeZone"))
    with stored(spark, responses, lake) as landed:
        if fields is None:
            fields = check_bodies(landed)[1]
        records = bronze_records(distinct_responses(landed, response_key), fields)
        n = replace_table(stamp_ingestion(records, stamp), lake.bronze, lake.format, check=_refuse_empty)
    log.info("bronze: %d card records landed at %s", n, lake.bronze)
    return n


def validated_bronze_job(
    spark: SparkSession,
    responses: DataFrame | str,
    lake: Lakehouse | str,
    at=None,
    response_key: str = "response_id",
) -> tuple[int, int]:
    """Like :func:`bronze_job`, but land only records that meet the card contract.

    Records that break it go, with their failing field paths, to the quarantine table
    (``response_id, position, record, errors``) and nowhere else. Fails, leaving bronze
    untouched, when a body is bad or no record is valid. Returns (bronze rows, quarantined rows).

    The distinct responses are stored once and then read twice. The first pass reads them as VARIANT,
    checks every record and writes the quarantine. The second reads them on the fast typed path and
    drops the quarantined (response, position) keys with an anti join.
    """
    lake = as_lake(lake)
    stamp = stamp_text(at, spark.conf.get("spark.sql.session.timeZone"))
    with stored(spark, responses, lake, response_key) as unique:
        where = [response_key, "position"]
        fields = check_bodies(unique)[1]
        checked = validate_records(parse_records(unique, keep=[response_key]))
        rejected = checked.filter(~F.col("valid")).select(*where, F.to_json("record").alias("record"), "errors")
        n_bad = overwrite_table(rejected, lake.quarantine, lake.format)
        bad = scan_table(spark, lake.quarantine, lake.format).select(*where)
        typed = bronze_records(unique, fields, keep=[response_key], with_position=True)
        bronze = stamp_ingestion(typed.join(bad, where, "left_anti").drop(*where), stamp)
        n = replace_table(bronze, lake.bronze, lake.format, check=_refuse_empty)
    log.info("bronze: %d valid card records landed, %d quarantined", n, n_bad)
    return n, n_bad


def silver_job(
    spark: SparkSession,
    bronze: str,
    silver: str,
    format: str = "parquet",
    id_type: str = "int",
    require_complete: bool = True,
    latest_first: bool = True,
) -> int:
    """Refine bronze into silver: one typed row per (id, name).

    Flattens with :func:`pricegap.operators.flatten_catalog` (first-quote prices as
    ``decimal(10,2)``, 32-bit ids, stamp as timestamp) and keeps one whole converted row per key
    with :func:`pricegap.operators.dedup_by_key`, the same survivors on every run. With
    ``latest_first`` the survivor comes from the key's latest run stamp, so silver carries the
    most recent prices a bronze holding several runs knows; rows without a valid stamp come
    last. Overwrites
    silver, widening its schema; columns only the old table had stay NULL. With
    ``require_complete`` (the default) a bronze folder without Spark's commit marker is refused;
    turn it off for inputs written by other tools.
    """
    rows = scan_table(spark, bronze, format, require_complete=require_complete)
    latest = [F.coalesce(-F.unix_micros("ingested_at"), F.lit(2**63 - 1))] if latest_first else None
    table = dedup_by_key(flatten_catalog(rows, id_type=id_type), ("id", "name"), order_by=latest)
    n = overwrite_merge_schema(table, silver, format)
    log.info("silver: %d cards at %s", n, silver)
    return n


def gold_job(
    spark: SparkSession,
    silver: str,
    gold: str,
    format: str = "parquet",
    min_price=1,
    min_gap_pct=20,
    require_complete: bool = True,
) -> int:
    """Publish the price-gap opportunities of silver as the gold table.

    Keeps cards with ``price_cm > min_price`` whose gap exceeds ``min_gap_pct`` percent of
    ``price_cm`` (exact, before rounding), reports the seven gold columns and stores them in
    ``price_diff`` descending order. ``require_complete`` is as in :func:`silver_job`.
    """
    rows = scan_table(spark, silver, format, require_complete=require_complete)
    # The global sort samples its input before shuffling it. Keeping the filtered rows, a
    # small part of silver, lets the sample and the shuffle share one scan of silver.
    kept = gold_rows(rows, min_price, min_gap_pct).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = overwrite_table(sort_by_gap(kept), gold, format)
    finally:
        kept.unpersist()
    log.info("gold: %d opportunities at %s", n, gold)
    return n


def silver_gold_refresh(
    spark: SparkSession, bronze: str, lake: Lakehouse | str, require_complete: bool = True, **gold_args
) -> dict[str, int]:
    """Rebuild silver, then gold, from stored bronze; stop at the first failure.

    ``require_complete`` is about bronze, as in :func:`silver_job`.
    """
    lake = as_lake(lake)
    counts = {"silver": silver_job(spark, bronze, lake.silver, lake.format, require_complete=require_complete)}
    counts["gold"] = gold_job(spark, lake.silver, lake.gold, lake.format, **gold_args)
    return counts


def full_refresh(
    spark: SparkSession,
    responses: DataFrame | str,
    lake: Lakehouse | str,
    at=None,
    fields: Sequence[str] | None = None,
    **gold_args,
) -> dict[str, int]:
    """Rebuild bronze, silver and gold in order from the API responses.

    Stops at the first failed stage with its error; earlier layers are not rolled back. Every
    stage overwrites its whole layer, so running the refresh again after a failure rebuilds all
    three, and two runs on one input and stamp give identical tables.
    """
    lake = as_lake(lake)
    counts = {"bronze": bronze_job(spark, responses, lake, at, fields=fields)}
    counts.update(silver_gold_refresh(spark, lake.bronze, lake, **gold_args))
    return counts


def validated_full_refresh(
    spark: SparkSession, responses: DataFrame | str, lake: Lakehouse | str, at=None, **gold_args
) -> dict[str, int]:
    """:func:`full_refresh` with record validation on; bad records go to the quarantine."""
    lake = as_lake(lake)
    n_bronze, n_bad = validated_bronze_job(spark, responses, lake, at)
    counts = {"bronze": n_bronze, "quarantine": n_bad}
    counts.update(silver_gold_refresh(spark, lake.bronze, lake, **gold_args))
    return counts


def replay_runs(spark: SparkSession, landings: DataFrame, lake: Lakehouse | str) -> list[datetime]:
    """Write silver once for each run of ``landings``, earliest first, as of that run; return the runs.

    ``landings`` has silver-typed prices, ``landing_id`` and ``run_at``. Each run's silver holds its own
    records alone, one row for each ``(id, name)``, the one landed last. Any of them can be made the
    current one again with :func:`pricegap.sources.restore_version`. A run reads only its own landings,
    which the scan finds by ``run_at``.
    """
    lake = as_lake(lake)
    times = landings.select(F.unix_micros("run_at").alias("t")).distinct().orderBy("t").collect()
    runs = [EPOCH + timedelta(microseconds=r.t) for r in times]
    for run in runs:
        latest = dedup_by_key(landings.where(F.col("run_at") == F.lit(run)), ("id", "name"), order_by=[-F.col("landing_id")])
        overwrite_table(latest.drop("landing_id"), lake.silver, lake.format, since=run)
    return runs
