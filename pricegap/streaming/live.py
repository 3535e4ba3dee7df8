"""Opportunities that follow the prices of landing responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricegap.operators.pricing import gold_rows
from pricegap.plans.jobs import Lakehouse, as_lake
from pricegap.plans.updates import PLACE, fetched_records, merge_newest, silver_of_fetched
from pricegap.sources.tables import overwrite_table, scan_table, stored_schema
from pricegap.streaming.ingest import landing_stream


def live_opportunities(
    spark: SparkSession,
    responses: str,
    lake: Lakehouse | str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    **gold_args,
) -> StreamingQuery:
    """Keep gold current while responses land at ``responses``: a newer price opens, changes or closes one.

    Every batch merges its records into the lake's ``newest`` table, one row for each card, and then
    rebuilds gold from it; both change in one step. A batch that is done twice, after a stop or because
    responses were delivered again, changes nothing, so no other state is kept. Copies within a batch
    are combined before they are shuffled. A body that is not a JSON object with a data list stops the
    stream with an error and adds nothing.
    """
    lake = as_lake(lake)

    def take(batch: DataFrame, number: int) -> None:
        records = silver_of_fetched(fetched_records(batch))
        known = stored_schema(spark, lake.newest, lake.format) is not None
        newest = merge_newest(scan_table(spark, lake.newest, lake.format) if known else records.limit(0), records)
        overwrite_table(newest, lake.newest, lake.format)
        current = scan_table(spark, lake.newest, lake.format).drop(*PLACE)
        overwrite_table(gold_rows(current, keep=("id",), **gold_args), lake.live_gold, lake.format)

    stream = landing_stream(spark, responses, lake.format, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
