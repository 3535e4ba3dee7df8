"""Ready-made runs of every job and operator over a folder of catalog tables.

Each function takes a SparkSession and a folder holding the catalog tables as Parquet
(``feed_responses.parquet``: landed API responses; ``card_records.parquet``: bronze records;
``card_silver.parquet``: typed silver rows) and returns a DataFrame. Each table is a file or a
folder of files, which any tool may have written, so no commit marker is asked for. Functions that
write layers put them in a fresh workspace under the session's shared checkpoint folder and return
what they wrote, read back from its files.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.functions import first_quote, format_stamp, parse_stamp, quote_field, to_id, to_money
from pricegap.functions.quotes import MARKETS
from pricegap.operators import (
    dedup_by_key,
    filter_opportunities,
    flatten_catalog,
    gap_summary,
    gold_rows,
    layer_counts,
    opportunity_periods,
    preview,
    price_diff,
    price_gap_pct,
    price_moves,
    price_outliers,
    report_columns,
    screen_opportunities,
    sort_by_gap,
    stamp_ingestion,
    top_gaps,
    with_gap_metrics,
)
from pricegap.operators.contract import validate_records
from pricegap.operators.refine import SILVER_MARKETS
from pricegap.plans import (
    Lakehouse,
    bronze_job,
    full_refresh,
    gold_job,
    incremental_refresh,
    replay_runs,
    silver_gold_refresh,
    silver_job,
    validated_bronze_job,
    validated_full_refresh,
)
from pricegap.session import new_workspace
from pricegap.sources import (
    bronze_records,
    check_bodies,
    distinct_responses,
    overwrite_table,
    parse_records,
    restore_version,
    scan_table,
    sql_over_files,
    unnest_envelope,
)
from pricegap.streaming import bronze_stream_ingest, live_opportunities, run_until_caught_up, silver_stream_dedup

# The run stamp used by the ready-made refreshes, so that two runs give identical tables.
RUN_STAMP = "2026-04-01 00:00:00"
# The time to which the ready-made rollback takes silver back.
ROLLBACK_TIME = datetime(2026, 2, 15, 12, tzinfo=timezone.utc)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_responses")


def _distinct_responses(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_responses(_responses(spark, folder), "response_id")


def _sorted_gold(spark: SparkSession, path: str) -> DataFrame:
    return sort_by_gap(scan_table(spark, path))


# Reference SQL, for DuckDB over the same tables registered as views under their names. DuckDB
# divides decimals as doubles, so the gap metrics are computed in integer cents: with gap d and
# base b, "gap > 20%" is 5d > b and the percentage in tenths, rounded half up, is
# (2000d + b) // 2b for a positive base.

MONEY_SQL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

SILVER_CENTS_SQL = """
SELECT *, CAST(price_cm * 100 AS BIGINT) AS b,
       CAST(abs(price_tcg - price_cm) * 100 AS BIGINT) AS d
FROM card_silver
"""

GOLD_OF_SILVER_SQL = f"""
WITH cents AS ({SILVER_CENTS_SQL})
SELECT name, type, archetype, price_cm, price_tcg,
       CAST(d * 0.01 AS DECIMAL(12,2)) AS price_diff,
       CAST(((2000 * d + b) // (2 * b)) * 0.1 AS DECIMAL(17,1)) AS price_gap_pct
FROM cents
WHERE b > 100 AND 5 * d > b
"""

REPORT_COLUMNS_SQL = f"""
WITH cents AS ({SILVER_CENTS_SQL})
SELECT name, type, archetype, price_cm, price_tcg,
       CAST(d * 0.01 AS DECIMAL(12,2)) AS price_diff,
       CAST(CASE WHEN b > 0 THEN (2000 * d + b) // (2 * b)
                 WHEN b < 0 THEN -((2000 * d - b) // (-2 * b)) END * 0.1 AS DECIMAL(17,1)) AS price_gap_pct
FROM cents
"""

FILTER_OPPORTUNITIES_SQL = """
SELECT id, name, price_cm, price_tcg
FROM card_silver
WHERE price_cm > 1 AND 5 * abs(price_tcg - price_cm) > price_cm
"""

PRICE_DIFF_SQL = """
SELECT id, name, CAST(abs(price_tcg - price_cm) AS DECIMAL(11,2)) AS price_diff
FROM card_silver
"""

# The quotient |tcg - cm| / cm carried to 13 places, rounded half up, in units of 1e-13.
PRICE_GAP_PCT_SQL = f"""
WITH cents AS ({SILVER_CENTS_SQL}), q AS (
  SELECT id, name,
         CASE WHEN b > 0 THEN (CAST(d AS HUGEINT) * 20000000000000 + b) // (2 * b)
              WHEN b < 0 THEN -((CAST(d AS HUGEINT) * 20000000000000 - b) // (-2 * b)) END AS q13
  FROM cents)
SELECT id, name, CAST(CAST(q13 AS DECIMAL(38,0)) * 0.00000000001 AS DECIMAL(28,13)) AS price_gap_pct
FROM q
"""

SORT_BY_GAP_SQL = """
SELECT id, name, price_cm, price_tcg, CAST(abs(price_tcg - price_cm) AS DECIMAL(11,2)) AS price_diff
FROM card_silver
"""

SCREEN_OPPORTUNITIES_SQL = f"""
SELECT * FROM ({GOLD_OF_SILVER_SQL}) AS gold
WHERE price_diff > 15 AND price_tcg <> 0
"""

ARCHETYPE_GAPS_SQL = f"""
SELECT archetype, count(*) AS n_opportunities,
       count(*) FILTER (WHERE price_tcg < price_cm) AS n_tcg_cheaper,
       count(*) FILTER (WHERE price_tcg > price_cm) AS n_cm_cheaper,
       CAST(sum(price_diff) AS DECIMAL(22,2)) AS total_gap,
       max(price_diff) AS max_gap
FROM ({GOLD_OF_SILVER_SQL}) AS gold
GROUP BY archetype
"""

LAYER_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS n_rows FROM card_records
UNION ALL SELECT 'silver', count(*) FROM card_silver
UNION ALL SELECT 'gold', count(*) FROM ({GOLD_OF_SILVER_SQL}) AS gold
"""

# Stored instants are read back as wall-clock timestamps in UTC, as Spark hands them out.
SCAN_SILVER_SQL = "SELECT * REPLACE (CAST(ingested_at AS TIMESTAMP) AS ingested_at) FROM card_silver"

SELECT_ALL_BRONZE_SQL = "SELECT * FROM card_records"

STAMP_BRONZE_SQL = "SELECT * REPLACE ('2026-04-01 00:00:00' AS ingested_at) FROM card_records"


def _money_sql(expr: str) -> str:
    # Outer white space of any kind is dropped, as Spark's cast does.
    bare = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({bare}, '{MONEY_SQL_PATTERN}') THEN TRY_CAST({bare} AS DECIMAL(10,2)) END"


PRICE_MOVES_SQL = f"""
WITH typed AS (
  SELECT id, TRY_STRPTIME(ingested_at, '%Y-%m-%d %H:%M:%S') AS ts,
         {_money_sql("card_prices[1].cardmarket_price")} AS price_cm,
         {_money_sql("card_prices[1].tcgplayer_price")} AS price_tcg
  FROM card_records
), ranked AS (
  SELECT id, ts, min(price_cm) AS price_cm, min(price_tcg) AS price_tcg,
         row_number() OVER (PARTITION BY id ORDER BY ts) AS up,
         row_number() OVER (PARTITION BY id ORDER BY ts DESC) AS down,
         count(*) OVER (PARTITION BY id) AS n_runs
  FROM typed WHERE ts IS NOT NULL GROUP BY id, ts
)
SELECT f.id, f.n_runs, f.ts AS first_run, l.ts AS last_run,
       f.price_cm AS first_cm, l.price_cm AS last_cm, CAST(l.price_cm - f.price_cm AS DECIMAL(11,2)) AS cm_change,
       f.price_tcg AS first_tcg, l.price_tcg AS last_tcg, CAST(l.price_tcg - f.price_tcg AS DECIMAL(11,2)) AS tcg_change
FROM ranked f JOIN ranked l ON f.id = l.id AND f.up = 1 AND l.down = 1
"""

FLATTEN_BRONZE_SQL = f"""
SELECT CAST(id AS INTEGER) AS id, name, type, race, archetype,
       {_money_sql("card_prices[1].cardmarket_price")} AS price_cm,
       {_money_sql("card_prices[1].tcgplayer_price")} AS price_tcg,
       TRY_STRPTIME(ingested_at, '%Y-%m-%d %H:%M:%S') AS ingested_at
FROM card_records
"""

BRONZE_IDS_SQL = "SELECT DISTINCT id, CAST(id AS INTEGER) AS id32 FROM card_records"

FIRST_QUOTES_SQL = """
SELECT id, name,
       card_prices[1].cardmarket_price AS cardmarket_price,
       card_prices[1].tcgplayer_price AS tcgplayer_price,
       card_prices[1].ebay_price AS ebay_price
FROM card_records
"""

EBAY_QUOTES_SQL = """
SELECT id, CAST(generate_subscripts(card_prices, 1) - 1 AS INTEGER) AS position,
       (unnest(card_prices)).ebay_price AS price
FROM card_records
"""

MONEY_TEXTS_SQL = f"""
WITH quotes AS (SELECT unnest(card_prices) AS q FROM card_records),
texts AS (
  SELECT q.cardmarket_price AS raw FROM quotes
  UNION SELECT q.tcgplayer_price FROM quotes)
SELECT raw, {_money_sql("raw")} AS value FROM texts WHERE raw IS NOT NULL
"""

BRONZE_STAMPS_SQL = """
SELECT DISTINCT ingested_at AS raw, TRY_STRPTIME(ingested_at, '%Y-%m-%d %H:%M:%S') AS ts
FROM card_records
"""

FETCH_STAMPS_SQL = """
SELECT DISTINCT CAST(fetched_at AS TIMESTAMP) AS fetched_at, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS text
FROM feed_responses
"""


# Price metrics and the gold report over card_silver.


def price_diff_of_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute gap between the two marketplace prices of every silver card."""
    return price_diff(read_table(spark, folder, "card_silver")).select("id", "name", "price_diff")


def price_gap_pct_of_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Gap of every silver card as an unrounded percentage of its cardmarket price."""
    return price_gap_pct(read_table(spark, folder, "card_silver")).select("id", "name", "price_gap_pct")


def filter_silver_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Silver cards priced above 1 whose gap exceeds 20% of the cardmarket price."""
    kept = filter_opportunities(read_table(spark, folder, "card_silver"), min_price=1, min_gap_pct=20)
    return kept.select("id", "name", "price_cm", "price_tcg")


def report_silver_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The gold report's seven columns for every silver card, unfiltered."""
    return report_columns(with_gap_metrics(read_table(spark, folder, "card_silver")))


def sort_silver_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Silver cards with their absolute gap, largest first."""
    rows = price_diff(read_table(spark, folder, "card_silver")).select(
        "id", "name", "price_cm", "price_tcg", "price_diff"
    )
    return sort_by_gap(rows)


def gold_of_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows of card_silver, computed without writing them."""
    return gold_rows(read_table(spark, folder, "card_silver"))


def top_silver_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty gold opportunities with the largest absolute gaps."""
    return top_gaps(gold_of_silver(spark, folder), k=20)


def screen_silver_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Gold opportunities with a gap above 15 and a nonzero tcgplayer price."""
    return screen_opportunities(gold_of_silver(spark, folder), min_diff=15, max_diff=None)


def archetype_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per archetype, the gold opportunities of card_silver: count, cheaper market, total and largest gap."""
    return gap_summary(gold_of_silver(spark, folder), by=("archetype",))


def screen_written_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write gold from card_silver, then screen the stored gold files, largest gap first."""
    lake = Lakehouse(new_workspace(spark, "screen"))
    gold_job(spark, table_path(folder, "card_silver"), lake.gold, require_complete=False)
    stored = scan_table(spark, lake.gold, require_complete=True)
    return sort_by_gap(screen_opportunities(stored, min_diff=15))


# Layers.


def preview_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty whole silver rows for a look by hand."""
    return preview(read_table(spark, folder, "card_silver"), n=20)


def scan_silver(spark: SparkSession, folder: str) -> DataFrame:
    """The stored silver table, read from its path."""
    return scan_table(spark, table_path(folder, "card_silver"), "parquet")


def sql_over_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """``SELECT * FROM t`` with t bound to the stored bronze files."""
    return sql_over_files(spark, "SELECT * FROM {t}", t=table_path(folder, "card_records"))


def count_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of bronze (card_records), silver (card_silver) and gold (from silver)."""
    silver = read_table(spark, folder, "card_silver")
    return layer_counts(
        {"bronze": read_table(spark, folder, "card_records"), "silver": silver, "gold": gold_rows(silver)}
    )


# Bronze records.


def stamp_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze record stamped with one run time."""
    return stamp_ingestion(read_table(spark, folder, "card_records"), RUN_STAMP)


def flatten_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze record projected onto silver's typed columns, no row removed."""
    return flatten_catalog(read_table(spark, folder, "card_records"))


def card_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Per card id of card_records, its first-quote prices at its first and last run."""
    return price_moves(flatten_catalog(read_table(spark, folder, "card_records")))


def _typed_landings(spark: SparkSession, folder: str) -> DataFrame:
    """The records of card_landings with silver's prices."""
    landings = read_table(spark, folder, "card_landings")
    quote, quote_type = first_quote("card_prices"), landings.schema["card_prices"].dataType.elementType
    prices = [to_money(quote_field(quote, key, quote_type)).alias(name) for name, key in SILVER_MARKETS]
    return landings.select("id", "name", *prices, "run_at", "landing_id")


def landed_opportunity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each card of card_landings was a price-gap opportunity, by the run that landed it."""
    return opportunity_periods(_typed_landings(spark, folder))


def landed_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prices of card_landings that are ten times off what the card usually costs."""
    return price_outliers(_typed_landings(spark, folder), factor=10)


def dedup_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """One whole bronze row per (id, name)."""
    return dedup_by_key(read_table(spark, folder, "card_records"), ("id", "name"))


def bronze_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct bronze id with its 32-bit form."""
    ids = read_table(spark, folder, "card_records").select("id").distinct()
    return ids.select("id", to_id("id").alias("id32"))


def bronze_first_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The three price texts of the first quote of every bronze record."""
    records = read_table(spark, folder, "card_records")
    quote_type = records.schema["card_prices"].dataType.elementType
    quote = first_quote("card_prices")
    return records.select("id", "name", *[quote_field(quote, m, quote_type).alias(m) for m in MARKETS])


def bronze_quote_field(spark: SparkSession, folder: str, market: str = "ebay_price") -> DataFrame:
    """One marketplace's price text in every quote of every bronze record."""
    records = read_table(spark, folder, "card_records")
    quote_type = records.schema["card_prices"].dataType.elementType
    quotes = records.select("id", F.posexplode("card_prices").alias("position", "quote"))
    return quotes.select("id", "position", quote_field(F.col("quote"), market, quote_type).alias("price"))


def bronze_money_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct cardmarket or tcgplayer price text of bronze, read as a decimal."""
    records = read_table(spark, folder, "card_records")
    quote_type = records.schema["card_prices"].dataType.elementType
    quotes = records.select(F.explode("card_prices").alias("quote"))
    texts = quotes.select(
        F.explode(F.array(*[quote_field(F.col("quote"), m, quote_type) for m in MARKETS[:2]])).alias("raw")
    )
    return texts.where(F.col("raw").isNotNull()).distinct().select("raw", to_money("raw").alias("value"))


def bronze_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct bronze run stamp text with its timestamp."""
    raw = read_table(spark, folder, "card_records").select(F.col("ingested_at").alias("raw")).distinct()
    return raw.select("raw", parse_stamp("raw").alias("ts"))


def response_fetch_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct response fetch time with its run-stamp text."""
    times = _responses(spark, folder).select("fetched_at").distinct()
    return times.select("fetched_at", format_stamp("fetched_at").alias("text"))


# API responses.


def unnest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every distinct response, as JSON text."""
    return unnest_envelope(_distinct_responses(spark, folder))


def responses_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every distinct response as one table keeping every field."""
    _, fields = check_bodies(_responses(spark, folder))
    return bronze_records(_distinct_responses(spark, folder), fields)


def validate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every distinct response checked against the card contract."""
    checked = validate_records(parse_records(_distinct_responses(spark, folder)))
    return checked.select("response_id", "position", "valid", "errors")


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The records that break the card contract, with their failing fields."""
    checked = validate_records(parse_records(_distinct_responses(spark, folder)))
    return checked.filter(~F.col("valid")).select(
        "response_id", "position", F.to_json("record").alias("record"), "errors"
    )


# Jobs.


def run_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the responses in a fresh bronze table and return it."""
    lake = Lakehouse(new_workspace(spark, "bronze"))
    bronze_job(spark, table_path(folder, "feed_responses"), lake, at=RUN_STAMP)
    return scan_table(spark, lake.bronze, require_complete=True)


def run_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refine card_records, taken as bronze, into a fresh silver table and return it."""
    lake = Lakehouse(new_workspace(spark, "silver"))
    silver_job(spark, table_path(folder, "card_records"), lake.silver, require_complete=False)
    return scan_table(spark, lake.silver, require_complete=True)


def run_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold table of card_silver and return it, largest gap first."""
    lake = Lakehouse(new_workspace(spark, "gold"))
    gold_job(spark, table_path(folder, "card_silver"), lake.gold, require_complete=False)
    return _sorted_gold(spark, lake.gold)


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze, silver and gold from the responses and return gold."""
    lake = Lakehouse(new_workspace(spark, "refresh"))
    full_refresh(spark, table_path(folder, "feed_responses"), lake, at=RUN_STAMP)
    return _sorted_gold(spark, lake.gold)


def run_validated_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land only contract-valid records in a fresh bronze table and return it."""
    lake = Lakehouse(new_workspace(spark, "validated-bronze"))
    validated_bronze_job(spark, table_path(folder, "feed_responses"), lake, at=RUN_STAMP)
    return scan_table(spark, lake.bronze, require_complete=True)


def run_validated_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers with validation on and return gold."""
    lake = Lakehouse(new_workspace(spark, "validated-refresh"))
    validated_full_refresh(spark, table_path(folder, "feed_responses"), lake, at=RUN_STAMP)
    return _sorted_gold(spark, lake.gold)


def run_silver_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and gold from card_records without fetching, and return gold."""
    lake = Lakehouse(new_workspace(spark, "silver-gold"))
    silver_gold_refresh(spark, table_path(folder, "card_records"), lake, require_complete=False)
    return _sorted_gold(spark, lake.gold)


def run_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the landed updates to a lake whose silver is card_silver, and return the merged silver."""
    lake = Lakehouse(new_workspace(spark, "updates"))
    overwrite_table(read_table(spark, folder, "card_silver"), lake.silver)
    incremental_refresh(spark, table_path(folder, "feed_updates"), lake)
    return scan_table(spark, lake.silver, require_complete=True)


def run_catalog_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the weekly runs of card_landings and return silver as it was in mid-February."""
    lake = Lakehouse(new_workspace(spark, "rollback"))
    landings = _typed_landings(spark, folder)
    replay_runs(spark, landings.withColumn("id", to_id("id")), lake)
    restore_version(spark, lake.silver, ROLLBACK_TIME)
    return scan_table(spark, lake.silver, require_complete=True)


# Streams.


def run_live_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses until caught up and return the opportunities that are open then."""
    lake = Lakehouse(new_workspace(spark, "live"))
    query = live_opportunities(spark, table_path(folder, "feed_responses"), lake, f"{lake.root}/_checkpoint")
    run_until_caught_up(query)
    return scan_table(spark, lake.live_gold, require_complete=True)


def run_bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses into a fresh bronze table until caught up; return bronze."""
    work = new_workspace(spark, "bronze-stream")
    query = bronze_stream_ingest(spark, table_path(folder, "feed_responses"), f"{work}/bronze", f"{work}/_checkpoint")
    run_until_caught_up(query)
    return spark.read.parquet(f"{work}/bronze")


def run_silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream card_records into a fresh deduplicated silver table until caught up; return it."""
    work = new_workspace(spark, "silver-stream")
    query = silver_stream_dedup(spark, table_path(folder, "card_records"), f"{work}/silver", f"{work}/_checkpoint")
    run_until_caught_up(query)
    return spark.read.parquet(f"{work}/silver")
