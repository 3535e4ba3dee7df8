"""Bronze-to-silver refinement: stamping, flattening and key deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from pricegap.functions import first_quote, parse_stamp, quote_field, to_id, to_money

# Silver price columns and the quote keys they are lifted from.
SILVER_MARKETS = (("price_cm", "cardmarket_price"), ("price_tcg", "tcgplayer_price"))
# Descriptive columns that pass from bronze to silver unchanged.
SILVER_TEXT_COLUMNS = ("name", "type", "race", "archetype")


def stamp_text(at=None, time_zone: str | None = None) -> str:
    """The run stamp as ``yyyy-MM-dd HH:mm:ss`` text.

    ``at`` may be a datetime (its wall time is used), a stamp text (checked, then kept) or None
    for the current time in ``time_zone``.
    """
    if at is None:
        try:
            zone = ZoneInfo(time_zone) if time_zone else None
        except (KeyError, ValueError):
            zone = None  # an offset such as "+01:00" is not a zone name; use the local clock
        at = datetime.now(zone)
    if isinstance(at, datetime):
        return at.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(at, str):
        datetime.strptime(at, "%Y-%m-%d %H:%M:%S")
        return at
    raise TypeError(f"run stamp must be a datetime or a stamp text, not {type(at).__name__}")


def stamp_ingestion(df: DataFrame, at=None, column: str = "ingested_at") -> DataFrame:
    """Set ``column`` to one run stamp text on every row, replacing any value already there.

    The stamp is fixed on the driver before the plan runs, so every partition, retry and
    re-execution sees the same value.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return df.withColumn(column, F.lit(stamp_text(at, tz)))


def _column_or_null(df: DataFrame, name: str, type_name: str = "string") -> Column:
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(type_name)


def flatten_catalog(
    df: DataFrame,
    markets: Sequence[tuple[str, str]] = SILVER_MARKETS,
    id_type: str = "int",
) -> DataFrame:
    """Project bronze records onto silver's typed columns without removing rows.

    ``id`` is narrowed by :func:`to_id`; name, type, race and archetype pass unchanged; each
    ``(column, key)`` of ``markets`` lifts that marketplace's price text from the first quote as
    ``decimal(10,2)``; ``ingested_at`` becomes a timestamp. Everything else is dropped. Where
    ``unreadable_id`` says that a card came with an id that is no integer, this is an error, as two
    cards without an id would count as one.
    """
    quote_type: DataType | None = None
    if "card_prices" in df.columns:
        prices_type = df.schema["card_prices"].dataType
        if not isinstance(prices_type, ArrayType):
            raise TypeError("card_prices must be a list of quotes")
        quote_type = prices_type.elementType
        quote = first_quote("card_prices")
        prices = [to_money(quote_field(quote, key, quote_type)).alias(name) for name, key in markets]
    else:
        prices = [F.lit(None).cast("decimal(10,2)").alias(name) for name, _ in markets]
    card_id = to_id("id", id_type)
    if "unreadable_id" in df.columns:
        message = F.concat(F.lit("card id is not an integer: "), "unreadable_id")
        card_id = F.when(F.col("unreadable_id").isNotNull(), F.raise_error(message).cast(id_type)).otherwise(card_id)
    return df.select(
        card_id.alias("id"),
        *[_column_or_null(df, c).alias(c) for c in SILVER_TEXT_COLUMNS],
        *prices,
        parse_stamp(_column_or_null(df, "ingested_at")).alias("ingested_at"),
    )


def _is_orderable(dt: DataType) -> bool:
    if isinstance(dt, (MapType, VariantType)):
        return False
    if isinstance(dt, ArrayType):
        return _is_orderable(dt.elementType)
    if isinstance(dt, StructType):
        return all(_is_orderable(f.dataType) for f in dt.fields)
    return True


def _orderable(c: Column, dt: DataType) -> Column:
    """A lossless, totally ordered image of a value: maps become sorted entry lists."""
    if _is_orderable(dt):
        return c
    if isinstance(dt, VariantType):
        return F.to_json(c)
    if isinstance(dt, MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.struct(
                _orderable(e["key"], dt.keyType).alias("key"),
                _orderable(e["value"], dt.valueType).alias("value"),
            ),
        )
        return F.array_sort(entries)
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda x: _orderable(x, dt.elementType))
    if isinstance(dt, StructType):
        return F.struct(*[_orderable(c[f.name], f.dataType).alias(f.name) for f in dt.fields])
    return c


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str] = ("id", "name"),
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep one whole row per key.

    Keys match exactly and NULL matches NULL. The survivor is the row that is smallest under
    ``order_by`` (value columns, compared ascending; negate a number to prefer its largest
    value) followed by all non-key columns, so the same input gives the same survivors
    however it is partitioned, and a second pass changes nothing.

    The work is an aggregate, not a window: Spark combines each key map-side before the shuffle,
    so a hot key sends at most one row per input partition across the network instead of all of
    its rows to one task.
    """
    keys = list(keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"unknown key columns: {missing}")
    rest = [f for f in df.schema.fields if f.name not in keys]
    if not rest:
        return df.select(*keys).dropDuplicates(keys)
    row = F.struct(*[F.col(f.name) for f in rest])
    ranks = [c.alias(f"_k{i}") for i, c in enumerate(order_by or [])]
    if all(_is_orderable(f.dataType) for f in rest):
        # The row itself breaks ties, so one struct is both the ordering and the survivor.
        survivor = F.min(F.struct(*ranks, row.alias("_row")))["_row"] if ranks else F.min(row)
    else:
        canonical = F.struct(*[_orderable(F.col(f.name), f.dataType).alias(f.name) for f in rest])
        survivor = F.min_by(row, F.struct(*ranks, canonical.alias("_row")))
    out = df.groupBy(*keys).agg(survivor.alias("_survivor"))
    return out.select(*[F.col(c) if c in keys else F.col("_survivor")[c].alias(c) for c in df.columns])
