"""The card record contract, checked inside Spark.

A record is valid when ``id`` is an integer or text of an integer; ``name``, ``type`` and
``desc`` are text; ``race`` and ``archetype`` are text, absent or null; and ``card_prices`` is a
list whose every quote has ``cardmarket_price``, ``tcgplayer_price`` and ``ebay_price`` as text.
An absent or null required field fails, a JSON number where text is required fails, unknown
fields are ignored and an empty quote list is valid.

The checks read each field's JSON kind with ``schema_of_variant``, so a number is never mistaken
for text the way a typed parse would coerce it; object and list checks are casts that read no
nested values. Failing fields are reported as sorted, distinct
dot paths with 0-based quote indexes, e.g. ``card_prices.1.ebay_price``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from pricegap.functions.quotes import MARKETS
from pricegap.sources.envelope import INTEGER_KINDS

REQUIRED_TEXT = ("name", "type", "desc")
OPTIONAL_TEXT = ("race", "archetype")


def _kind(v: Column, key: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{key}", "variant"))


def _is_object(v: Column) -> Column:
    # Casting to an empty struct succeeds for any JSON object and reads none of its fields.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _fails(cond: Column, path: Column | str) -> Column:
    # NULL (not failing) unless cond is true.
    return F.when(cond, path if isinstance(path, Column) else F.lit(path))


def _id_ok(v: Column) -> Column:
    kind = _kind(v, "id")
    text = F.try_variant_get(v, "$.id", "string")
    return kind.isin(*INTEGER_KINDS) | ((kind == "STRING") & text.rlike(r"^\s*[+-]?[0-9]+\s*$"))


def contract_errors(record: Column) -> Column:
    """Sorted distinct paths of the fields of ``record`` (a VARIANT) that break the contract."""
    v = record
    is_object = _is_object(v)
    checks = [_fails(~F.coalesce(_id_ok(v), F.lit(False)), "id")]
    checks += [_fails(F.coalesce(_kind(v, k) != "STRING", F.lit(True)), k) for k in REQUIRED_TEXT]
    checks += [
        _fails(_kind(v, k).isNotNull() & ~_kind(v, k).isin("STRING", "VOID"), k) for k in OPTIONAL_TEXT
    ]
    listed = F.try_variant_get(v, "$.card_prices", "array<variant>")
    checks.append(_fails(listed.isNull(), "card_prices"))
    quotes = F.coalesce(listed, F.array().cast("array<variant>"))

    def quote_errors(q: Column, i: Column) -> Column:
        prefix = F.concat(F.lit("card_prices."), i.cast("string"))
        return F.array(
            *[
                _fails(F.coalesce(_kind(q, m) != "STRING", F.lit(True)), F.concat(prefix, F.lit("." + m)))
                for m in MARKETS
            ]
        )

    quote_paths = F.flatten(F.transform(quotes, quote_errors))
    all_paths = F.concat(F.array(*checks), quote_paths)
    object_errors = F.array_sort(F.array_distinct(F.filter(all_paths, lambda p: p.isNotNull())))
    not_object = F.array(*[F.lit(k) for k in ("card_prices", "desc", "id", "name", "type")])
    return F.when(is_object, object_errors).otherwise(not_object)


def validate_records(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``valid`` and ``errors`` (empty when valid) to every record row."""
    col = F.col(record)
    if not isinstance(records.schema[record].dataType, VariantType):
        col = F.try_parse_json(col)  # text that is not JSON fails every required field
    errors = contract_errors(col)
    return records.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
