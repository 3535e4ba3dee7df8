"""Looking at layers: previews and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """At most ``n`` whole rows, untouched; with ``order_by``, the first ``n`` in that order.

    Without an order Spark stops reading once it has ``n`` rows; with one it keeps a top-``n``
    per partition instead of sorting the layer.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per layer: ``layer`` and ``n_rows``, its whole-table row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("layer"), "n_rows")
        for name, df in layers.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
