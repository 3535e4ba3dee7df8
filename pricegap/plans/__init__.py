"""Batch jobs over the three layers, each runnable on its own or chained as a refresh."""

from pricegap.plans.jobs import (
    EmptyFeedError,
    Lakehouse,
    bronze_job,
    full_refresh,
    gold_job,
    land_responses,
    replay_runs,
    silver_gold_refresh,
    silver_job,
    validated_bronze_job,
    validated_full_refresh,
)

__all__ = [
    "EmptyFeedError",
    "Lakehouse",
    "bronze_job",
    "full_refresh",
    "gold_job",
    "land_responses",
    "replay_runs",
    "silver_gold_refresh",
    "silver_job",
    "validated_bronze_job",
    "validated_full_refresh",
]
