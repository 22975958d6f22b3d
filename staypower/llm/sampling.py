"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import DataFrame

from staypower.functions.chance import random_fraction
from staypower.session import materialize
from staypower.settings import SEED


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows of a materialized table by the hash of `key`; return all rows if they fit."""
    hash_fraction = random_fraction(SEED, "sample", key)
    sampled = df.where(hash_fraction < max_rows / max(df.count(), 1))
    return materialize(sampled.orderBy(hash_fraction, *df.columns).limit(max_rows))
