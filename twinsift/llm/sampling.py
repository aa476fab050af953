"""Deterministic, size-bounded sampling for model fitting, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.limits import require_positive


def sample_by_hash(df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` lowest-hash rows. Each task emits up to ``n`` rows, so keep them narrow."""
    require_positive(sample_size=n)
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(n)


def sample_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the rows matching ``n`` sampled keys. Only keys are sorted, so rows may be wide."""
    return df.join(
        F.broadcast(sample_by_hash(df.select(key).dropna(), n)), key, "left_semi"
    )
