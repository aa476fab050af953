"""Size thresholds that select a physical execution strategy without affecting results.

Each limit is a session setting, for example ``--conf spark.twinsift.hotKeyRows=500000``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def require_positive(**settings: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, got {value}")


@dataclass(frozen=True)
class Limit:
    """An integer session setting with a default and a minimum allowed value."""

    key: str
    default: int
    minimum: int = 0

    def of(self, spark: SparkSession) -> int:
        """Read the limit from the session configuration and validate it."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < self.minimum:
            raise ValueError(f"{self.key} must be at least {self.minimum}, got {value}")
        return value


# Inputs below this total file size are repartitioned across all cores before expensive steps.
SMALL_INPUT_BYTES = Limit("spark.twinsift.smallInputBytes", 32 * 1024 * 1024)

# Approximate row count at which a key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Limit("spark.twinsift.hotKeyRows", 50_000, minimum=2)

# A table with a known row count at or below this threshold may be broadcast.
BROADCAST_ROWS = Limit("spark.twinsift.broadcastRows", 1_000_000)

# Cluster lines with roughly this many ids or more are written and read in chunks.
LINE_IDS = Limit("spark.twinsift.lineIds", 1_000_000, minimum=2)

# The number of edges that a task holds in memory at a time.
TASK_EDGES = Limit("spark.twinsift.taskEdges", 1_000_000, minimum=2)

# The maximum number of signatures on each side of a comparison within one task.
TILE_SIGNATURES = Limit("spark.twinsift.tileSignatures", 16_384, minimum=2)

# The number of signatures on each side of one block comparison. Keep it at or below
# spark.sql.optimizer.windowGroupLimitThreshold so the first-block limit applies before the shuffle.
BLOCK_SIGNATURES = Limit("spark.twinsift.blockSignatures", 512, minimum=2)
