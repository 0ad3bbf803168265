"""Size checks that decide between a broadcast and a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (estimated bytes) that is ever broadcast by these operators.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, row_bytes: int, limit_bytes: int = DEFAULT_BROADCAST_BYTES,
                       rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its counted size is within ``limit_bytes``.

    ``rows`` may be passed when already known; otherwise one count is run. Above
    the limit the frame is returned unchanged and the planner shuffles it.
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n * row_bytes <= limit_bytes else df
