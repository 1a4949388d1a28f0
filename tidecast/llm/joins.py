"""Broadcast helper for joining small result tables to documents without shuffling the document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.lookup import BROADCAST_BYTES
from tidecast.runtime import get_size_setting

_BYTES_PER_NUMBER = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the threshold; otherwise joins will shuffle.

    The estimate triggers a count, so ``df`` should be materialised and have only fixed-width columns.
    """
    estimated_bytes = df.count() * len(df.columns) * _BYTES_PER_NUMBER
    can_broadcast = estimated_bytes <= get_size_setting(
        df.sparkSession, "broadcastBytes", BROADCAST_BYTES
    )
    return F.broadcast(df) if can_broadcast else df
