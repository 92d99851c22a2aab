"""Joins of a large table with one that is usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables with a few numbers or short labels per row are broadcast up to this many rows (tens of MB).
BROADCAST_ROWS = 500_000


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """``rows`` marked for broadcast if there are few, else as they are, to be joined by a shuffle.

    They are counted, so they should be materialised before.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
