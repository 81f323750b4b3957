"""Order status and delivery flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "delivered"
# Statuses that count as a cancellation.
CANCELED_STATUSES = ("canceled", "unavailable")


def is_delivered(status: Column) -> Column:
    """Status is exactly ``delivered`` (case and spaces count); NULL gives false."""
    return status.eqNullSafe(F.lit(DELIVERED))


def is_canceled(status: Column) -> Column:
    """Status is exactly ``canceled`` or ``unavailable``; NULL gives false."""
    return F.coalesce(status.isin(*CANCELED_STATUSES), F.lit(False))


def on_time(delivered: Column, estimated: Column) -> Column:
    """Delivered no later than estimated, comparing full timestamps; NULL when
    either is missing."""
    return delivered <= estimated


def on_time_strict(delivered: Column, estimated: Column) -> Column:
    """As :func:`on_time`, but false when either timestamp is missing."""
    return F.coalesce(delivered <= estimated, F.lit(False))
