"""Order classification and mart arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business status labels, and the raw statuses that mean the order is still moving.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
IN_PROGRESS = "IN_PROGRESS"
OTHER = "OTHER"
BUSINESS_STATUSES = (COMPLETED, CANCELLED, IN_PROGRESS, OTHER)
OPEN_STATUSES = ("created", "approved", "processing", "shipped", "invoiced")

# Delivery performance labels.
ON_TIME = "ON_TIME"
LATE = "LATE"
NOT_DELIVERED = "NOT_DELIVERED"
DELIVERY_LABELS = (ON_TIME, LATE, NOT_DELIVERED)

# Every raw status spelling the order feed is expected to use.
KNOWN_RAW_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


def business_order_status(
    status: str = "order_status", delivered: str = "order_delivered_customer_date"
) -> Column:
    """First match wins; matching is exact, so ``Delivered`` or ``delivered `` is OTHER."""
    s = F.col(status)
    return (
        F.when((s == "delivered") & F.col(delivered).isNotNull(), F.lit(COMPLETED))
        .when(s == "canceled", F.lit(CANCELLED))
        .when(s.isin(*OPEN_STATUSES), F.lit(IN_PROGRESS))
        .otherwise(F.lit(OTHER))
    )


def delivery_performance(
    delivered: str = "order_delivered_customer_date",
    estimated: str = "order_estimated_delivery_date",
) -> Column:
    """Compares full timestamps; a missing delivery or estimate is NOT_DELIVERED."""
    d, e = F.col(delivered), F.col(estimated)
    return (
        F.when(d <= e, F.lit(ON_TIME)).when(d > e, F.lit(LATE)).otherwise(F.lit(NOT_DELIVERED))
    )


def zero_if_null(c: str | Column) -> Column:
    """A missing measure becomes 0; the column keeps its own type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double when ``den > 0``; otherwise 0.  A NULL ``num`` stays NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamp_ntz values in days, as a double."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return micros_between(later, earlier) / 86_400_000_000.0


def micros_between(later: Column, earlier: Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` (negative if reversed)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double")
