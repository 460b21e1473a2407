"""Exact aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema.table import MONEY


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no non-null amounts.

    Amounts are summed as integer cents. A decimal sum gains only ten digits of precision, so it
    would overflow with the source's narrow type, and summing wide decimals is slow.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (F.sum((amount * 100).cast("bigint")) * F.expr("0.01BD")).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Return the amount, or zero if it is null."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)
