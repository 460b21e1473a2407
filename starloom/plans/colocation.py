"""Bucketing of large transaction sets, so both fact tables are built without shuffling the events.

With plain joins, every payment and rental is shuffled by staff, rental, inventory item and month.
Here only the (rental, inventory item) pairs are shuffled, to look up inventory versions. These and
the events are written once, bucketed by rental, and each task then joins one bounded-size bucket.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from starloom.operators.skew import NO_HOT_KEYS
from starloom.plans.facts import StarSchema
from starloom.plans.trade import Transactions
from starloom.session import run_together
from starloom.sources.scratch import bucketed

# Session config key and default for the number of payment and rental rows per bucket.
BUCKET_ROWS_SETTING = "spark.starloom.bucketRows"
DEFAULT_BUCKET_ROWS = 2_000_000

# Fewer buckets are not worth the writes. More create small files, as each task writes every bucket.
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 512
# Broadcasting the keys and validity bounds of this many staff versions takes about 200 MB.
_MAX_BROADCAST_STAFF_ROWS = 3_000_000


class FactInputLayout(NamedTuple):
    """The inputs for building facts, and whether each task will process a single bucket."""

    trade: Transactions
    star: StarSchema
    is_bucketed: bool = False


@contextmanager
def colocated(
    trade: Transactions, star: StarSchema, tables_per_task: int = 1
) -> Iterator[FactInputLayout]:
    """Yield bucketed inputs that produce the same facts. They are valid only within the block.

    Falls back to the original inputs if there are too few or too many events, a hot, duplicate or
    null rental ID, or too many staff rows to broadcast. The bucket size is divided by
    ``tables_per_task``, the number of fact tables each task builds.
    """
    num_buckets = _bucket_count(trade, star, tables_per_task)
    if not num_buckets:
        yield FactInputLayout(trade, star)
        return
    payment_date_expr = "payment_date"
    rental_date_expr = "rental_date"
    if star.bounds is None:
        # The time of day takes the most space in an event and is only needed for version lookups.
        payment_date_expr = _to_date_expr(payment_date_expr)
        rental_date_expr = _to_date_expr(rental_date_expr)
    dfs = [
        star.by_rental(trade).copies,
        trade.payments.selectExpr(
            "payment_id", "rental_id", "staff_id", "amount", payment_date_expr
        ),
        trade.rentals.selectExpr(
            "rental_id", "staff_id", rental_date_expr, _to_date_expr("return_date")
        ),
    ]
    with ExitStack() as stack:
        writes = (
            partial(stack.enter_context, bucketed(df, "rental_id", num_buckets))
            for df in dfs
        )
        inventory, payments, rentals = run_together(trade.rentals.sparkSession, writes)
        # Rentals join to inventory on rental_id, so it must be unique and non-null.
        id_counts = rentals.groupBy("rental_id").count()
        if not id_counts.filter("count > 1 OR rental_id IS NULL").isEmpty():
            yield FactInputLayout(trade, star)
            return
        # The calendar is safe to broadcast: one row per day, regardless of transaction volume.
        colocated_star = StarSchema(
            F.broadcast(star.calendar),
            inventory,
            F.broadcast(star.employees),
            star.bounds,
        )
        yield FactInputLayout(
            Transactions(payments, rentals, NO_HOT_KEYS),
            colocated_star,
            is_bucketed=True,
        )


def _to_date_expr(column: str) -> str:
    return f"date({column}) AS {column}"


def _bucket_count(trade: Transactions, star: StarSchema, tables_per_task: int) -> int:
    spark = trade.rentals.sparkSession
    if trade.hot["rental_id"]:
        return 0
    rows_per_bucket = int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    events = trade.payments.select("rental_id").union(trade.rentals.select("rental_id"))
    required_buckets = math.ceil(events.count() * tables_per_task / rows_per_bucket)
    if not _FEWEST_BUCKETS <= required_buckets <= _MOST_BUCKETS:
        return 0
    if star.employees.count() > _MAX_BROADCAST_STAFF_ROWS:
        return 0
    return max(
        required_buckets, min(spark.sparkContext.defaultParallelism, _MOST_BUCKETS)
    )
