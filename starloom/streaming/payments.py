"""Streaming jobs for payments.

Daily totals are kept in Spark's state store, since the calendar bounds their size. State that grows
with every payment or rental is kept in warehouse tables instead. Spark's built-in streaming
deduplication and stream-stream join would retain those rows indefinitely and could not split a hot
key. The tables are partitioned by id range, and each batch reads only the ranges it references.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import format_day_title
from starloom.operators.calendar import Calendar, with_calendar_attributes
from starloom.operators.reach import BatchKeyRanges
from starloom.operators.skew import salted_join
from starloom.plans.facts import StarSchema, payment_facts
from starloom.plans.takings import aggregate_daily_takings
from starloom.plans.trade import Transactions
from starloom.schema import core, staging
from starloom.schema.report import LIVE_TAKINGS
from starloom.schema.source import RENTAL
from starloom.session import run_together
from starloom.sources.base import Source
from starloom.sources.scratch import materialized
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import publish_batches


def stage_deduplicated_payments(
    payments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append payments to staging, dropping duplicates regardless of how late they arrive."""

    def append_new_payments(draft: Draft, batch_df: DataFrame) -> None:
        table = staging.PAYMENT_BY_ID
        key_ranges = BatchKeyRanges.of(batch_df, "payment_id")
        draft.arrange(table)
        staged_df = key_ranges.narrow(draft.read(table, key_ranges.ranges))
        draft.append(
            table, batch_df.distinct().join(staged_df, "payment_id", "left_anti")
        )

    conformed_df = staging.PAYMENT.conform(payments)
    return publish_batches(
        conformed_df, warehouse, "stage_payments", append_new_payments, every
    )


def append_facts(
    payments: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming payments to the payment fact table, using the warehouse's version bounds.

    Each batch reads the current source rentals and the latest published dimensions. A payment
    with no matching rental stays pending until the first batch after that rental arrives.
    """
    pending_table = staging.UNKEYED_PAYMENTS

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        pending_df = draft.read(pending_table)
        candidates_df = batch_df.unionByName(pending_df)
        rentals = source.read(RENTAL).select("rental_id", "inventory_id", "staff_id")
        with materialized(
            BatchKeyRanges.of(candidates_df, "rental_id").narrow(rentals)
        ) as pruned_rentals:
            jobs = [
                partial(Transactions.of, candidates_df, pruned_rentals),
                partial(StarSchema.of(draft).narrowed, candidates_df, pruned_rentals),
            ]
            transactions, star_schema = run_together(draft.spark, jobs)

            def update_pending_payments() -> None:
                resolved_df = transactions.hot.join(
                    pending_df, pruned_rentals, "rental_id", "left_semi"
                )
                ranges = BatchKeyRanges.of(resolved_df, "rental_id").ranges
                affected_df = batch_df.unionByName(draft.read(pending_table, ranges))
                unmatched_df = transactions.hot.join(
                    affected_df, pruned_rentals, "rental_id", "left_anti"
                )
                draft.replace_partitions(pending_table, unmatched_df, ranges)

            write_facts = partial(
                draft.append,
                core.FACT_PAYMENT,
                payment_facts(transactions, star_schema),
            )
            run_together(draft.spark, [write_facts, update_pending_payments])

    conformed_df = pending_table.conform(payments)
    return publish_batches(
        conformed_df, warehouse, "append_payment_facts", append_batch, every
    )


def update_daily_revenue(
    payments: DataFrame,
    calendar: Calendar,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain revenue per calendar day, upserting each day affected by an incoming payment."""

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        with materialized(batch_df) as changed_days_df:
            updates_df = with_calendar_attributes(
                changed_days_df, calendar.locale
            ).withColumns(
                {"date_sort": F.col("date_dim_pk"), "date_title": format_day_title()}
            )
            unchanged_df = draft.read(LIVE_TAKINGS).join(
                updates_df, "date_sort", "left_anti"
            )
            draft.replace(
                LIVE_TAKINGS, unchanged_df.unionByName(LIVE_TAKINGS.conform(updates_df))
            )

    daily_totals_df = aggregate_daily_takings(
        payments.filter(calendar.contains("payment_date"))
    )
    return publish_batches(
        daily_totals_df, warehouse, "update_takings", upsert_batch, every
    )


def match_with_rentals(
    payments: DataFrame,
    rentals: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Join each payment to its rental, regardless of arrival order or delay.

    Rentals are retained for later payments. A payment is buffered only until its rental arrives.
    """
    combined_df = payments.selectExpr(
        "payment_id", "rental_id", "amount", "date(payment_date) AS payment_day"
    ).unionByName(
        rentals.selectExpr(
            "rental_id", "inventory_id", "date(rental_date) AS rental_day"
        ),
        allowMissingColumns=True,
    )
    rentals_table = staging.ARRIVED_RENTALS
    pending_table = staging.EARLY_PAYMENTS

    def join_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.arrange(rentals_table)
        draft.arrange(pending_table)
        # Pending payments only need to be retried in id ranges that have new rentals.
        retry_ranges = BatchKeyRanges.of(
            draft.append(rentals_table, batch_df.filter("payment_id IS NULL")),
            "rental_id",
        )
        new_payments = pending_table.conform(batch_df.filter("payment_id IS NOT NULL"))
        candidates_df = draft.read(pending_table, retry_ranges.ranges).unionByName(
            new_payments
        )
        key_ranges = BatchKeyRanges.of(candidates_df, "rental_id")
        pruned_rentals = key_ranges.narrow(draft.read(rentals_table, key_ranges.ranges))
        with materialized(
            salted_join(candidates_df, pruned_rentals, "rental_id", "left")
        ) as joined_df:
            matched_df = joined_df.filter("inventory_id IS NOT NULL").withColumn(
                "days_after", F.datediff("payment_day", "rental_day")
            )
            unmatched_df = joined_df.filter("inventory_id IS NULL")
            writes = [
                partial(draft.append, core.RENTAL_PAYMENT, matched_df),
                partial(
                    draft.replace_partitions,
                    pending_table,
                    unmatched_df,
                    retry_ranges.ranges,
                ),
            ]
            run_together(draft.spark, writes)

    return publish_batches(combined_df, warehouse, "match_payments", join_batch, every)
