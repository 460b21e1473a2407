"""Maintain daily payment totals incrementally, without rereading earlier payment batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.money import sum_money
from starloom.operators.calendar import Calendar
from starloom.plans.batches import apply_once
from starloom.schema.report import DAILY_TAKINGS
from starloom.sources.warehouse import Draft, Warehouse


def aggregate_daily_takings(payments_df: DataFrame) -> DataFrame:
    """Aggregate ``amount`` and ``payment_count`` by ``date_actual``. Supports streaming input."""
    return payments_df.groupBy(
        F.col("payment_date").cast("date").alias("date_actual")
    ).agg(sum_money("amount").alias("amount"), F.count("*").alias("payment_count"))


def merge_takings(
    warehouse: Warehouse, payments_df: DataFrame, batch_no: int, calendar: Calendar
) -> bool:
    """Merge a batch of payments into the stored daily totals, regardless of how late they arrive.

    Dates not in the batch are unchanged. If the batch was already merged, this is a no-op and
    returns ``False``.
    """

    def merge_batch(draft: Draft) -> None:
        batch_totals_df = aggregate_daily_takings(
            payments_df.filter(calendar.contains("payment_date"))
        ).select(
            date_key("date_actual").alias("date_sort"),
            "amount",
            "payment_count",
            F.lit(batch_no).alias("first_batch"),
            F.lit(batch_no).alias("last_batch"),
        )
        grouped_by_date = (
            draft.read(DAILY_TAKINGS).unionByName(batch_totals_df).groupBy("date_sort")
        )
        merged_df = grouped_by_date.agg(
            sum_money("amount").alias("amount"),
            F.sum("payment_count").alias("payment_count"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        draft.replace(DAILY_TAKINGS, merged_df)

    return apply_once(warehouse, DAILY_TAKINGS.name, batch_no, merge_batch)
