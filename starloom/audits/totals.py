"""Itemized control totals for locating differences between two warehouse loads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import sum_money
from starloom.operators.unions import union_with_label
from starloom.schema import core, report
from starloom.schema.table import MONEY, Table
from starloom.sources.warehouse import Release

_MONTH = "format_string('%04d-%02d', {day} div 10000, {day} div 100 % 100)"
_ACTIVITY = "if(is_active, 'active', 'inactive')"
_LABELS = {
    core.DIM_INVENTORY.name: _ACTIVITY,
    core.DIM_STAFF.name: _ACTIVITY,
    core.FACT_PAYMENT.name: _MONTH.format(day="payment_date_fk"),
    core.FACT_RENTAL.name: _MONTH.format(day="rental_date_fk"),
    report.SALES_DATE.name: "date_title",
    report.SALES_FILM.name: "film_title",
}


def compute_itemized_totals(release: Release, tables: Iterable[Table]) -> DataFrame:
    """Compute ``row_count``, ``amount`` and ``returned_count`` by ``table_name`` and ``label``.

    SCD Type 2 versions are labelled as active or inactive, facts by month, and mart rows by title.
    A total is null if the table has no corresponding column.
    """

    def aggregate_table(table: Table) -> DataFrame:
        df, null = release.read(table), F.lit(None)
        amount = sum_money("amount") if "amount" in df.columns else null.cast(MONEY)
        returned = (
            F.count("return_date_fk")
            if table == core.FACT_RENTAL
            else null.cast("long")
        )
        return df.groupBy(F.expr(_LABELS[table.name]).alias("label")).agg(
            F.count("*").alias("row_count"),
            amount.alias("amount"),
            returned.alias("returned_count"),
        )

    return union_with_label(
        "table_name", {table.name: aggregate_table(table) for table in tables}
    )
