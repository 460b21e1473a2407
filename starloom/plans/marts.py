"""The two sales marts. Both aggregate the facts by foreign key before joining a dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import format_day_title
from starloom.functions.money import sum_money
from starloom.plans.facts import StarSchema
from starloom.schema.report import SALES_DATE
from starloom.schema.table import Table


def build_mart(table: Table, payment_facts: DataFrame, star: StarSchema) -> DataFrame:
    """Build the rows of the given sales mart."""
    if table == SALES_DATE:
        return aggregate_sales_by_date(payment_facts, star.calendar)
    return sales_by_film(payment_facts, star.copies)


def aggregate_sales_by_date(payment_facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum revenue for each date that has facts, with a display title and a sort key."""
    titles_df = calendar.select(
        F.col("date_dim_pk").alias("date_sort"), format_day_title().alias("date_title")
    )
    daily_sales_df = payment_facts.groupBy(
        F.col("payment_date_fk").alias("date_sort")
    ).agg(sum_money("amount").alias("amount"))
    return daily_sales_df.join(titles_df, "date_sort").select(
        "date_title", "amount", "date_sort"
    )


def sales_by_film(
    payment_facts: DataFrame, copies: DataFrame, *group_columns: str
) -> DataFrame:
    """Sum revenue by film title and any ``group_columns``. Films sharing a title are combined."""
    titles_df = copies.selectExpr("inventory_pk AS inventory_fk", "title AS film_title")
    total = sum_money("amount").alias("amount")
    inventory_sales_df = payment_facts.groupBy(*group_columns, "inventory_fk").agg(
        total
    )
    return (
        inventory_sales_df.join(titles_df, "inventory_fk")
        .groupBy(*group_columns, "film_title")
        .agg(total)
    )
