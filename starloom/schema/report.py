"""Data mart table definitions."""

from starloom.schema.table import MONEY, Table

SALES_DATE = Table(
    "report.sales_date", {"date_title": "string", "amount": MONEY, "date_sort": "int"}
)

SALES_FILM = Table("report.sales_film", {"film_title": "string", "amount": MONEY})

MARTS = (SALES_DATE, SALES_FILM)

# Takings include all of a day's payments. Sales include only those loaded into the fact table.
DAILY_TAKINGS = Table(
    "report.daily_takings",
    {
        "date_sort": "int",
        "amount": MONEY,
        "payment_count": "bigint",
        "first_batch": "int",
        "last_batch": "int",
    },
)

LIVE_TAKINGS = Table(
    "report.live_takings",
    {
        "date_sort": "int",
        "date_title": "string",
        "amount": MONEY,
        "payment_count": "bigint",
    },
)
