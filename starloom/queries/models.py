"""Forecasts, risk scores and recommendations from models trained on rental and payment history."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import split_into_periods
from starloom.models.forecast import forecast_store_revenue
from starloom.models.late_returns import LateReturnModel, build_labelled_examples
from starloom.models.recommendations import Recommender, hit_rate, get_stocked_films
from starloom.operators.calendar import Calendar
from starloom.operators.unions import union_with_label
from starloom.plans.lookups import rentals_with_film
from starloom.queries.common import read_tables
from starloom.schema.source import FILM, INVENTORY, PAYMENT, STAFF
from starloom.session import run_together
from starloom.sources.parquet import ParquetSource

# The training window runs from the first day of sales and holds out the calendar's last week.
FORECAST_TRAINING = Calendar(date(2021, 1, 1), date(2022, 12, 23))

# Rentals that started before this time form the training set; the rest form the test set.
TRAINING_CUTOFF = datetime(2022, 8, 1)


def daily_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's forecast and actual revenue for the calendar's last week."""
    payments, staff = read_tables(spark, source_dir, PAYMENT, STAFF)
    return forecast_store_revenue(payments, staff, FORECAST_TRAINING)


def late_return_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on rentals before the cutoff and predict the late-return probability of the rest."""
    examples = build_labelled_examples(
        rentals_with_film(ParquetSource(spark, source_dir))
    )
    train, test = _split_at_cutoff(examples)
    return (
        LateReturnModel.fit(train)
        .score(test)
        .select("rental_id", "is_late", "probability")
    )


def film_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend ten stocked films each customer has not rented, by popularity with similar customers."""
    stocked_films = get_stocked_films(*read_tables(spark, source_dir, FILM, INVENTORY))
    return Recommender().recommend(
        rentals_with_film(ParquetSource(spark, source_dir)), stocked_films
    )


def recommendation_hit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the recommender's hit rate on held-out rentals with a popularity baseline."""
    stocked_films = get_stocked_films(*read_tables(spark, source_dir, FILM, INVENTORY))
    train, test = _split_at_cutoff(rentals_with_film(ParquetSource(spark, source_dir)))
    models = {"taste_segments": Recommender(), "popularity": Recommender(segments=1)}
    recommendations = run_together(
        spark, [partial(m.recommend, train, stocked_films) for m in models.values()]
    )
    hit_rates = [hit_rate(recs, train, test) for recs in recommendations]
    return union_with_label("model", dict(zip(models, hit_rates, strict=True)))


def _split_at_cutoff(rentals: DataFrame) -> list[DataFrame]:
    periods = split_into_periods(TRAINING_CUTOFF)
    return [rentals.filter(period.contains("rental_date")) for period in periods]
