"""Tests for the models against brute-force reference fits and held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.functions.times import instant
from starloom.models.forecast import forecast_store_revenue
from starloom.models.recommendations import Recommender, hit_rate
from starloom.operators.calendar import Calendar
from starloom.queries import models
from starloom.queries.statements import render_statement
from starloom.schema.source import PAYMENT, RENTAL, STAFF
from starloom.sources.literals import create_literal_df
from starloom.sources.parquet import ParquetSource
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import collect_sorted_rows
from tests.support.tables import connect, write_source


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


class TestForecast:
    @pytest.mark.parametrize(
        "folder", ["medium_dir", "awkward_dir", "empty_dir"], indirect=True
    )
    def test_matches_numpy_least_squares(self, spark, folder):
        start_date, training_days = date(2021, 1, 1), 722
        revenue_by_store = defaultdict(dict)
        sql = """SELECT store_id, payment_date::DATE, sum(amount)
                 FROM payment JOIN staff USING (staff_id) GROUP BY ALL"""
        for store, day, amount in connect(folder).sql(sql).fetchall():
            revenue_by_store[store][(day - start_date).days] = amount

        days = np.arange(training_days + 7)
        design_matrix = np.column_stack([np.eye(7)[days % 7], days])
        expected = []
        for store, amounts in sorted(revenue_by_store.items()):
            if any(0 <= day < training_days for day in amounts):
                observed = [float(amounts.get(day, 0)) for day in range(training_days)]
                fitted = (
                    design_matrix
                    @ np.linalg.lstsq(design_matrix[:training_days], observed)[0]
                )
                for day in range(training_days, training_days + 7):
                    forecast = pytest.approx(fitted[day], abs=1e-9)
                    actual = amounts.get(day, 0)
                    expected.append(
                        (store, start_date + timedelta(day), forecast, actual)
                    )
        assert (
            collect_sorted_rows(models.daily_sales_forecast(spark, folder)) == expected
        )

    def test_rejects_single_week_training_period(self, spark, empty_dir):
        source = ParquetSource(spark, empty_dir)
        week = Calendar(date(2022, 1, 1), date(2022, 1, 7))
        with pytest.raises(ValueError, match="a week or less"):
            forecast_store_revenue(source.read(PAYMENT), source.read(STAFF), week)


class TestLateReturns:
    @staticmethod
    def gain_over_duration_alone(spark, source_dir):
        """Return the model's MSE reduction over a baseline of the late rate per rental duration."""
        sql = f"""SELECT rental_id, rental_duration, return_date > due, rental_date < '2022-08-01'
                  FROM ({render_statement("rentals_with_film")}) WHERE return_date IS NOT NULL"""
        training_labels, holdout = defaultdict(list), {}
        for rental_id, duration, is_late, is_training in (
            connect(source_dir).sql(sql).fetchall()
        ):
            if is_training:
                training_labels[duration].append(is_late)
            else:
                holdout[rental_id] = (duration, is_late)
        late_rates = {
            duration: fmean(labels) for duration, labels in training_labels.items()
        }

        rows = collect_sorted_rows(models.late_return_model(spark, source_dir))
        assert [row[:2] for row in rows] == sorted(
            (key, label) for key, (_, label) in holdout.items()
        )
        assert all(0 <= probability <= 1 for *_, probability in rows)
        baseline_mse = fmean(
            (late_rates[duration] - label) ** 2 for duration, label in holdout.values()
        )
        return baseline_mse - fmean(
            (probability - label) ** 2 for _, label, probability in rows
        )

    def test_outperforms_duration_baseline_on_held_out_rentals(self, spark, data_dir):
        assert self.gain_over_duration_alone(spark, str(data_dir / "sf0.1")) > 0.002

    @pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"], indirect=True)
    def test_does_not_overfit_small_datasets(self, spark, folder):
        assert self.gain_over_duration_alone(spark, folder) > -0.005

    def test_held_out_labels_do_not_leak_into_predictions(
        self, spark, awkward_dir, tmp_path
    ):
        rentals_df = ParquetSource(spark, awkward_dir).read(RENTAL)
        is_holdout = rentals_df.rental_date >= instant(models.TRAINING_CUTOFF)
        is_scored = is_holdout & F.isnotnull("return_date")
        return_date = F.when(is_scored, instant(datetime(2200, 1, 1))).otherwise(
            rentals_df.return_date
        )
        modified_rows = (
            rentals_df.withColumn("return_date", return_date).toArrow().to_pylist()
        )
        modified_dir = write_source(
            tmp_path, **(make_edge_case_tables(seed=1) | {"rental": modified_rows})
        )
        original_predictions, modified_predictions = (
            dict(
                collect_sorted_rows(
                    models.late_return_model(spark, source_dir),
                    "rental_id",
                    "probability",
                )
            )
            for source_dir in (awkward_dir, modified_dir)
        )
        assert modified_predictions == pytest.approx(original_predictions)

    @pytest.mark.parametrize(
        ("past_days", "expected"), [([], 0.5), ([9], 1), ([1, 1, 1, 9], 0.25)]
    )
    def test_unseen_duration_falls_back_to_overall_late_rate(
        self, spark, tmp_path, past_days, expected
    ):
        def make_rental(rental_id, inventory_id, rental_date, days):
            timestamps = {
                "rental_date": rental_date,
                "return_date": rental_date + timedelta(days),
            }
            return {"rental_id": rental_id, "inventory_id": inventory_id, **timestamps}

        training_rentals = [
            make_rental(n, 3, datetime(2022, 1, 1), days)
            for n, days in enumerate(past_days)
        ]
        source_dir = write_source(
            tmp_path,
            film=[{"film_id": days, "rental_duration": days} for days in (3, 5)],
            inventory=[{"inventory_id": film, "film_id": film} for film in (3, 5)],
            rental=[*training_rentals, make_rental(99, 5, datetime(2022, 9, 1), 5)],
        )
        assert collect_sorted_rows(models.late_return_model(spark, source_dir)) == [
            (99, False, expected)
        ]


class TestRecommendations:
    PAIR = {"customer_id": "bigint", "film_id": "bigint"}

    def offers(self, spark, model, rentals, stocked_films):
        films_df = create_literal_df(spark, zip(stocked_films), {"film_id": "bigint"})
        return collect_sorted_rows(
            model.recommend(create_literal_df(spark, rentals, self.PAIR), films_df)
        )

    def test_recommends_most_popular_unseen_films(self, cluster_like):
        rng = random.Random(0)
        stocked_films = range(2, 2500)
        rentals = [(rng.randrange(40), int(rng.expovariate(0.1))) for _ in range(600)]
        # Customer -1 has rented all but four stocked films; customer -2 has rented all of them.
        rentals += [(-1, film) for film in stocked_films if film % 600] + [
            (-2, film) for film in stocked_films
        ]

        seen = set(rentals)
        renter_counts = Counter(film for _, film in seen)
        ranked_films = sorted(
            stocked_films, key=lambda film: (-renter_counts[film], film)
        )
        expected = []
        for customer in sorted({customer for customer, _ in seen}):
            unseen = [film for film in ranked_films if (customer, film) not in seen][
                :10
            ]
            expected += [
                (customer, rank, film, renter_counts[film])
                for rank, film in enumerate(unseen, 1)
            ]
        assert (
            self.offers(cluster_like, Recommender(segments=1), rentals, stocked_films)
            == expected
        )

    def test_recommendations_match_customer_segment(self, spark):
        rng = random.Random(0)
        rentals = [
            (customer, customer % 3 * 100 + film)
            for customer in range(600)
            for film in rng.sample(range(30), 8)
        ]
        recommendations = self.offers(
            spark, Recommender(offers=5), rentals, {film for _, film in rentals}
        )
        assert len(recommendations) == 600 * 5
        assert (
            fmean(
                film // 100 == customer % 3 for customer, _, film, _ in recommendations
            )
            > 0.95
        )

    def test_hit_rate_counts_only_returning_customers_who_rented_unseen_films(
        self, spark
    ):
        training_df = create_literal_df(spark, [(1, 10), (2, 10), (3, 10)], self.PAIR)
        holdout_df = create_literal_df(
            spark, [(1, 11), (1, 11), (2, 12), (3, 10), (4, 11)], self.PAIR
        )
        recommendations_df = training_df.selectExpr(
            "customer_id", "1 AS place", "11L AS film_id"
        )
        assert collect_sorted_rows(
            hit_rate(recommendations_df, training_df, holdout_df)
        ) == [(2, 1, 0.5)]

    def test_segment_model_outperforms_popularity_on_held_out_rentals(
        self, spark, medium_dir
    ):
        hit_rates_df = models.recommendation_hit_rates(spark, medium_dir)
        hit_rates = dict(collect_sorted_rows(hit_rates_df, "model", "hit_rate"))
        assert hit_rates["taste_segments"] > 1.5 * hit_rates["popularity"] > 0

    @pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"], indirect=True)
    def test_recommends_stocked_unseen_films_up_to_limit_per_customer(
        self, spark, folder
    ):
        sql = f"""
            WITH seen AS (SELECT customer_id, film_id FROM ({render_statement("rentals_with_film")}))
            SELECT customer_id, list(film_id)
            FROM (SELECT customer_id, film.film_id
                  FROM seen, film JOIN inventory USING (film_id) WHERE deleted IS NULL
                  EXCEPT FROM seen)
            GROUP BY customer_id"""
        eligible = dict(connect(folder).sql(sql).fetchall())
        recommended = defaultdict(set)
        for customer, _, film, _ in collect_sorted_rows(
            models.film_recommendations(spark, folder)
        ):
            assert film in eligible[customer]
            recommended[customer].add(film)
        counts = {customer: len(films) for customer, films in recommended.items()}
        assert counts == {
            customer: min(len(films), 10) for customer, films in eligible.items()
        }
