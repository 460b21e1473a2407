"""Tests for approximate queries, checked against exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from starloom.audits.sources import JOIN_COLUMNS
from starloom.operators.sketches import find_frequent_values
from starloom.queries.audits import approx_hot_keys
from starloom.queries.reports import (
    approx_customers_by_period,
    approx_rental_length_quantiles,
)
from starloom.queries.statements import render_statement
from tests.support.compare import collect_sorted_rows
from tests.support.tables import connect


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    source_dirs = {
        "large": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return source_dirs[request.param]


def fetch(source_dir, sql):
    return connect(source_dir).sql(sql).fetchall()


def test_approx_distinct_customers_are_within_five_percent(spark, folder):
    customers_by_period = defaultdict(list)
    for customer_id, payment_date in fetch(
        folder, "SELECT customer_id, payment_date FROM payment"
    ):
        labels = {
            "day": f"{payment_date:%F}",
            "month": f"{payment_date:%Y-%m}",
            "year": f"{payment_date:%Y}",
            "all": "all",
        }
        for period in labels.items():
            customers_by_period[period].append(customer_id)
    assert collect_sorted_rows(approx_customers_by_period(spark, folder)) == [
        (*period, len(customers), pytest.approx(len(set(customers)), rel=0.05, abs=2))
        for period, customers in sorted(customers_by_period.items())
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    lengths_by_duration = defaultdict(list)
    sql = f"""SELECT rental_duration, rental_date, return_date
              FROM ({render_statement("rentals_with_film")})"""
    for duration, rental_date, return_date in fetch(folder, sql):
        if return_date and return_date >= rental_date:
            lengths_by_duration[duration].append(
                (return_date - rental_date) // timedelta(seconds=1)
            )

    rows = collect_sorted_rows(approx_rental_length_quantiles(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (d, len(lengths)) for d, lengths in lengths_by_duration.items()
    )
    for duration, row_count, *estimates in rows:
        lengths = sorted(lengths_by_duration[duration])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in lengths
            assert bisect_left(lengths, estimate) <= (quantile + 0.002) * row_count + 1
            assert bisect_right(lengths, estimate) >= (quantile - 0.002) * row_count - 1


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, folder):
    hot_keys = {
        row[:2]: row[2:] for row in collect_sorted_rows(approx_hot_keys(spark, folder))
    }
    allowed_keys = set()
    for table, columns in JOIN_COLUMNS:
        for column in columns:
            values = fetch(folder, f"SELECT {column} FROM {table.name}")
            counts = Counter(value for (value,) in values)
            total = counts.total()
            for value, count in counts.items():
                key = (f"{table.name}.{column}", value)
                if count >= 0.005 * total:
                    allowed_keys.add(key)
                if count >= 0.01 * total or key in hot_keys:
                    assert hot_keys[key] == (
                        pytest.approx(count, abs=0.0025 * total),
                        total,
                    )
    assert hot_keys.keys() <= allowed_keys


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(0, 1_000_000, numPartitions=20).selectExpr(value_expr)
    assert collect_sorted_rows(find_frequent_values(df, ["value"], share=0.01)) == [
        ("value", -1, pytest.approx(10_000, abs=2_500), 1_000_000)
    ]
