"""Scalability tests covering data skew, adaptive query execution (AQE) and physical plans."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starloom.audits.dimensions import group_relabelled_films
from starloom.models.late_returns import FEATURES, LateReturnModel
from starloom.models.recommendations import Recommender, RentalHistory
from starloom.operators.ordering import rank_rows
from starloom.operators.reach import BatchKeyRanges
from starloom.operators.skew import HOT_ROWS_SETTING, NO_HOT_KEYS, HotKeys, salted_join
from starloom.plans.lookups import rentals_with_film, with_film, with_workplace
from starloom.plans.trade import Transactions
from starloom.queries.common import HISTORY, backfill
from starloom.reports.sales import rank_top_films
from starloom.schema.source import INVENTORY, RENTAL, STAFF
from starloom.sources.base import PatchedSource
from starloom.sources.literals import create_literal_df
from starloom.sources.parquet import ParquetSource
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_final_plan, get_physical_plan

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast disabled and skew thresholds scaled to the test data."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "48",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        HOT_ROWS_SETTING: "5000",
    }.items():
        session.conf.set(name, value)
    return session


def create_skewed_df(session, *columns):
    """Create a DataFrame where each given column has the value 1 in a third of the rows."""
    column_exprs = (
        f"if(id % 3 = {n}, 1, id + 2) AS {name}" for n, name in enumerate(columns)
    )
    return session.range(0, NUM_ROWS, numPartitions=30).selectExpr("id", *column_exprs)


def largest_task_share(df):
    partition_sizes = Counter(
        df.select(F.spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class TestHotKeys:
    def test_detects_only_hot_keys(self, shuffling):
        hot_keys = HotKeys.find(create_skewed_df(shuffling, "key"), "key", "id")
        assert hot_keys["key"] == {1: pytest.approx(NUM_ROWS / 3, rel=0.2)}
        assert not hot_keys["id"]

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, cluster_like, how):
        keys = [None, -(2**63), 1, 1, 1, 2, 3, 2**63 - 1] * 5
        events_df = create_literal_df(
            cluster_like, enumerate(keys), {"at": "int", "key": "bigint"}
        )
        versions = [(1, 0), (1, 20), (2, 30), (-(2**63), 10), (4, 0), (None, 0)]
        lookup_df = create_literal_df(
            cluster_like, versions, {"key": "bigint", "since": "int"}
        )
        hot_keys = HotKeys(
            {"key": Counter({1: 900, -(2**63): 50, 3: 50, None: 50, 99: 1})}
        )
        salted_df, unsalted_df = (
            key_stats.join(events_df, lookup_df, "key", how, F.expr("at >= since"))
            for key_stats in (hot_keys, NO_HOT_KEYS)
        )
        assert salted_df.columns == unsalted_df.columns
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df) != []

    def test_salting_fixes_skew_from_identical_rows_that_aqe_misses(self, shuffling):
        events_df = create_skewed_df(shuffling, "key").select("key")
        lookup_df = shuffling.range(NUM_ROWS + 2).toDF("key")
        assert largest_task_share(NO_HOT_KEYS.join(events_df, lookup_df, "key")) > 0.3
        assert largest_task_share(salted_join(events_df, lookup_df, "key")) < 0.08

    def test_rental_film_join_avoids_skew_from_hot_inventory_id(
        self, shuffling, medium_dir
    ):
        rentals_df = create_skewed_df(
            shuffling, "inventory_id", "customer_id", "staff_id"
        ).selectExpr(
            "*", "id AS rental_id", "NULL AS rental_date", "NULL AS return_date"
        )
        inventory_df = shuffling.range(NUM_ROWS + 2).selectExpr(
            "id inventory_id",
            "1 film_id",
            "1 store_id",
            "NULL last_update",
            "NULL deleted",
        )
        tables = {RENTAL.name: rentals_df, INVENTORY.name: inventory_df}
        source = PatchedSource(ParquetSource(shuffling, medium_dir), tables)
        assert largest_task_share(rentals_with_film(source)) < 0.08

    def test_hot_rental_id_propagates_to_inventory_id(self, shuffling):
        payments_df = create_skewed_df(shuffling, "staff_id", "rental_id")
        rentals_df = shuffling.range(100).selectExpr(
            "id AS rental_id", "id AS staff_id", "id + 40 AS inventory_id"
        )
        hot_keys = Transactions.of(payments_df, rentals_df).hot
        keys_by_column = {
            column: list(values) for column, values in hot_keys.rows.items()
        }
        assert keys_by_column == {
            "staff_id": [1],
            "rental_id": [1],
            "inventory_id": [41],
        }

    def test_null_join_keys_from_unmatched_hot_rental_are_salted(self, shuffling):
        rentals_df = shuffling.range(2, NUM_ROWS + 2).selectExpr(
            "id AS rental_id", "id AS staff_id", "id AS inventory_id"
        )
        transactions = Transactions.of(
            create_skewed_df(shuffling, "staff_id", "rental_id"), rentals_df
        )
        payments_df = transactions.with_rented_copy(transactions.payments, "left")
        inventory_df = shuffling.range(NUM_ROWS).toDF("inventory_id")
        assert list(transactions.hot["inventory_id"]) == [None]
        assert (
            largest_task_share(
                transactions.hot.join(payments_df, inventory_df, "inventory_id", "left")
            )
            < 0.12
        )

    def test_detects_all_keys_exceeding_average_partition_size(self, shuffling):
        session = shuffling.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "1300")
        session.conf.set(HOT_ROWS_SETTING, "50")
        df = session.range(0, NUM_ROWS, numPartitions=1).selectExpr(
            "id % 1200 a", "id % 1100 b"
        )
        hot_keys = HotKeys.find(df, "a", "b")
        assert (len(hot_keys["a"]), len(hot_keys["b"])) == (1200, 1100)

    def test_ranking_avoids_skew_from_null_ties(self, shuffling):
        df = create_skewed_df(shuffling, "key").selectExpr(
            "string(nullif(key, 1)) AS key"
        )
        assert largest_task_share(rank_rows(df, "key", "rank")) < 0.08

    def test_connected_components_avoid_skew_from_high_degree_vertex(self, shuffling):
        labels_df = create_skewed_df(shuffling, "film_id").selectExpr(
            "id AS inventory_id", "explode(array(film_id, id + 2)) AS film_id"
        )
        assert largest_task_share(group_relabelled_films(labels_df)) < 0.12

    def test_late_return_scoring_avoids_skew_from_hot_films_and_customers(
        self, shuffling
    ):
        rentals_df = create_skewed_df(shuffling, "film_id", "customer_id").selectExpr(
            "film_id", "customer_id", "DATE '2022-01-01' AS rental_date"
        )
        for feature in FEATURES:
            effects = {
                feature: shuffling.range(NUM_ROWS).selectExpr(
                    f"id {feature}", "0D effect"
                )
            }
            scored_df = LateReturnModel(F.lit(0.5), effects).score(rentals_df)
            assert largest_task_share(scored_df) < 0.15

    def test_recommender_avoids_skew_from_hot_films_customers_and_top_ranks(
        self, shuffling
    ):
        history = RentalHistory.of(
            create_skewed_df(shuffling, "film_id", "customer_id")
        )
        for key in ("film_id", "customer_id"):
            joined_df = history.joined(**{key: shuffling.range(NUM_ROWS).toDF(key)})
            assert largest_task_share(joined_df) < 0.12
        customers_df = shuffling.range(NUM_ROWS).selectExpr(
            "id customer_id", "0 segment", "0L films_seen"
        )
        rankings_df = shuffling.range(99).selectExpr(
            "0 segment", "id position", "id film_id", "1 segment_renters"
        )
        assert (
            largest_task_share(
                Recommender(1, offers=1).candidates(customers_df, rankings_df)
            )
            < 0.15
        )


class TestAdaptiveSplitting:
    """Unsalted joins must produce plans eligible for AQE skew join optimization."""

    def test_aqe_splits_inventory_join_skewed_on_film_id(self, shuffling, medium_dir):
        inventory_df = with_film(
            ParquetSource(shuffling, medium_dir), create_skewed_df(shuffling, "film_id")
        )
        assert "(skew=true) [film_id" in get_final_plan(inventory_df)

    def test_aqe_splits_staff_join_skewed_on_store_id(self, shuffling, medium_dir):
        source = ParquetSource(shuffling, medium_dir)
        staff_df = create_skewed_df(shuffling, "store_id")
        assert "(skew=true) [store_id" in get_final_plan(
            with_workplace(source, staff_df)
        )


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    return backfill(spark, small_dir, HISTORY)


class TestPlans:
    @pytest.mark.parametrize("table", [INVENTORY, STAFF], ids=lambda table: table.name)
    def test_watermark_filter_is_pushed_down(self, spark, small_dir, table):
        plan = get_physical_plan(
            ParquetSource(spark, small_dir).read_changes(table, datetime(2022, 8, 1))
        )
        expected_filter = (
            "Or(GreaterThanOrEqual(last_update,2022-08-01T00:00),"
            "GreaterThanOrEqual(deleted,2022-08-01T00:00))"
        )
        assert f"PushedFilters: [{expected_filter}]" in plan

    def test_payment_facts_prune_unused_columns(self, loaded):
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>", get_physical_plan(loaded.payment_facts)
        )
        assert "rental_id:bigint,inventory_id:bigint" in read_schemas
        assert "date_dim_pk:int,date_actual:date" in read_schemas
        assert not re.search("customer_id|title|last_name", "".join(read_schemas))

    def test_facts_use_only_equi_joins_and_no_python_udfs(self, loaded):
        for facts_df in (loaded.payment_facts, loaded.rental_facts):
            assert not re.search(
                "NestedLoop|Cartesian|Python|SinglePartition",
                get_physical_plan(facts_df),
            )

    @pytest.mark.parametrize("small_batch", [0, 1000])
    def test_sparse_keys_are_pushed_down_as_range_filters(
        self, loaded, monkeypatch, small_batch
    ):
        monkeypatch.setattr("starloom.operators.reach._SMALL_BATCH_ROWS", small_batch)
        # Too many key ranges for a single scan, with the largest gap after the first range.
        keys = [3, 5, None, -(2**63), *range(10**9, 10**9 + 5 * 10**7, 10**6)]
        batch_df = create_literal_df(
            loaded.warehouse.spark, zip(keys), {"rental_id": "bigint"}
        )
        candidates_df = BatchKeyRanges.of(batch_df, "rental_id").narrow(
            loaded.source.read(RENTAL)
        )
        plan = get_physical_plan(candidates_df)
        assert (
            "LessThanOrEqual(rental_id,5)),And(GreaterThanOrEqual(rental_id,1000000000)"
            in plan
        )
        assert ("Broadcast" in plan) == bool(small_batch)
        assert {(3,), (5,)} <= set(collect_sorted_rows(candidates_df, "rental_id"))

    def test_large_rankings_use_sort_merge_join_with_same_recommendations(
        self, spark, monkeypatch
    ):
        rentals_df = spark.range(300).selectExpr(
            "id % 40 customer_id", "id * id % 23 film_id"
        )
        model = Recommender(2, 1, 3)
        stocked_films_df = spark.range(23).toDF("film_id")
        broadcast_rows = collect_sorted_rows(
            model.recommend(rentals_df, stocked_films_df)
        )
        monkeypatch.setattr("starloom.models.recommendations._SMALL_CHARTS_ROWS", 0)
        sort_merge_df = model.recommend(rentals_df, stocked_films_df)
        assert "SortMergeJoin [entry" in get_physical_plan(sort_merge_df, "simple")
        assert collect_sorted_rows(sort_merge_df) == broadcast_rows

    def test_top_films_apply_window_group_limit_before_shuffle(self, loaded):
        plan = get_physical_plan(
            rank_top_films(loaded.payment_facts, loaded.star.copies), "simple"
        )
        assert re.search(r"WindowGroupLimit .* Partial", plan)
