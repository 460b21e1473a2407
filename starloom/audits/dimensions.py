"""Audits of how dimensions track changes in their source tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators import scd2
from starloom.operators.components import connected_components
from starloom.operators.skew import salted_join
from starloom.plans.dimensions import Dimension
from starloom.sources.base import Source
from starloom.sources.scratch import materialize

# SCD Type 2 load actions, as predicates on the output of ``scd2.classify_deltas``.
LOAD_ACTIONS = {
    "delta_rows": "true",
    "new_keys": "is_new_key",
    "first_versions": "opens_version AND is_new_key",
    "next_versions": "opens_version AND NOT is_new_key",
    "closed_deleted": "closes_version AND deleted IS NOT NULL",
    "closed_changed": "closes_version AND deleted IS NULL",
    "lookup_misses": "NOT resolved AND (is_new_key OR deleted IS NULL)",
}


def load_actions(source: Source, dimension: Dimension) -> DataFrame:
    """Count source rows and delta rows by action for each load of an SCD Type 2 dimension."""
    states = dimension.states(source)
    spark = states.snapshots.sparkSession
    loads = spark.range(1, states.count + 1, numPartitions=1).selectExpr(
        "int(id) AS load_no"
    )
    row_counts = states.rows().groupBy("load_no").agg(F.count("*").alias("source_rows"))
    deltas = scd2.classify_deltas(
        dimension.no_versions(spark), states.deltas(), dimension.spec(source)
    )
    actions = deltas.groupBy("load_no").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in LOAD_ACTIONS.items()
        )
    )
    return (
        loads.join(row_counts, "load_no", "left")
        .join(actions, "load_no", "left")
        .fillna(0)
    )


def find_inventory_drift(dim_inventory: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find differences between the SCD Type 1 inventory dimension and non-deleted source rows.

    An item is 'missing' if it is only in the source, 'extra' if it is only in the dimension, and
    'stale' if it is in both with different film IDs.
    """
    source_rows = inventory.filter("deleted IS NULL").selectExpr(
        "inventory_id", "film_id AS source_film_id"
    )
    dimension_rows = dim_inventory.selectExpr(
        "inventory_id", "film_id AS dimension_film_id"
    )
    mismatches = source_rows.join(dimension_rows, "inventory_id", "full").filter(
        "NOT source_film_id <=> dimension_film_id"
    )
    finding = (
        F.when(F.isnull("dimension_film_id"), "missing")
        .when(F.isnull("source_film_id"), "extra")
        .otherwise("stale")
    )
    return mismatches.select(
        "inventory_id", finding.alias("finding"), "source_film_id", "dimension_film_id"
    )


def group_relabelled_films(inventory_films: DataFrame) -> DataFrame:
    """Group ``film_id`` values into connected components linked by a shared ``inventory_id``.

    Overwriting an item's film moves its historical revenue to another film in the same group, so
    relabelling does not affect group revenue. The group ID is the smallest film ID in the group.
    """
    # Link each item's films (at most one per state) to its smallest film ID, and count it there.
    edges = materialize(
        inventory_films.select("inventory_id", "film_id")
        .repartition("inventory_id")
        .distinct()
        .withColumn("home", F.min("film_id").over(Window.partitionBy("inventory_id")))
        .groupBy("film_id", "home")
        .count()
    )
    components = connected_components(edges.select("film_id", "home")).toDF(
        "film_id", "component"
    )
    films = materialize(
        edges.groupBy("film_id")
        .agg(F.expr("sum(if(film_id = home, count, 0)) AS copies"))
        .join(components, "film_id", "left")
        .withColumn("component", F.coalesce("component", "film_id"))
    )
    groups = films.groupBy("component").agg(
        F.min("film_id").alias("group_id"),
        F.count("*").alias("film_count"),
        F.sum("copies").alias("copy_count"),
    )
    return salted_join(films, materialize(groups), "component").drop(
        "component", "copies"
    )
