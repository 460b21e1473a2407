"""Lookup joins that enrich source rows with film or store location attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import salted_join
from starloom.schema.source import ADDRESS, CITY, FILM, INVENTORY, RENTAL, STORE
from starloom.sources.base import Source

FILM_ATTRIBUTES = ("title", "rental_duration", "rental_rate", "length", "rating")


def with_film(source: Source, copies: DataFrame) -> DataFrame:
    """Left join film attributes onto inventory rows, flagging matches as ``resolved``."""
    films_df = source.read(FILM).selectExpr(
        "film_id", *FILM_ATTRIBUTES, "true AS resolved"
    )
    return _left_join_lookup(copies, films_df, "film_id")


def with_workplace(source: Source, staff_df: DataFrame) -> DataFrame:
    """Left join the store's address and city onto staff rows, flagging matches as ``resolved``.

    If a store, address or city lookup fails, earlier values are kept and later ones are null. The
    joins start from the smaller store table, so staff rows are shuffled only once.
    """
    cities_df = source.read(CITY).selectExpr(
        "city_id", "city AS city_name", "true AS resolved"
    )
    store_locations_df = (
        source.read(STORE)
        .join(source.read(ADDRESS), "address_id", "left")
        .join(cities_df, "city_id", "left")
    )
    return _left_join_lookup(staff_df, store_locations_df, "store_id")


def rentals_with_film(source: Source) -> DataFrame:
    """Inner join rentals to inventory and films, adding the store and the film's rental terms."""
    films_df = source.read(FILM).select(
        "film_id", "rental_duration", "replacement_cost"
    )
    inventory_df = (
        source.read(INVENTORY).drop("last_update", "deleted").join(films_df, "film_id")
    )
    return salted_join(source.read(RENTAL), inventory_df, "inventory_id")


def _left_join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    return df.join(lookup_df, join_key, "left").withColumn(
        "resolved", F.isnotnull("resolved")
    )
