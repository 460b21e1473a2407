"""Recommend in-stock films to each customer.

Customers are clustered into segments by rental history, using a multinomial mixture model fitted
with hard EM: each iteration reassigns every customer to their maximum-likelihood segment. Each
customer is then recommended the most popular films in their segment that they have not rented.

No step needs a film-film or customer-film cross join. Cost scales linearly with the number of
rentals, and the recommendations are the exact top N under the model.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import number_rows
from starloom.operators.skew import HotKeys, salted_join
from starloom.sources.scratch import materialize

# Smoothing pseudocount per film, split across segments by size, to avoid zero probabilities.
_PRIOR_RENTERS = 4.0
# Candidate positions are generated in chunks of this size to spread long lists across tasks.
_RUN_LENGTH = 1024
# Maximum total row count at which the segment rankings are broadcast.
_SMALL_CHARTS_ROWS = 1_000_000


@dataclass(frozen=True)
class RentalHistory:
    """Rental ``count`` per customer and film, with the hot customer and film keys."""

    pairs: DataFrame
    hot: HotKeys

    @classmethod
    def of(cls, rentals: DataFrame) -> "RentalHistory":
        """Materialize rental counts by ``customer_id`` and ``film_id``, and detect hot keys."""
        pairs = materialize(rentals.groupBy("customer_id", "film_id").count())
        return cls(pairs, HotKeys.find(pairs, "customer_id", "film_id"))

    def joined(self, **lookups: DataFrame) -> DataFrame:
        """Join the pairs to each lookup table, using its keyword name as the join key."""
        df = self.pairs
        for key, lookup in lookups.items():
            df = self.hot.join(df, lookup, key)
        return df


@dataclass(frozen=True)
class Recommender:
    """Segment-based recommender. With one segment it ranks by overall popularity."""

    segments: int = 24
    passes: int = 3
    offers: int = 10

    def recommend(self, rentals: DataFrame, stocked_films: DataFrame) -> DataFrame:
        """Return up to ``offers`` films per customer, with ``place`` and ``segment_renters``.

        ``rentals`` must have ``customer_id`` and ``film_id``; ``stocked_films`` must have one row
        per available ``film_id``.
        """
        history = RentalHistory.of(rentals)
        assignments = self._seed_segments(history)
        for _ in range(self.passes if self.segments > 1 else 0):
            assignments = self._move_to_best_segments(history, assignments)
        candidates = self.candidates(
            assignments, self._charts(history, assignments, stocked_films)
        )
        rank = F.row_number().over(
            Window.partitionBy("customer_id").orderBy("position")
        )
        return (
            candidates.join(history.pairs, ["customer_id", "film_id"], "left_anti")
            .select("customer_id", rank.alias("place"), "film_id", "segment_renters")
            .filter(F.col("place") <= self.offers)
        )

    def candidates(self, assignments: DataFrame, rankings: DataFrame) -> DataFrame:
        """Return each customer's top n + ``offers`` films, allowing for the n already rented."""
        max_position = f"films_seen + {self.offers - 1}"
        chunks = assignments.selectExpr(
            "*", f"explode(sequence(0L, {max_position}, {_RUN_LENGTH}L)) AS start"
        )
        positions_expr = (
            f"sequence(start, least(start + {_RUN_LENGTH - 1}, {max_position}))"
        )
        join_key = F.expr(f"position * {self.segments} + segment").alias("entry")
        candidate_positions = (
            chunks.repartition("customer_id", "start")
            .selectExpr(
                "customer_id", "segment", f"explode({positions_expr}) AS position"
            )
            .select("customer_id", "position", join_key)
        )
        # Every customer joins to the top-ranked entries, so those are always hot keys.
        return salted_join(
            candidate_positions,
            rankings.select(join_key, "film_id", "segment_renters"),
            "entry",
        )

    def _seed_segments(self, history: RentalHistory) -> DataFrame:
        """Initialize segments by each customer's most-rented film, breaking ties by popularity."""
        renter_counts = materialize(
            history.pairs.groupBy("film_id").agg(F.count("*").alias("renters"))
        )
        top_film_expr = "max(struct(count, renters, film_id)).film_id"
        by_customer = history.joined(film_id=renter_counts).groupBy("customer_id")
        return materialize(
            by_customer.agg(
                F.expr(
                    f"int(pmod(xxhash64({top_film_expr}), {self.segments})) AS segment"
                ),
                F.count("*").alias("films_seen"),
            )
        )

    def _renters_by_segment(
        self, history: RentalHistory, assignments: DataFrame
    ) -> DataFrame:
        """Count each film's renters, with one ``in_<k>`` column per segment."""
        count_exprs = (
            F.expr(f"count_if(segment = {k}) AS in_{k}") for k in range(self.segments)
        )
        return (
            history.joined(customer_id=assignments).groupBy("film_id").agg(*count_exprs)
        )

    def _move_to_best_segments(
        self, history: RentalHistory, assignments: DataFrame
    ) -> DataFrame:
        renter_counts = materialize(self._renters_by_segment(history, assignments))
        totals = renter_counts.selectExpr(
            *(f"sum(in_{k})" for k in range(self.segments))
        ).first()
        segment_sizes = [(total or 0) + 1 for total in totals]

        # Exclude a customer's own rentals from their segment, or they would never be reassigned.
        prior = _PRIOR_RENTERS / sum(segment_sizes)
        log_likelihoods = ", ".join(
            f"sum(ln((in_{k} - int(segment = {k})) / {size} + {prior}D))"
            for k, size in enumerate(segment_sizes)
        )
        scored = (
            history.joined(customer_id=assignments, film_id=renter_counts)
            .groupBy("customer_id", "films_seen")
            .agg(F.expr(f"array({log_likelihoods}) AS scores"))
        )
        best_segment_expr = (
            "int(array_position(scores, array_max(scores))) - 1 AS segment"
        )
        return materialize(
            scored.selectExpr("customer_id", best_segment_expr, "films_seen")
        )

    def _charts(
        self, history: RentalHistory, assignments: DataFrame, stocked_films: DataFrame
    ) -> DataFrame:
        """Rank stocked films per segment from ``position`` 0. Overall popularity breaks ties."""
        count_cols = [f"in_{k}" for k in range(self.segments)]
        films = stocked_films.join(
            self._renters_by_segment(history, assignments), "film_id", "left"
        ).fillna(0)
        films = materialize(films)
        entries = films.selectExpr(
            "film_id",
            f"{' + '.join(count_cols)} AS renters",
            f"posexplode(array({', '.join(count_cols)})) AS (segment, segment_renters)",
        )
        order_by = ["segment", F.desc("segment_renters"), F.desc("renters"), "film_id"]
        # Every segment ranks the same number of films, so positions follow from global row numbers.
        film_count = films.count()
        position_expr = f"entry_no - 1 - segment * {film_count}L AS position"
        rankings = number_rows(entries, order_by, "entry_no").selectExpr(
            "segment", position_expr, "film_id", "segment_renters"
        )
        # Without a hint, Spark underestimates the exploded side of the join and broadcasts it.
        can_broadcast = film_count * self.segments <= _SMALL_CHARTS_ROWS
        return rankings.hint("broadcast" if can_broadcast else "merge")


def get_stocked_films(films: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each ``film_id`` in ``films`` that has a non-deleted inventory copy."""
    stocked_ids = inventory.filter("deleted IS NULL").select("film_id").distinct()
    return stocked_ids.join(films, "film_id", "left_semi")


def hit_rate(
    recommendations: DataFrame, train_rentals: DataFrame, test_rentals: DataFrame
) -> DataFrame:
    """Evaluate recommendations built from ``train_rentals`` against the later ``test_rentals``.

    ``customers`` counts returning customers who rented a film they had not rented before, and
    ``hits`` counts those among them who rented at least one recommended film.
    """
    join_keys = ["customer_id", "film_id"]
    train_pairs = train_rentals.select(join_keys).distinct()
    new_pairs = (
        test_rentals.select(join_keys)
        .distinct()
        .join(train_pairs, join_keys, "left_anti")
    )
    customers = (
        new_pairs.join(recommendations, join_keys, "left")
        .groupBy("customer_id")
        .agg(F.expr("count(place) > 0 AS is_hit"))
        .join(train_pairs.select("customer_id").distinct(), "customer_id", "left_semi")
    )
    totals = customers.agg(
        F.count("*").alias("customers"), F.count_if("is_hit").alias("hits")
    )
    return totals.withColumn("hit_rate", F.try_divide("hits", "customers"))
