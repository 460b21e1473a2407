"""Join helpers for filtering documents without shuffling their text, where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize

# Session config key for the maximum number of rows to broadcast.
BROADCAST_ROWS_SETTING = "spark.starloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its row count is within the limit.

    Assumes narrow rows of a few numeric columns. Larger inputs fall back to a shuffle join.
    """
    materialized_df = materialize(df)
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``. Rows with a null id are kept."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
