"""Helpers for inspecting Spark query plans."""

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as a string.

    ``explain`` only prints the plan, and capturing stdout is not thread-safe.
    """
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final plan chosen by adaptive query execution (AQE)."""
    df.toArrow()
    return get_physical_plan(df, "simple").partition("== Initial Plan ==")[0]
