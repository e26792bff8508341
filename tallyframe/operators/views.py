"""Run SQL queries against temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def query_temp_view(
    df: DataFrame,
    view_name: str,
    query: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``df`` as a temporary view for the rest of the session and run a SQL query on it.

    Bind values through ``parameters`` and ``:name`` markers in the query, so they need no quoting.
    """
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query, args=dict(parameters) if parameters else None)
