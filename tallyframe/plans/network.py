"""Graph queries on the flight routes between countries."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.graphs import shortest_path_lengths, page_rank
from tallyframe.reports.flights import HUB, route_edges
from tallyframe.sources.tables import read_table


def flight_hops(spark: SparkSession, data_dir: str, *, hub: str = HUB) -> DataFrame:
    """Return the minimum number of hops from the hub to each country, or null if unreachable.

    Each route with a flight in any year is a directed edge. The search runs until it reaches no
    new countries.
    """
    edges = route_edges(read_table(spark, data_dir, "flight_counts"))
    return shortest_path_lengths(edges, hub).withColumnRenamed("node", "country")


FLIGHT_HOPS_SQL = """
WITH RECURSIVE legs AS (
    SELECT DISTINCT origin_country_name AS origin, dest_country_name AS destination
    FROM flight_counts WHERE flight_count > 0 AND origin IS NOT NULL AND destination IS NOT NULL
), countries AS (
    SELECT DISTINCT unnest([origin, destination]) AS country FROM legs
), journeys AS (
    SELECT 'United States' AS country, 0 AS hops
    UNION
    SELECT destination, hops + 1 FROM journeys JOIN legs ON origin = country
    WHERE hops < (SELECT count(*) FROM countries)
)
SELECT country, min(hops) AS hops FROM countries LEFT JOIN journeys USING (country) GROUP BY country
"""


def flight_country_importance(
    spark: SparkSession, data_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Compute each country's PageRank in the route graph.

    Edges are weighted by flight count, and domestic flights are excluded. A country scores high if
    its inbound flights come from other high-scoring countries. The scores sum to 1.
    """
    edges = route_edges(read_table(spark, data_dir, "flight_counts")).filter(
        "source <> target"
    )
    return page_rank(edges, damping).withColumnRenamed("node", "country")
