"""Jobs that process the reporters' yearly flight summaries, delivered as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, lit

from tallyframe.jobs.loading import LoadedFiles, load_new_files
from tallyframe.operators.layout import cached
from tallyframe.reports import flights
from tallyframe.sources import flight_json
from tallyframe.sources.inference import infer_json_schema
from tallyframe.sources.landing import open_landing_zone, file_basename
from tallyframe.sources.outcomes import RECORD, has_outcome
from tallyframe.sources.store import open_store
from tallyframe.sources.tables import write_table
from tallyframe.workspace import new_folder


def report_flights(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    *,
    view: str = "flight_records"
) -> dict[str, DataFrame]:
    """Write three reports from a single cached read of the ``YYYY-summary.json`` files.

    The reports are ``yearly_figures``, ``rare_records`` and ``largest_counts``. The valid
    ``records``, with the year from their file name, are also written and registered as a temp view.
    """
    records = _read_yearly_records(spark, location)
    with cached(records):
        tables = {
            "records": records,
            "yearly_figures": flights.yearly_figures(records),
            "rare_records": flights.rare_records(records),
            "largest_counts": flights.top_records_by_count(records),
        }
        stored_tables = open_store(spark, output, "flight-report").publish(tables)
    stored_tables["records"].createOrReplaceTempView(view)
    return stored_tables


def load_flights(
    spark: SparkSession, location: str, output: str | None = None, *, commits: int = 1
) -> LoadedFiles:
    """Load new ``*-summary.json`` files with the declared schema, quarantining invalid lines."""
    landing = open_landing_zone(spark, location, flight_json.SUMMARY_FILES)
    store = open_store(spark, output, "flight-load")
    return load_new_files(landing, store, flight_json.check_lines, commits=commits)


def infer_flight_schema(spark: SparkSession, location: str) -> DataFrame:
    """Return the keys found in the ``*-summary.json`` files and their inferred types."""
    return infer_json_schema(
        open_landing_zone(spark, location, flight_json.SUMMARY_FILES).lines()
    )


def build_flight_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Create the ``flight_counts`` table in ``output`` for use by the named queries.

    It holds the valid records from the ``YYYY-summary.json`` files; use :func:`load_flights` to
    find the invalid lines.
    """
    records = _read_yearly_records(spark, location)
    return write_table(records, output or new_folder(spark, "tables"), "flight_counts")


def _read_yearly_records(spark: SparkSession, location: str) -> DataFrame:
    lines = open_landing_zone(spark, location, flight_json.YEARLY_SUMMARY_FILES).lines()
    records = flight_json.check_lines(lines).filter(has_outcome(RECORD))
    year = left(file_basename(), lit(4)).try_cast("int")
    return records.select(*flight_json.FLIGHT_COLUMNS, year.alias("report_year"))
