"""Schemas, parsing and validation for the retailer's CSV files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, get, struct, when

from tallyframe.functions.csv_text import parse_csv_field, split_csv
from tallyframe.functions.numbers import parse_integer, parse_number
from tallyframe.functions.times import ISO_TIME, parse_time
from tallyframe.operators.projection import add_columns_with_barrier
from tallyframe.sources.outcomes import OUTCOME, RECORD, REJECTED, SKIPPED, has_outcome

CSV_FILES = "*.csv"
RAW_FIELDS = "_written_fields"


@dataclass(frozen=True)
class CsvField:
    """A field's header and column name, plus a parser and rejection reason for non-string types."""

    header: str
    name: str
    parse: Callable[[Column], Column] | None = None
    fault: str | None = None


def _retail_fields(date_field: CsvField) -> tuple[CsvField, ...]:
    return (
        CsvField("InvoiceNo", "invoice_no"),
        CsvField("StockCode", "stock_code"),
        CsvField("Description", "description"),
        CsvField(
            "Quantity", "quantity", partial(parse_integer, data_type="int"), "quantity"
        ),
        date_field,
        CsvField("UnitPrice", "unit_price", parse_number, "price"),
        CsvField(
            "CustomerID",
            "customer_id",
            partial(parse_integer, allow_point_zero=True),
            "customer",
        ),
        CsvField("Country", "country"),
    )


# Daily files require valid timestamps. History exports accept any string as the date.
DAY_FIELDS = _retail_fields(
    CsvField(
        "InvoiceDate", "invoice_time", lambda text: parse_time(text, ISO_TIME), "time"
    )
)
HISTORY_FIELDS = _retail_fields(CsvField("InvoiceDate", "invoice_date"))


def is_empty_or_header(fields: Sequence[CsvField]) -> Column:
    """Return whether ``raw_line`` is empty or a header row, at any position in the file."""
    return col("raw_line").isin("", ",".join(field.header for field in fields))


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add the ``RAW_FIELDS`` array column, which is null for lines with malformed quoting."""
    return add_columns_with_barrier(lines, {RAW_FIELDS: split_csv("raw_line")})


def has_expected_field_count(fields: Sequence[CsvField]) -> Column:
    """Return whether the size of ``RAW_FIELDS`` matches the schema's field count."""
    return array_size(RAW_FIELDS).eqNullSafe(len(fields))


def check_lines(lines: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Validate lines, adding the typed columns, an ``outcome`` and any rejection ``reason``.

    The reason is ``fields`` for a wrong field count or malformed quoting. Otherwise it is the
    ``fault`` of the first non-empty field that fails to parse.
    """
    text_columns = []
    typed_columns = {}
    errors = [when(~has_expected_field_count(fields), "fields")]
    for index, field in enumerate(fields):
        text_columns.append(parse_csv_field(get(RAW_FIELDS, index)).alias(field.name))
        text = col("_texts")[field.name]
        typed_columns[field.name] = field.parse(text) if field.parse else text
        if field.parse:
            errors.append(
                when(text.isNotNull() & col(field.name).isNull(), field.fault)
            )
    is_skipped = is_empty_or_header(fields)
    reason = when(~is_skipped, coalesce(*errors))
    outcome = (
        when(is_skipped, SKIPPED).when(reason.isNull(), RECORD).otherwise(REJECTED)
    )
    split_lines = with_raw_fields(lines).withColumn("_texts", struct(*text_columns))
    return add_columns_with_barrier(split_lines, typed_columns).select(
        *lines.columns, *typed_columns, reason.alias("reason"), outcome.alias(OUTCOME)
    )


def read_records(lines: DataFrame, fields: Sequence[CsvField]) -> DataFrame:
    """Return the typed columns of the lines that pass schema validation."""
    records = check_lines(lines, fields).filter(has_outcome(RECORD))
    return records.select(*[field.name for field in fields])
