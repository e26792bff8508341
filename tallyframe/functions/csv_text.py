"""Split CSV lines into fields and detect malformed lines.

Spark's CSV reader is permissive: it closes unterminated quotes and pads or truncates rows to match
the schema. A load that quarantines malformed lines must detect exactly these cases.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from tallyframe.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_WELL_FORMED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def split_csv(line: ColumnOrName) -> Column:
    """Split a line into raw comma-separated fields, preserving quotes.

    Returns null if a quoted field is unterminated or has characters after its closing quote.
    """
    line = column(line)
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted_fields = when(~line.contains('"'), split(line, ","))
    return unquoted_fields.when(line.rlike(_WELL_FORMED_LINE), fields)


def parse_csv_field(field: ColumnOrName) -> Column:
    """Unquote and unescape a raw CSV field. Empty fields, quoted or not, become null."""
    field = column(field)
    unquoted = substr(field, lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
