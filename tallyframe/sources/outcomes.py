"""Values of the ``outcome`` column, which records the parse status of each input line."""

from pyspark.sql import Column
from pyspark.sql.functions import col

OUTCOME = "outcome"

RECORD = "record"
REJECTED = "rejected"
SKIPPED = "skipped"


def has_outcome(outcome: str) -> Column:
    """Match lines by outcome: ``RECORD``, ``REJECTED`` (malformed) or ``SKIPPED`` (no data)."""
    return col(OUTCOME) == outcome
