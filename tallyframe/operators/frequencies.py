"""Find frequent values and count words."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
)

from tallyframe.functions.columns import column
from tallyframe.functions.text import split_words
from tallyframe.operators.aggregates import count_rows
from tallyframe.operators.rowsets import union_labelled


def frequent_values(
    df: DataFrame, names: Sequence[str], above: float = 0.01
) -> DataFrame:
    """Return the exact set of non-null values whose fraction of all rows exceeds ``above``.

    The output has one row per ``column_name`` and ``value_text``, with its ``line_count`` and
    ``share``.
    """
    counts = {
        name: count_rows(df.filter(column(name).isNotNull()), [name], "_rows").select(
            column(name).cast("string").alias("value_text"),
            col("_rows").alias("line_count"),
        )
        for name in names
    }
    total_rows = count_rows(df).scalar()
    return (
        union_labelled(counts, "column_name")
        .filter(col("line_count") > total_rows * Decimal(str(above)))
        .withColumn("share", col("line_count") / total_rows)
    )


def frequent_candidates(
    df: DataFrame, names: Sequence[str], above: float = 0.01
) -> DataFrame:
    """Approximate :func:`frequent_values` in one pass, using ``1 / above`` counters per column.

    The result may contain false positives but has no false negatives.
    """
    items_df = df.select(*map(column, names)).toDF(
        *[f"c{index}" for index in range(len(names))]
    )
    items_df = items_df.stat.freqItems(items_df.columns, above)
    candidate_structs = [
        struct(
            lit(name).alias("column_name"),
            col(items).cast("array<string>").alias("all"),
        )
        for name, items in zip(names, items_df.columns)
    ]
    return items_df.select(inline(array(*candidate_structs))).select(
        "column_name", explode(array_compact("all")).alias("value_text")
    )


def word_counts(df: DataFrame, text_col: str, owner_col: str) -> DataFrame:
    """Count the lowercased words in a text column.

    For each ``word``, return its ``occurrences``, the ``line_count`` of rows containing it, and the
    number of distinct non-null ``owners`` of those rows. Duplicate (text, owner) pairs are
    tokenized only once.
    """
    texts = count_rows(
        df.filter(column(text_col).isNotNull()), [text_col, owner_col], "_rows"
    )
    texts = texts.withColumn(
        "_all", array_remove(split_words(lower(column(text_col))), "")
    )
    texts = texts.withColumn("_different", array_distinct("_all"))
    # Explode all tokens to count occurrences, followed by the distinct tokens to count rows.
    words = texts.select(
        column(owner_col).alias("owner"),
        "_rows",
        size("_all").alias("length"),
        posexplode(concat("_all", "_different")).alias("place", "word"),
    )
    is_occurrence = col("place") < col("length")
    counts_by_owner = words.groupBy("word", "owner").agg(
        F.sum(when(is_occurrence, col("_rows"))).alias("occurrences"),
        F.sum(when(~is_occurrence, col("_rows"))).alias("line_count"),
    )
    return counts_by_owner.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("line_count").alias("line_count"),
        count("owner").alias("owners"),
    )
