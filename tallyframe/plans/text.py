"""Text-processing queries on product descriptions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions import text
from tallyframe.functions.retail import COLORS
from tallyframe.operators.filters import filter_rows
from tallyframe.operators.frequencies import word_counts
from tallyframe.plans.sql_fragments import FIRST_COLOR
from tallyframe.sources.tables import read_table

# Matches a number with an optional pack or model prefix and an optional inch or percent suffix.
SIZE_PATTERN = '(X |NO[.])?([0-9]+)(["%])?'
SIZE_GROUPS = {"first_match": 0, "marker": 1, "number_text": 2, "unit": 3}


def _lower_sql(value: str) -> str:
    """Build SQL to lowercase ``value``, expanding the dotted I that DuckDB maps one-to-one."""
    return f"lower(replace({value}, 'İ', 'i' || chr(775)))"


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "day_lines").select("line_id", "description")


def description_case_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert descriptions to lower, upper and title case.

    Title case splits words on spaces only, so ``TWO-TONE JUG`` becomes ``Two-tone Jug``.
    """
    return _descriptions(spark, data_dir).select(
        "line_id", *text.case_variants("description")
    )


DESCRIPTION_CASE_FORMS_SQL = f"""
SELECT line_id, {_lower_sql("description")} AS lower_text,
    upper(replace(lower_text, 'ß', 'SS')) AS upper_text,
    array_to_string(list_transform(string_split(description, ' '),
        lambda word: if(word[1] = 'ß', 'Ss', upper(word[1])) || {_lower_sql("word[2:]")}), ' ')
        AS title_text
FROM day_lines
"""


def description_trim_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed variants of each description and variants padded to widths 3 and 10.

    Tabs and non-breaking spaces aren't trimmed. Text longer than the target width is truncated.
    """
    return _descriptions(spark, data_dir).select(
        "line_id",
        *text.trim_variants("description"),
        text.pad_or_truncate("description", 3, align="right").alias("left_padded"),
        text.pad_or_truncate("description", 10, align="left").alias("right_padded"),
    )


DESCRIPTION_TRIM_PAD_SQL = """
SELECT line_id, ltrim(description, ' ') AS left_trimmed, rtrim(description, ' ') AS right_trimmed,
    trim(description, ' ') AS trimmed, lpad(description, 3, ' ') AS left_padded,
    rpad(description, 10, ' ') AS right_padded
FROM day_lines
"""


def color_mask_and_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = COLORS,
    mask: str = "COLOR",
) -> DataFrame:
    """Mask all color names in each description and extract the first one.

    Masking makes a product's color variants comparable. Matching is case-sensitive and includes
    substrings of longer words. ``first_color`` is an empty string if nothing matches.
    """
    return _descriptions(spark, data_dir).select(
        "line_id",
        text.mask_keywords("description", keywords, mask).alias("color_clean"),
        text.extract_first_keyword("description", keywords).alias("first_color"),
    )


COLOR_MASK_AND_EXTRACT_SQL = f"""
SELECT line_id,
    regexp_replace(description, 'BLACK|WHITE|RED|GREEN|BLUE', 'COLOR', 'g') AS color_clean,
    {FIRST_COLOR} AS first_color
FROM day_lines
"""


def description_character_map(
    spark: SparkSession,
    data_dir: str,
    *,
    characters: str = "LEET",
    replacements: str = "1337",
) -> DataFrame:
    """Translate individual characters in each description.

    ``characters`` are mapped to ``replacements`` by position. Matching is case-sensitive.
    """
    mapped = text.translate_characters("description", characters, replacements)
    return _descriptions(spark, data_dir).withColumn("mapped", mapped)


DESCRIPTION_CHARACTER_MAP_SQL = """
SELECT line_id, description, translate(description, 'LET', '137') AS mapped FROM day_lines
"""


def black_or_white_lines(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = ("BLACK", "WHITE")
) -> DataFrame:
    """Return lines whose description contains a keyword, with each keyword's first position.

    Positions are 1-based character offsets; 0 means the keyword was not found.
    """
    lines = filter_rows(
        _descriptions(spark, data_dir), text.contains_any("description", keywords)
    )
    return lines.select("*", *text.keyword_positions("description", keywords))


BLACK_OR_WHITE_LINES_SQL = """
SELECT line_id, description, instr(description, 'BLACK')::INT AS black_at,
    instr(description, 'WHITE')::INT AS white_at
FROM day_lines WHERE black_at > 0 OR white_at > 0
"""


def color_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Sequence[str] = COLORS,
    keep: str = "is_white OR is_red",
) -> DataFrame:
    """Add a boolean flag per color keyword and filter by ``keep`` (white or red by default).

    Keywords are uppercased and matched as substrings. ``keep`` is a SQL predicate on the flag
    columns, which are named ``is_<keyword>``.
    """
    flags = text.keyword_flags("description", keywords)
    return filter_rows(_descriptions(spark, data_dir).select("*", *flags), keep)


COLOR_FLAGS_SQL = """
SELECT line_id, description, description LIKE '%BLACK%' AS is_black,
    description LIKE '%WHITE%' AS is_white, description LIKE '%RED%' AS is_red,
    description LIKE '%GREEN%' AS is_green, description LIKE '%BLUE%' AS is_blue
FROM day_lines WHERE is_white OR is_red
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, lines and products for each word in the sales history's descriptions.

    Descriptions are lowercased and split on spaces only. ``occurrences`` includes repeats within
    a line, while ``line_count`` counts each line once.
    """
    counts = word_counts(
        read_table(spark, data_dir, "invoice_lines"), "description", "stock_code"
    )
    return counts.withColumnRenamed("owners", "products")


WORD_FREQUENCIES_SQL = f"""
WITH words AS (
    SELECT line, stock_code, unnest(string_split({_lower_sql("description")}, ' ')) AS word
    FROM (SELECT *, row_number() OVER () AS line FROM invoice_lines)
)
SELECT word, count(*) AS occurrences, count(DISTINCT line) AS line_count,
    count(DISTINCT stock_code) AS products
FROM words WHERE word <> '' GROUP BY word
"""


def description_pattern_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = SIZE_PATTERN,
    groups: Mapping[str, int] = SIZE_GROUPS,
    listed_group: int = 2,
    replacement: str = "$1#$3",
) -> DataFrame:
    """Extract and mask sizes and pack numbers in descriptions using a regular expression.

    ``groups`` maps output columns to capture groups of the first match. ``numbers`` collects
    ``listed_group`` from all matches, and ``masked`` has all matches replaced. Nulls propagate.
    """
    return _descriptions(spark, data_dir).select(
        "line_id",
        *[
            text.extract_first_match("description", pattern, group).alias(name)
            for name, group in groups.items()
        ],
        text.extract_all_matches("description", pattern, listed_group).alias("numbers"),
        text.replace_matches("description", pattern, replacement).alias("masked"),
    )


_SIZE_GROUPS_SQL = ", ".join(
    f"regexp_extract(description, '{SIZE_PATTERN}', {group}) AS {name}"
    for name, group in SIZE_GROUPS.items()
)
DESCRIPTION_PATTERN_GROUPS_SQL = rf"""
SELECT line_id, {_SIZE_GROUPS_SQL}, regexp_extract_all(description, '{SIZE_PATTERN}', 2) AS numbers,
    regexp_replace(description, '{SIZE_PATTERN}', '\1#\3', 'g') AS masked
FROM day_lines
"""
