"""Parsers for the text input formats: ``u,v`` edge lines and single-integer item lines.

A valid integer consists of ASCII digits with an optional sign, may be surrounded by spaces or tabs, and
fits in 64 bits. Quotes have no special meaning, which is why Spark's CSV reader is not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    raise_error,
    struct,
    substring_index,
    when,
)

INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]++[ \t]*+\z"
BLANK_PATTERN = r"\A[ \t]*+\z"
# Error codes for malformed edge lines. The first matching code applies.
EDGE_PROBLEMS = ("blank", "short", "not_integer", "overflow")


def parse_integer(text: Column) -> Column:
    """Parse the text as a BIGINT, returning null if it is not exactly one 64-bit integer."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def _with_parsed_columns(lines: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator expression, so that downstream filters do not each repeat the parsing."""
    fields = (column.alias(name) for name, column in columns.items())
    return lines.select("*", inline(array(struct(*fields))))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``u``, ``v`` and ``problem``. Fields after the second are ignored.

    ``problem`` is null for a valid line, and otherwise one of ``EDGE_PROBLEMS``.
    """
    line = col("line")
    has_comma = line.contains(",")
    u_text = substring_index(line, ",", 1)
    v_text = substring_index(substring_index(line, ",", 2), ",", -1)
    parsed_df = _with_parsed_columns(
        lines, u=parse_integer(u_text), v=when(has_comma, parse_integer(v_text))
    )
    error_code = (
        when(col("u").isNotNull() & col("v").isNotNull(), None)
        .when(line.rlike(BLANK_PATTERN), "blank")
        .when(~has_comma, "short")
        .when(u_text.rlike(INTEGER_PATTERN) & v_text.rlike(INTEGER_PATTERN), "overflow")
        .otherwise("not_integer")
    )
    return parsed_df.withColumn("problem", error_code)


def parse_item_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the ``line`` column, adding ``item``. A malformed line yields null, or fails the job if ``strict``."""
    parsed_df = _with_parsed_columns(lines, item=parse_integer(col("line")))
    if not strict:
        return parsed_df
    return assert_condition(
        parsed_df,
        col("item").isNotNull(),
        format_string("malformed item line '%s'", "line"),
    )


def assert_condition(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Fail the job if a row violates the condition. The check is a filter, so column pruning cannot remove it."""
    return df.filter(when(condition, True).otherwise(raise_error(message)))
