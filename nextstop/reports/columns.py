"""Profile every column of a table to verify that no data was lost in a transfer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from nextstop.functions.actions import quoted
from nextstop.operators.metrics import ensure_report_rows


def column_profile(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts for each string or numeric column.

    String columns also report their total character count, and numeric columns their mean.
    """
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(quoted(name)).cast("string").alias("text"),
            lit(dtype == "string").alias("is_text"),
        )
        for name, dtype in df.dtypes
    ]
    # Normalize -0.0, which equals 0.0 numerically but differs when cast to a string.
    normalized_text = expr("if(NOT is_text AND text = '-0.0', '0.0', text)").alias(
        "text"
    )
    value_counts_df = (
        df.select(inline(array(column_structs)))
        .groupBy("column_name", "is_text", normalized_text)
        .count()
    )
    weighted_sum_sql = "sum(count * double(if(is_text, NULL, text)))"
    profile_df = value_counts_df.groupBy("column_name").agg(
        expr("sum(count) AS n_rows"),
        expr("sum(if(text IS NULL, count, 0)) AS n_null"),
        expr("count(text) AS n_distinct"),
        expr("sum(count * length(text)) FILTER (WHERE is_text) AS chars"),
        expr(
            f"{weighted_sum_sql} / sum(count) FILTER (WHERE text IS NOT NULL) AS mean_value"
        ),
    )
    return ensure_report_rows(profile_df, column_name=df.columns).withColumnRenamed(
        "chars", "n_chars"
    )
