"""Select model features and label-encode the string columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
)

from nextstop.functions.actions import is_test, is_train
from nextstop.operators.joins import broadcast_if_small, lookup_join
from nextstop.operators.ordering import annotate_groups, row_position
from nextstop.schemas import MISSING_TEXT
from nextstop.sources.scratch import materialize

# Labels, identifiers and any column that reveals a candidate's position, which leaks its label.
NON_FEATURE_COLUMNS = frozenset(
    {
        "target",
        "expect_time",
        "gap_seconds",
        "id",
        "line_id",
        "last_line_id",
        "seq",
        "fold",
        "file_path",
        "line_no",
        "dataset",
        "file_date",
        "wave_index",
        "wave_key",
        "tracking_id",
        "shop_id",
        "courier_wave_start_lng",
        "courier_wave_start_lat",
    }
)


def select_features(
    df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return all columns not in `exclude`, so new lookup columns become features by default."""
    return [name for name in df.columns if name not in exclude]


def text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def category(col_name: str) -> Column:
    """Return a string column with nulls replaced by `MISSING_TEXT`, a category of its own."""
    return coalesce(col(col_name), lit(MISSING_TEXT))


class Vocabulary:
    """A label-encoding lookup table with columns `feature`, `category` and `code`.

    A category's code is its zero-based rank among the feature's categories in code point order.
    The table stays distributed because area and shop id cardinality grows with the data.
    """

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Vocabulary:
        """Build a vocabulary for `features`, with `n_train` and `n_test` counts per category."""
        pairs = array(*[struct(lit(name), category(name)) for name in features])
        exploded_pairs = inline(
            pairs.cast("array<struct<feature: string, category: string>>")
        )
        counts = (
            df.select("dataset", exploded_pairs)
            .groupBy("feature", "category")
            .agg(
                count_if(is_train()).alias("n_train"),
                count_if(is_test()).alias("n_test"),
            )
        )
        ranked = annotate_groups(counts, ["feature"], ["category"], rank=row_position())
        code = (col("rank") - 1).alias("code")
        return cls(
            materialize(ranked.select("feature", "category", code, "n_train", "n_test"))
        )

    def encode(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace string columns with their codes. Unseen categories become null."""
        for feature in features:
            df = self.encode_column(df, feature, feature)
        return df

    def encode_column(self, df: DataFrame, col_name: str, feature: str) -> DataFrame:
        """Encode the string column `col_name` using the codes of `feature`."""
        codes = self.entries.filter(col("feature") == feature).select(
            col("category").alias(col_name), col("code").alias("_code")
        )
        codes = broadcast_if_small(codes, *self._sizes.get(feature, (0, 0)))
        encoded = lookup_join(
            df.withColumn(col_name, category(col_name)), codes, [col_name]
        )
        return encoded.withColumn(col_name, col("_code")).drop("_code")

    @cached_property
    def _sizes(self) -> dict[str, tuple[int, int]]:
        """Map each feature to its number of categories and their total size in bytes."""
        sizes = self.entries.groupBy("feature").agg(
            count("*"), F.sum(octet_length("category"))
        )
        return {
            feature: (n_rows, n_bytes) for feature, n_rows, n_bytes in sizes.collect()
        }


def label_encode(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Label-encode the string columns in `features` with a vocabulary fitted on all of `df`."""
    df, string_cols = materialize(df), text_columns(df, features)
    return Vocabulary.fit(df, string_cols).encode(df, string_cols)
