"""Filtering and bucketing for an exact set-similarity join on lines of text.

Each line is treated as a set of words, sorted by ascending frequency. Two similar lines must share
a word within their prefixes (prefix filter), have similar sizes (length filter), and have enough
words remaining after that word (positional filter); see Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008. A 128-bit parity bitmap of the words also gives a lower bound
on their symmetric difference.

Lines are bucketed by prefix word and size class. Buckets grow with the corpus, and their pair
counts grow quadratically. However, similar lines also share two words if the prefix is extended by
one, and three if it is extended by two (Wang, Li and Feng, "Can We Beat the Prefix Filtering?",
2012). An oversized bucket is therefore split on an additional word whenever that at least halves
its pair count. An oversized bucket that cannot be split, such as a bucket of near-duplicates, is
flagged `is_crowded`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    sort_array,
    when,
)

from nextstop.functions.arrays import parity_bitmap
from nextstop.operators.joins import broadcast_if_small
from nextstop.sources.scratch import materialize_with_counts, scratch_table

# Approximate line count above which a bucket is oversized. At this size, comparing a line with all
# the others costs about as much as shuffling it to the sub-buckets of a split.
MAX_BUCKET_LINES = 512

# Oversized buckets are detected from a sample with about this many lines per bucket at the limit.
SAMPLES_PER_BUCKET = 16

# Line sizes below which a bucket may be split on a second and a third word; both are powers of two.
# They limit each line to a few hundred buckets at a threshold of 0.8.
SPLIT_BELOW = (128, 64)

SKETCH_COLUMNS = ("size", "parity_a", "parity_b")


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as the integer ratio `shared / of`, and the filters derived from it.

    An entry's `position` is the number of words skipped in its line to reach the bucket's words.
    `a` and `b` are the column name prefixes of the two entries being compared.
    """

    shared: int
    of: int

    def prefix_length(self, size: Column) -> Column:
        return (size * (self.of - self.shared) / self.of).cast("int") + 1

    def longest_match(self) -> Column:
        """Return the maximum size of a similar line whose first common word is at this entry."""
        return expr(
            f"{self.of + self.shared} * (size - position) div {self.shared} - size"
        )

    def may_be_similar(self, a: str = "", b: str = "other_") -> Column:
        """Apply the length and bitmap filters to two sketches. Never rejects similar lines."""
        numerator = self.shared
        denominator = self.of
        sizes = f"{a}size, {b}size"
        length_filter = (
            f"{denominator} * least({sizes}) >= {numerator} * greatest({sizes})"
        )
        max_scaled_diff = expr(f"{denominator - numerator} * ({a}size + {b}size)")
        return (
            (denominator + numerator) * difference_lower_bound(a, b) <= max_scaled_diff
        ) & expr(length_filter)

    def may_match(self, a: str = "", b: str = "other_") -> Column:
        """Apply the length, bitmap and positional filters to two entries.

        Never rejects similar lines if the entries hold their first common words.
        """
        n_remaining = f"least({a}size - {a}position, {b}size - {b}position)"
        positional_filter = f"{self.of + self.shared} * {n_remaining} >= {self.shared} * ({a}size + {b}size)"
        return self.may_be_similar(a, b) & expr(positional_filter)

    def holds(self) -> Column:
        """Check whether two lines meet the threshold, ignoring duplicate and empty `words`."""
        intersection = "array_intersect(split(words, ' '), split(other_words, ' '))"
        overlap = f"size(array_remove({intersection}, ''))"
        min_scaled_overlap = f"{self.shared}L * (size + other_size)"
        return expr(f"{self.of + self.shared}L * {overlap} >= {min_scaled_overlap}")


def build_line_sketches(
    lines: DataFrame, rule: JaccardThreshold, pivot: int = 0
) -> DataFrame:
    """Replace each line's `tokens` with the `SKETCH_COLUMNS` and the `prefix` used for bucketing.

    Tokens are integers that sort by ascending frequency. Those below `pivot` go into one half of
    the parity bitmap and the rest into the other, so each token is processed only once.
    """
    other_columns = [name for name in lines.columns if name != "tokens"]
    tokens_with_pivot = sort_array(concat("tokens", array(lit(pivot)))).alias("marked")
    pivot_index = array_position("marked", pivot).cast("int")
    halves = lines.select(*other_columns, tokens_with_pivot).select(
        *other_columns,
        F.slice("marked", 1, pivot_index - 1).alias("rare"),
        F.slice("marked", pivot_index + 1, F.size("marked") - pivot_index).alias(
            "common"
        ),
    )
    size = (F.size("rare") + F.size("common")).cast("long")
    extended_prefix_length = rule.prefix_length(size) + len(SPLIT_BELOW)
    return halves.select(
        *other_columns,
        size.alias("size"),
        parity_bitmap("rare").alias("parity_a"),
        parity_bitmap("common").alias("parity_b"),
        F.slice(concat("rare", "common"), 1, extended_prefix_length).alias("prefix"),
    )


def difference_lower_bound(a: str = "", b: str = "other_") -> Column:
    """Return a lower bound on two lines' symmetric difference: each word flips one parity bit."""
    return expr(
        " + ".join(f"bit_count({a}parity_{half} ^ {b}parity_{half})" for half in "ab")
    )


def explode_prefix_tokens(lines: DataFrame, rule: JaccardThreshold) -> DataFrame:
    """Explode sketched lines into one row per `token` and `position` of the unextended prefix."""
    base_prefix = F.slice("prefix", 1, rule.prefix_length(col("size")))
    return lines.select("*", posexplode(base_prefix).alias("position", "token"))


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric DataFrame for a join, broadcasting it if it has few rows."""
    return broadcast_if_small(*materialize_with_counts(df, "line-keys"))


@dataclass(frozen=True)
class LineBuckets:
    """Assigns lines to buckets. `full` lists the oversized buckets of one, two and three words."""

    rule: JaccardThreshold
    full: tuple[DataFrame, ...] = ()

    @classmethod
    def plan(
        cls,
        lines: DataFrame,
        rule: JaccardThreshold,
        bucket_lines: int = MAX_BUCKET_LINES,
    ) -> LineBuckets:
        """Choose which buckets to split from a sample. Similar lines share a bucket regardless."""
        sample_fraction = min(1.0, SAMPLES_PER_BUCKET / bucket_lines)
        sample = scratch_table(
            lines.select("size", "prefix").sample(sample_fraction, seed=0), "line-draws"
        )
        buckets = cls(rule)
        for size_limit in (*SPLIT_BELOW, 0):
            level_entries = buckets._placed(sample).filter(
                f"last - position = {len(buckets.full)}"
            )
            oversized = (
                level_entries.groupBy("bucket")
                .count()
                .filter(col("count") > bucket_lines * sample_fraction)
            )
            oversized, n_oversized = materialize_with_counts(oversized, "full-buckets")
            if not n_oversized:
                break
            members = level_entries.join(
                broadcast_if_small(oversized, n_oversized), "bucket", "left_semi"
            )
            members = members.filter(f"shiftleft(1L, size_class) < {size_limit}")
            split_flags = oversized.join(
                buckets._pairs_if_split(members), "bucket", "left"
            ).selectExpr(
                "bucket",
                "coalesce(2 * n_pairs <= double(count) * (count - 1), false) AS is_split",
            )
            split_flags = broadcast_if_small(
                scratch_table(split_flags, "bucket-splits"), n_oversized
            )
            buckets = cls(rule, (*buckets.full, split_flags))
        return buckets

    def entries(self, lines: DataFrame, id_column: str) -> DataFrame:
        """Return one row per line and bucket, with `id_column` and the `SKETCH_COLUMNS`.

        Adds `bucket`, `position`, `is_crowded` and `previous`, the word before the bucket's first
        word. Any two similar lines have entries in a common bucket that pass `may_match` and do not
        share a previous word.
        """
        output_columns = (
            id_column,
            *SKETCH_COLUMNS,
            "bucket",
            "position",
            "is_crowded",
            "previous",
        )
        bucketed = self._placed(lines)
        # Preserve the column order. Otherwise Spark reorders only one side of a self-join and
        # shuffles the data twice.
        return bucketed.select(
            [column for column in bucketed.columns if column in output_columns]
        )

    def _placed(self, lines: DataFrame) -> DataFrame:
        """Assign lines to buckets by prefix word and size class.

        Each size class spans one power of two to the next. A pair uses the longer line's class.
        """
        max_match_size = greatest("size", self.rule.longest_match())
        # log2 is slow, so compute it once per line, and per entry only above the line's own class.
        lines = lines.withColumn("own_class", log2("size").cast("int"))
        upper_class = when(
            max_match_size >= expr("shiftleft(2L, own_class)"),
            log2(max_match_size).cast("int"),
        )
        size_classes = sequence("own_class", coalesce(upper_class, "own_class"))
        entries = explode_prefix_tokens(lines, self.rule).withColumn(
            "size_class", explode(size_classes)
        )
        initial_columns = {
            # Pack the word and size class into one numeric join key so Spark can use radix sort.
            "bucket": expr("shiftleft(bigint(token), 8) + size_class"),
            "last": col("position"),
            "previous": expr("get(prefix, position - 1)"),
            "prefix": when(col("size") <= SPLIT_BELOW[0], col("prefix")),
            "is_crowded": lit(False),
        }
        entries = entries.withColumns(initial_columns)
        for split_flags in self.full:
            entries = self._split(
                entries.join(split_flags, "bucket", "left"), col("is_split")
            )
            is_crowded = expr("is_crowded OR is_split <=> false")
            entries = entries.withColumn("is_crowded", is_crowded).drop("is_split")
        return entries

    def _split(self, entries: DataFrame, is_split: Column) -> DataFrame:
        """Explode each entry where `is_split` is true into one entry per possible next common word.

        The end of a line counts as a word, so lines with no words left still share a bucket.
        """
        max_skips = self.rule.prefix_length(col("size")) - 1 - col("position")
        n_skipped = explode_outer(when(is_split, sequence(lit(0), max_skips)))
        sub_bucket = "xxhash64(bucket, get(prefix, last + 1 + n_passed))"
        updated_columns = {
            "bucket": expr(f"if(n_passed IS NULL, bucket, {sub_bucket})"),
            "position": expr("position + coalesce(n_passed, 0)"),
            "last": expr("last + coalesce(1 + n_passed, 0)"),
        }
        return (
            entries.withColumn("n_passed", n_skipped)
            .withColumns(updated_columns)
            .drop("n_passed")
        )

    def _pairs_if_split(self, entries: DataFrame) -> DataFrame:
        """Count the ordered pairs (`n_pairs`) that would remain after splitting each `bucket`."""
        split_entries = self._split(
            entries.withColumn("whole", col("bucket")), lit(True)
        )
        sub_bucket_sizes = split_entries.groupBy("whole", "bucket").count()
        n_pairs = expr("sum(double(count) * (count - 1)) AS n_pairs")
        return sub_bucket_sizes.groupBy(col("whole").alias("bucket")).agg(n_pairs)
