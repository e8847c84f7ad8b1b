"""Mine collocations (frequent phrases whose parts rarely occur separately), ranked per language.

A phrase with count `a` is split into left and right parts with counts `l` and `r`. Each split
scores a² / (l · r), scaled so that the score is 1,000,000 when the parts only occur together.
A phrase's score is the minimum over its splits.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    split,
    xxhash64,
)

from nextstop.llm.frequent_phrases import N_SHARDS, count_frequent_phrases
from nextstop.operators.joins import broadcast_if_small, lookup_join
from nextstop.sources.scratch import scratch_result

# Maximum phrases per language to rank in one task. The limit is raised for a large `n_best`.
RANKED_PER_TASK = 100_000

# Integer arithmetic on 38-digit decimals, which is safe for counts up to 10^16.
_SCORE_SQL = "1000000 * CAST(a AS decimal(19)) * a DIV (CAST(l AS decimal(19)) * r)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    nested_percent: int = 50,
    n_best: int = 2000,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Return the top `n_best` collocations for each language.

    `docs` must have `lang` and `text` columns. The result has `lang`, `rank`, `phrase`, `a`, `l`,
    `r`, `n` (the language's total word count) and `score`.

    Candidates have 2 to `max_words` words and occur at least `min_count` times. A candidate is
    dropped if a longer candidate containing it has at least `nested_percent` percent of its count.
    Ties between splits go to the first split. Ties in score are broken by descending count, then
    by the phrase's byte order.

    A null `lang` is treated as `und` and a null text as empty. Long texts are not truncated,
    duplicate rows are counted each time, and other columns are ignored. A language with no
    candidates produces no rows, and empty input gives empty output.
    """
    if max_words < 2 or n_best < 1:
        raise ValueError("max_words must be at least 2, and n_best at least 1")
    counts = count_frequent_phrases(docs, min_count, max_words, n_shards)
    scored_df = scratch_result(
        partial(score_phrases, counts, nested_percent), "collocations"
    )
    totals_df = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    n_languages, n_bytes = totals_df.agg(
        count("*"), F.sum(octet_length("lang"))
    ).first()
    totals_df = broadcast_if_small(totals_df, n_languages, n_bytes or 0)
    top_df = _top_n_per_language(scored_df, n_best).join(totals_df, "lang")
    return top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def score_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Score non-nested frequent phrases, returning `lang`, `phrase`, `a`, `l`, `r` and `score`.

    Every part of a frequent phrase is also frequent, so it is present in `counts`. A phrase inside
    a longer one is also a prefix or suffix of a phrase at least as frequent as the longer one, so
    checking two-way splits finds every nested phrase.
    """
    n_words = size(split("phrase", " "))
    candidates_df = counts.select(
        "lang", "phrase", col("count").alias("a"), n_words.alias("size")
    )
    splits_df = candidates_df.filter("size > 1").selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    )
    parts_sql = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - size))"
    parts_df = splits_df.selectExpr(
        "lang", "phrase", "a", "cut", f"posexplode({parts_sql}) AS (side, part)"
    )

    part_counts_df = lookup_join(
        parts_df, counts.withColumnRenamed("phrase", "part"), ["lang", "part"], "inner"
    )
    enclosing_counts_df = parts_df.filter("contains(part, ' ')").selectExpr(
        "lang", "part AS phrase", "a AS around"
    )
    combined_df = part_counts_df.drop("part").unionByName(
        enclosing_counts_df, allowMissingColumns=True
    )
    # A phrase has few parts but any number of enclosing phrases, so reduce those to their max count.
    per_split_df = combined_df.groupBy("lang", "phrase", "cut").agg(
        F.max("a").alias("a"),
        expr("max(count) FILTER (WHERE side = 0) AS l"),
        expr("max(count) FILTER (WHERE side = 1) AS r"),
        F.max("around").alias("around"),
    )
    min_score_split = expr(
        f"min(struct({_SCORE_SQL} AS score, cut, a, l, r)) FILTER (WHERE cut > 0)"
    )
    per_phrase_df = per_split_df.groupBy("lang", "phrase").agg(
        min_score_split.alias("weakest"), F.max("around").alias("around")
    )
    non_nested_df = per_phrase_df.filter(
        f"around IS NULL OR 100 * around < {nested_percent} * weakest.a"
    )
    return non_nested_df.select(
        "lang", "phrase", "weakest.a", "weakest.l", "weakest.r", "weakest.score"
    )


def _top_n_per_language(scored_df: DataFrame, n_best: int) -> DataFrame:
    """Return the top `n_best` rows per language of a materialized DataFrame, with their `rank`.

    Rows are ranked in rounds over progressively fewer hash buckets to bound the partition size.
    """
    sort_order = (desc("score"), desc("a"), "phrase")
    bucket_size = max(RANKED_PER_TASK, 4 * n_best)
    n_buckets = scored_df.count() / bucket_size
    while True:
        n_buckets = max(1, math.ceil(n_buckets))
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(n_buckets)))
        ranked_df = scored_df.withColumn(
            "rank", row_number().over(window.orderBy(*sort_order)).cast("long")
        )
        scored_df = ranked_df.filter(col("rank") <= n_best)
        if n_buckets == 1:
            return scored_df
        n_buckets *= n_best / bucket_size
