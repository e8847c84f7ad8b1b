"""Quality filtering by weak supervision: rules vote, and a label model estimates their accuracy.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's confusion
matrix without labelled data (Dawid and Skene, 1979). Documents are filtered on their posterior
probability of being good, so a single unreliable rule cannot reject a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, get, lit, when

from nextstop.llm.batches import (
    is_first_occurrence,
    offsets_to_row_indices,
    factorize_pairs,
    row_sums,
    split_lines,
    split_words,
    make_struct_array,
    with_text_fields,
)
from nextstop.sources.scratch import scratch_table

BAD, ABSTAIN, GOOD = 0, 1, 2

# Fitting collects one count per vote pattern to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12

MAX_ITERATIONS = 500
TOLERANCE = 1e-9

# Pseudo-counts of (bad, abstain, good) votes for bad and for good documents. The prior assumes that
# rules are better than chance, and dominates when the corpus provides little evidence.
PRIOR_VOTES = np.array([[1.0, 1.0, 0.25], [0.25, 1.0, 1.0]])

# Common stop words in English, German, French and Spanish.
STOP_WORDS = (
    "a and are as be by for from have in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los para por se una y"
).split()

SYMBOL_PATTERN = r"[#*$%&|<>]"
PLAIN_WORD_PATTERN = (
    r"""^[\p{Ps}\p{Pi}"'¿¡]?\pL[\pL\pM'’-]*[\p{Pe}\p{Pf}"]?[.,;:!?]?$"""
)
SENTENCE_END_PATTERN = r"""[\pL\pN\p{Pe}][.!?。…][\p{Pe}\p{Pf}"']?\s*$"""

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_plain_words",
    "n_upper_words",
    "n_stop_words",
    "n_lines",
    "n_sentence_lines",
)

TOO_SHORT_OR_REPETITIVE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class QualityRule(NamedTuple):
    """A pair of SQL predicates over the metric columns. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    QualityRule(
        "stop_words", "n_stop_words < 0.06 * n_words", "n_stop_words > 0.12 * n_words"
    ),
    QualityRule("capitals", "n_upper_words > 0.3 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    QualityRule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule(
        "vocabulary", "n_distinct_words < least(0.5 * n_words, 3 * sqrt(n_words))"
    ),
    QualityRule(
        "sentences",
        "n_sentence_lines < 0.3 * n_lines",
        "n_sentence_lines > 0.9 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors `shares[label]` and likelihoods `votes[rule, label, vote]`; label 1 is good."""

    rules: Sequence[QualityRule]
    shares: np.ndarray
    votes: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        joint = self.votes * self.shares[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 1, BAD] + joint[:, 0, GOOD]
        return dict(
            zip(
                [rule.name for rule in self.rules],
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of being good and the log-likelihood ratio per rule and vote."""
        prior = float(np.log(self.shares[1] / self.shares[0]))
        return prior, np.log(self.votes[:, 1] / self.votes[:, 0])

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its metric columns."""
        prior, weights = self.evidence()
        terms = [
            get(lit(rule_weights), rule.vote())
            for rule, rule_weights in zip(self.rules, weights.tolist())
        ]
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Fit a label model on all rows and return each row's `doc_id`, metrics and verdict.

    Null and empty texts have all-zero metrics and are rejected; long texts are not truncated.
    Duplicate rows and rows with a null `doc_id` are included in both the fit and the output. Other
    columns are ignored. Empty input produces empty output.
    """
    metrics_df = with_quality_metrics(docs.select("doc_id", "text")).drop("text")
    metrics_df = scratch_table(metrics_df, "measures")
    return with_quality_verdict(
        metrics_df, fit_label_model(metrics_df, rules), min_probability
    )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the `METRIC_COLUMNS`. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by any trigram that occurs more than once in the text.
    """
    return with_text_fields(
        docs, _compute_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )


def with_quality_verdict(
    metrics_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add `base_failed`, `p_good` and `kept`.

    Texts that have fewer than 50 words or are mostly repetition are rejected regardless of votes.
    """
    scored_df = metrics_df.withColumns(
        {"base_failed": expr(TOO_SHORT_OR_REPETITIVE), "p_good": model.probability()}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def fit_label_model(
    metrics_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    """Fit the label model on all rows, using the count per vote pattern as a sufficient statistic."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    vote_cols = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    *vote_arrays, counts = map(
        np.asarray, metrics_df.groupBy(vote_cols).count().toArrow().columns
    )
    one_hot_votes = np.eye(3)[np.column_stack(vote_arrays)]

    # Initialize with a soft all-rules-must-pass filter: each BAD vote halves the probability.
    p_good = 0.5 ** one_hot_votes[:, :, BAD].sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        expected_counts = counts[:, None] * np.column_stack([1 - p_good, p_good])
        vote_counts = (
            np.einsum("pl,prv->rlv", expected_counts, one_hot_votes) + PRIOR_VOTES
        )
        class_counts = expected_counts.sum(axis=0) + 1
        model = LabelModel(
            rules,
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prior, weights = model.evidence()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior - np.einsum("prv,rv->p", one_hot_votes, weights))
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < TOLERANCE:
            break
    return model


def _compute_metrics(texts: pa.StringArray) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)
    # Scope the codes to each text so that duplicates are never matched across texts.
    word_codes = factorize_pairs(offsets_to_row_indices(words.bounds), words.codes)
    line_codes = factorize_pairs(offsets_to_row_indices(lines.bounds), lines.codes)
    trigram_codes = factorize_pairs(
        factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_codes)[trigram_codes] > 1)
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True

    vocab = words.distinct
    word_lengths = pc.utf8_length(vocab)
    return make_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=words.total(word_lengths),
        n_symbols=words.total(pc.count_substring_regex(vocab, SYMBOL_PATTERN)),
        n_dup_lines=row_sums(~is_first_occurrence(line_codes), lines.bounds),
        n_repeat_words=row_sums(is_repeated, words.bounds),
        n_distinct_words=row_sums(is_first_occurrence(word_codes), words.bounds),
        n_plain_words=words.total(pc.match_substring_regex(vocab, PLAIN_WORD_PATTERN)),
        n_upper_words=words.total(
            pc.and_(pc.utf8_is_upper(vocab), pc.greater(word_lengths, 1))
        ),
        n_stop_words=words.total(pc.is_in(pc.utf8_lower(vocab), pa.array(STOP_WORDS))),
        n_lines=np.diff(lines.bounds),
        n_sentence_lines=lines.total(
            pc.match_substring_regex(lines.distinct, SENTENCE_END_PATTERN)
        ),
    )
