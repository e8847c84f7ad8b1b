import random
import re
from fractions import Fraction

import pytest
import xxhash

from nextstop.llm import line_dedup, queries
from nextstop.llm.line_buckets import JaccardThreshold
from nextstop.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    generate_small_vocab_lines,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, get_query_plan

PAIR_COLUMNS = ["words", "size", "other_words", "other_size"]


def reference_dedup(rows, threshold):
    """Deduplicate by brute force, comparing each line with every earlier line."""

    def sort_key(row):
        signed_hash = (xxhash.xxh64_intdigest(row[1] or "", 42) + 2**63) % 2**64
        return row[0] is None, row[0], signed_hash

    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        retained_lines = []
        n_seen_before = len(seen)
        lines = (text or "").split("\n")
        for line in lines:
            words = set(re.findall("[^ \t-\r]+", line.lower()))
            if not any(
                len(words & other) >= threshold * len(words | other) for other in seen
            ):
                retained_lines.append(line)
            seen += [words] if words else []
        counts = len(seen) - n_seen_before, len(lines) - len(retained_lines)
        results[doc_id, text] = doc_id, text and "\n".join(retained_lines), *counts
    return [results[row] for row in rows]


def collect_results(df):
    return df.select("doc_id", "text", "n_lines", "n_removed").collect()


def generate_near_duplicate_corpus(seed):
    """Generate small-vocabulary documents in which many lines are near-duplicates."""
    rng, lines = random.Random(seed), []
    vocab = [f"w{i}" for i in range(45)]
    for _ in range(500):
        base = (
            rng.choice(lines) if lines and rng.random() < 0.6 else rng.sample(vocab, 30)
        )
        lines.append(
            base[rng.choice([0, 1, 2, 9, 20]) :] + rng.sample(vocab, rng.randint(1, 3))
        )
    return [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::100]))) for doc_id in range(100)
    ]


def test_removes_near_duplicate_lines(spark):
    rows = [
        (1, "a b c d\nunrelated words"),
        (2, "A  b\tc d e\n\nkept line\nline kept kept"),
        (3, "a b c d e f\na b c x"),
    ]
    assert sorted(collect_results(dedup_lines(create_documents_df(spark, rows)))) == [
        (1, "a b c d\nunrelated words", 2, 0),
        (2, "\nkept line", 3, 2),
        (3, "a b c x", 2, 1),
    ]


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", "4/5"), ("spark", "2/3"), ("strained", "9/10")]
)
def test_candidate_filters_have_no_false_negatives(request, session, threshold):
    rows = generate_near_duplicate_corpus(threshold)
    threshold = Fraction(threshold)
    expected = reference_dedup(rows, threshold)
    assert 50 < sum(row[3] for row in expected) < 450
    result = dedup_lines(
        create_documents_df(request.getfixturevalue(session), rows), float(threshold)
    )
    assert_same_rows(collect_results(result), expected)


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", "4/5"), ("strained", "1/2")]
)
def test_split_and_tiled_buckets_have_no_false_negatives(request, session, threshold):
    lines = generate_small_vocab_lines(600, seed=3)
    threshold = Fraction(threshold)
    rows = [
        (doc_id, "\n".join(map(" ".join, lines[doc_id::100]))) for doc_id in range(100)
    ]
    expected = reference_dedup(rows, threshold)
    assert 50 < sum(row[3] for row in expected) < 450
    result = dedup_lines(
        create_documents_df(request.getfixturevalue(session), rows), float(threshold), 2
    )
    assert_same_rows(collect_results(result), expected)


def test_similarity_ignores_repeated_words_and_extra_whitespace(spark):
    lines = [
        "a  b c d ",
        "A b\tc d e " * 50,
        " p q  r s",
        "p q r  x p q r ",
        "x r q p " * 50,
    ]
    rows = list(enumerate(lines))
    expected = reference_dedup(rows, Fraction(4, 5))
    assert [row[3] for row in expected] == [0, 1, 0, 0, 1]
    assert_same_rows(
        collect_results(dedup_lines(create_documents_df(spark, rows))), expected
    )
    pair = spark.createDataFrame([(lines[2], 4, lines[3], 4)], PAIR_COLUMNS)
    assert pair.where(JaccardThreshold(4, 5).holds()).isEmpty()


def test_matches_lines_across_adjacent_size_classes(spark):
    rows = []
    for boundary in (8, 16, 32, 64, 128):
        sizes = (
            (boundary - boundary // 5, boundary),
            (boundary - 1, (boundary - 1) * 5 // 4),
            (boundary * 3 // 4, boundary),
        )
        for pair in (*sizes, *map(reversed, sizes)):
            lines = [
                " ".join(f"d{len(rows)}w{i}" for i in range(size)) for size in pair
            ]
            rows.append((len(rows), "\n".join(lines)))
    expected = reference_dedup(rows, Fraction(4, 5))
    assert [row[3] for row in expected] == [1, 1, 0] * 10
    assert_same_rows(
        collect_results(dedup_lines(create_documents_df(spark, rows))), expected
    )


def test_handles_edge_cases_and_very_long_near_duplicate_line(spark, capsys):
    rows = [*EDGE_CASE_ROWS, (90, generate_text(1, 69_000))]
    result = dedup_lines(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_lines", "filled", "removed"
        )
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result, capsys))
    assert_preserves_input_columns(result.collect())
    assert_same_rows(collect_results(result), reference_dedup(rows, Fraction(4, 5)))


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    vocab = [f"w{i}" for i in range(40)]
    rng = random.Random(6)
    pair_counts = []
    rows = [
        (doc_id, " ".join([*rng.sample(vocab, 39), f"own{doc_id}"]))
        for doc_id in range(3000)
    ]
    original_verify = line_dedup._verified

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.where("other_rank < rank").count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    unchanged_docs = dedup_lines(create_documents_df(spark, rows)).where(
        "n_removed = 0"
    )
    assert [row.doc_id for row in unchanged_docs.collect()] == [0]
    assert sum(pair_counts) < 30 * len(rows)


def test_long_near_duplicate_lines_are_resolved_against_bucket_leaders(
    spark, monkeypatch
):
    vocab = [f"w{i}" for i in range(600)]
    rng = random.Random(7)
    pair_counts = []
    rows = [(doc_id, " ".join(rng.sample(vocab, 570))) for doc_id in range(200)]
    original_verify = line_dedup._verified

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    unchanged_docs = dedup_lines(create_documents_df(spark, rows)).where(
        "n_removed = 0"
    )
    assert [row.doc_id for row in unchanged_docs.collect()] == [0]
    assert sum(pair_counts) < 2 * len(rows)


def test_materialized_tables_are_not_rescanned_for_row_counts(spark, monkeypatch):
    rows = generate_near_duplicate_corpus("counted")
    docs = create_documents_df(spark, rows)
    for action in ("count", "first"):
        monkeypatch.setattr(
            type(docs), action, lambda _: pytest.fail("a job only to count")
        )
    assert_same_rows(
        collect_results(dedup_lines(docs)), reference_dedup(rows, Fraction(4, 5))
    )


def test_sample_corpus_matches_reference_sql(spark):
    result = queries.deduplicated_lines(spark, data_dir("sf0.001"))
    CorpusDatabase(data_dir("sf0.001")).assert_equal(
        result, queries.DEDUPLICATED_LINES_SQL
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_results(dedup_lines(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(create_documents_df(spark, []), 0)
