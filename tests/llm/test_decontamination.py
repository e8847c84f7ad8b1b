import re

import numpy as np
import pyarrow as pa
import pytest

from nextstop.llm import decontamination, queries
from nextstop.llm.batches import TextParts
from nextstop.llm.decontamination import decontaminate, find_contamination
from nextstop.session import create_local_df
from nextstop.sources.scratch import scratch_scope
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_query_plan,
    list_scratch_entries,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (9, " ".join(generate_text(2, 60).split()[20:34]).upper()),
    (10, "-".join(generate_text(2, 60).split()[30:45])),
    (11, " ".join(generate_text(1, 70_000).split()[-10:])),
    (12, "TWO, words!"),
    (12, "TWO, words!"),
    (13, "two words"),
    (14, "one two"),
    (15, "ÉCOLE école İ"),
    (16, "école ÉCOLE"),
    (None, "same line"),
    (17, None),
    (18, " ?! "),
]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string"), "words"
    )


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_search(text):
    words = reference_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_words(item)
        ngram_size = min(10, len(item))
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("index_bytes", [decontamination.MAX_INDEX_BYTES, 500])
def test_single_and_multi_pass_search_match_brute_force_on_edge_cases(
    spark, index_bytes
):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "n_hit", "item_ids"
    )
    rows = find_contamination(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS), index_bytes=index_bytes
    ).collect()
    assert (
        len(rows) == len(EDGE_CASE_ROWS) and sum(row.contaminated for row in rows) == 6
    )
    assert_preserves_input_columns(rows)
    for row in rows:
        positions = [word.word_no for word in row.hit_words]
        assert (row.n_words, positions, row.item_ids) == reference_search(
            row.text
        ) and row.n_hit == len(positions)


def test_sample_corpus_matches_reference_sql(spark):
    result = queries.benchmark_overlap(spark, data_dir("sf0.01"))
    CorpusDatabase(data_dir("sf0.01")).assert_equal(
        result, queries.BENCHMARK_OVERLAP_SQL
    )
    assert result.filter("contaminated").count() > 5


def test_removes_contaminated_spans_or_documents(spark, capsys):
    clean_rows = [(2, "the answer, then"), (3, None)]
    docs = create_documents_df(
        spark, [(1, "🙂 (The answer: IS 42!) é, the answer is 42"), *clean_rows]
    )
    benchmark = create_benchmark_df(spark, [(1, "the answer is 42")])
    assert_same_rows(
        decontaminate(docs, benchmark, "spans").collect(),
        [(1, "🙂 (!) é, "), *clean_rows],
    )
    decontaminated = decontaminate(docs, benchmark)
    plan = get_query_plan(decontaminated, capsys)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert_same_rows(decontaminated.collect(), clean_rows)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        TextParts, "hashes", lambda words: np.zeros(len(words.codes), np.uint64)
    )
    index = decontamination._build_index(
        pa.table({"words": ["a b"], "item_id": ["1"]}), 10
    )
    result = decontamination._search_index(
        spark.sparkContext.broadcast(index), pa.array(["b a", "b a b"])
    )
    assert result.field("item_ids").to_pylist() == [[], ["1"]]


def test_searches_five_million_ngrams_in_one_pass_without_materializing_documents(
    spark, capsys
):
    words_expr = "transform(sequence(0, 2008), no -> 'w' || pmod(hash(id, no), 50000))"
    benchmark = spark.range(2_500).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    excerpt = benchmark.filter("item_id = 77").first().text.split()[1015:1040]
    docs = create_documents_df(
        spark, [(1, " ".join(["own", *excerpt, "words"])), (2, " ".join(excerpt[:9]))]
    )
    with scratch_scope():
        entries_before = list_scratch_entries(spark)
        result = find_contamination(docs, benchmark)
        [new_entry] = list_scratch_entries(spark) - entries_before
        assert new_entry.startswith("benchmark-words") and "Join" not in get_query_plan(
            result, capsys
        )
        hits = result.select("doc_id", "n_hit", "item_ids").collect()
    assert sorted(hits) == [(1, 25, ["77"]), (2, 0, [])]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert decontaminate(
        create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    ).collect() == [(1, "a")]
