import zlib

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from nextstop.llm.queries import read_table
from nextstop.sources.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences, reference_chunks
from tests.llm.test_simhash import reference_members
from tests.support import assert_same_rows, data_dir, list_scratch_entries


@pytest.fixture(scope="module")
def sample():
    return CorpusDatabase(data_dir("sf0.01"))


@pytest.fixture(scope="module")
def reflowed(sample):
    """Return single-line copies of high-quality documents, sharing no line with the originals."""
    return sample.rows(
        "SELECT doc_id + 20000, replace(text, chr(10), ' ') FROM documents JOIN labels "
        "USING (doc_id) WHERE quality = 1 AND n_chars > 3000 ORDER BY doc_id LIMIT 20"
    )


@pytest.fixture(scope="module")
def outputs(spark, reflowed):
    """Return the input rows (sample, edge cases and reflowed copies), then each stage's output."""
    extra_docs = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "doc_id", col("doc_id") + 10_000
    )
    extra_docs = extra_docs.union(create_documents_df(spark, reflowed))
    docs = read_table(spark, data_dir("sf0.01"), "documents").unionByName(
        extra_docs, True
    )
    stage_dfs = [with_conflicting_columns(docs, "score", "n_lines", "n_removed")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            scratch_table(stage(spark, stage_dfs[-1], data_dir("sf0.01")), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return {row.doc_id for row in rows}


def test_stages_preserve_columns_and_add_no_documents(outputs):
    for before, after in zip(outputs[:4], outputs[1:5]):
        assert ids(after) <= ids(before)
        assert_preserves_input_columns(after)


def test_quality_filter_drops_low_quality_and_keeps_high_quality(outputs, sample):
    ids_by_label = dict(
        sample.rows("SELECT quality, list(doc_id) FROM labels GROUP BY 1")
    )
    assert len(ids(outputs[1]) & set(ids_by_label[0])) <= 0.03 * len(ids_by_label[0])
    assert len(ids(outputs[1]) & set(ids_by_label[1])) >= 0.99 * len(ids_by_label[1])


def test_line_dedup_removes_duplicates_and_updates_n_chars(outputs):
    texts = {(row.doc_id, row.text) for row in outputs[2]}
    lines = [line for _, text in texts for line in text.split("\n") if line.strip()]
    assert len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) > 0 for row in outputs[2])


def test_simhash_keeps_one_document_per_group(outputs):
    expected_ids = [
        group[:1] for group in reference_members([row[:2] for row in outputs[2]])
    ]
    assert_same_rows([row[:1] for row in outputs[3]], expected_ids)
    assert len(outputs[3]) < len(outputs[2])


def test_simhash_removes_duplicates_missed_by_line_dedup(outputs, reflowed):
    before, after = (
        {row.doc_id: row.text for row in rows} for rows in (outputs[0], outputs[2])
    )
    duplicate_ids = {
        doc_id
        for doc_id, _ in reflowed
        if after.get(doc_id - 20_000) == before[doc_id - 20_000]
    }
    assert len(duplicate_ids) >= 5 and duplicate_ids <= ids(outputs[2]) - ids(
        outputs[3]
    )


def test_decontamination_drops_exactly_the_contaminated_documents(spark, outputs):
    db = CorpusDatabase(data_dir("sf0.01"))
    db.add("documents", create_documents_df(spark, [row[:2] for row in outputs[3]]))
    contaminated_ids = {
        row[0]
        for row in db.rows(corpus_pipeline.queries.BENCHMARK_OVERLAP_SQL)
        if row[-1]
    }
    assert ids(outputs[3]) - ids(outputs[4]) == contaminated_ids != set()


def test_packing_covers_all_remaining_tokens(outputs, plain_ids):
    expected = reference_chunks([row[:2] for row in outputs[4]], plain_ids, 1024)
    assert_same_rows([row[:5] for row in outputs[5]], expected)
    assert count_sequences(outputs[5], 1024) > 0


def test_output_tables_are_consistent_and_scratch_is_cleaned_up(
    spark, tmp_path, plain_ids
):
    scratch_before = list_scratch_entries(spark)
    corpus_pipeline.deliver(spark, data_dir("sf0.001"), str(tmp_path))
    assert list_scratch_entries(spark) <= scratch_before
    names = "documents", "plan", "sequences"
    docs, plan, sequences = (
        read_table(spark, str(tmp_path), name).collect() for name in names
    )
    expected_chunks = reference_chunks([row[:2] for row in docs], plain_ids, 1024)
    assert_same_rows([row[:5] for row in plan], expected_chunks)
    packed_ids = {row.sequence_id: row.ids for row in sequences}
    stored_chunks = [
        packed_ids[row.sequence_id][4 * row.offset :][: 4 * row.length] for row in plan
    ]
    assert list(map(zlib.crc32, stored_chunks)) == [row.ids_crc32 for row in plan] != []


def test_empty_tables_produce_empty_output_and_log_warning(spark, tmp_path, caplog):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, data_dir("sf0.001"), name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert "no document has a usable quality label" in caplog.text
