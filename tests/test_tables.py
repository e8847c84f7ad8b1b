from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import assert_true, col, expr, lit

from nextstop.session import create_local_df
from nextstop.sources.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_checkpoint_dir,
)
from nextstop.sources.tables import RETAINED_VERSIONS, Table
from tests.support import assert_same_rows


def values(table):
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_read_round_trip(spark, tmp_path, file_format):
    texts = [' a,"b"\n\\ ', "\\N", "nan", "#", '"', '""', " ", "a\r\nb\rc", "007", "🌧"]
    rows = [(1, text, 0.1 + 0.2) for text in texts] + [
        (None, None, -1e-9),
        (2, "", None),
    ]
    df = create_local_df(spark, rows, "id bigint, text string, x double")
    Table(spark, str(tmp_path), file_format=file_format).overwrite(df)
    empty_text = "" if file_format == "parquet" else None
    expected = [*rows[:-1], (2, empty_text, None)]
    assert_same_rows(Table(spark, str(tmp_path)).read().collect(), expected)


def test_single_partition_csv_write_is_split_into_multiple_files(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS text")
    stored_df = Table(spark, str(tmp_path), file_format="csv").overwrite(df)
    counts_per_file = (
        stored_df.groupBy("_metadata.file_name", "text")
        .count()
        .drop("file_name")
        .collect()
    )
    assert sorted(counts_per_file) == [
        ("two\nlines", n_rows) for n_rows in (100_000, 250_000, 250_000)
    ]


def test_failed_write_preserves_previous_version(spark, stage):
    stage.overwrite("numbers", spark.range(2), step="first")
    failing_df = spark.range(8, numPartitions=4).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        stage.overwrite("numbers", failing_df, step="second")
    table = stage.table("numbers")
    assert (values(table), table.notes) == ([0, 1], {"step": "first"})


def test_row_counts_need_no_extra_job_and_ignore_task_retries(spark, stage):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stands for a lost executor")

    df = spark.range(10, numPartitions=2).selectExpr(
        "if(id < 7, 'train', 'test') AS dataset"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", stage.root)
    stage.overwrite("lines", df.mapInArrow(fail_first_attempt, df.schema))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stage.table("lines").commit.counts == {"all": 10, "train": 7, "test": 3}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(stage.root)) == 1


def test_row_counts_for_empty_partitioned_and_multi_table_writes(spark, stage):
    numbers_df = spark.range(5)
    stage.overwrite("none", numbers_df.groupBy("id").count().filter("count > 1"))
    stage.table("days", col("id").cast("int")).overwrite(numbers_df)
    stage.overwrite_several(
        numbers_df, expr("int(id > 0)"), dict.fromkeys("abc", numbers_df.schema)
    )
    counts = [
        stage.table(name).commit.counts["all"] for name in ("none", "days", *"abc")
    ]
    assert counts == [0, 5, 1, 4, 0]
    stage.table("a").append(numbers_df)
    assert stage.table("a").commit.counts == {}


def test_failed_row_count_check_rolls_back_without_orphan_files(spark, stage):
    def assert_at_most_two_rows(counts):
        assert counts["all"] <= 2

    table = stage.table("numbers")
    table.overwrite(spark.range(2), assert_at_most_two_rows)
    with pytest.raises(AssertionError):
        table.overwrite(spark.range(3), assert_at_most_two_rows)
    assert (values(table), table.unused_folders()) == ([0, 1], [])


def test_reading_missing_table_raises_file_not_found(stage):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        stage.read("absent")


def test_replace_days_does_not_rewrite_other_partitions(spark, stage):
    table = stage.table("numbers", (col("id") / 10).cast("int"))
    table.overwrite(spark.range(9, 22, 4))
    original_files = table.read({0}).inputFiles()
    table.replace_days(spark.range(11, 12), {1, 2})
    assert (values(table), table.days()) == ([9, 11], {0, 1})
    assert table.read({0}).inputFiles() == original_files


def test_append_compacts_fragmented_partition(spark, stage, monkeypatch):
    monkeypatch.setattr("nextstop.sources.tables.MAX_FOLDERS_PER_DAY", 2)
    table = stage.table("numbers", lit(7))
    for i in range(3):
        table.append(spark.range(i, i + 1))
    assert (values(table), len(table.commit.folders)) == ([0, 1, 2], 1)


def test_writer_deletes_only_its_own_expired_versions(spark, stage):
    stage.overwrite("numbers", spark.range(1, numPartitions=1))
    table_dir = Path(stage.path("numbers"))
    (table_dir / "kept.txt").write_text("not part of the table")
    existing_paths = set(table_dir.iterdir())

    table = stage.table("numbers")
    for i in range(RETAINED_VERSIONS + 2):
        table.overwrite(spark.range(i, i + 1, numPartitions=1))
    assert existing_paths <= set(table_dir.iterdir())
    assert len(set(table_dir.iterdir()) - existing_paths) == RETAINED_VERSIONS
    assert values(table) == [RETAINED_VERSIONS + 1]
    assert len(table.unused_folders()) == RETAINED_VERSIONS


def test_external_files_are_read_in_place_and_never_deleted(spark, stage, tmp_path):
    source_dir = tmp_path / "my numbers"
    table = stage.table("numbers")
    spark.range(2).write.parquet(str(source_dir))
    table.point_to(str(source_dir), spark.range(0).schema)
    assert values(table) == [0, 1]
    for _ in range(RETAINED_VERSIONS + 1):
        table.overwrite(spark.range(1, numPartitions=1))
    assert spark.read.parquet(str(source_dir)).count() == 2


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in create_scratch_folder(spark, "trial")


def mock_spark_without_checkpoint_dir(spark, master, warehouse_dir):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {"spark.sql.warehouse.dir": warehouse_dir}
    return SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_checkpoint_dir_defaults_to_warehouse_in_local_mode(spark, tmp_path):
    session = mock_spark_without_checkpoint_dir(spark, "local[2]", str(tmp_path))
    assert get_checkpoint_dir(session) == f"{tmp_path}/checkpoints"


def test_cluster_requires_shared_checkpoint_dir(spark, tmp_path):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(
            mock_spark_without_checkpoint_dir(spark, "yarn", str(tmp_path))
        )
