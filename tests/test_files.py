"""Tests for reading and writing text files. All malformed lines are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, spark_partition_id

from nextstop.functions.csv_text import parse_field, format_plain_decimal
from nextstop.plans import ingest
from nextstop.reports.files import file_manifest, validate_files, write_manifest
from nextstop.schemas import ACTION, COURIER, ORDER
from nextstop.session import create_local_df
from nextstop.sources import text_files
from nextstop.sources.daily_files import TextFiles, scan_daily
from nextstop.sources.inputs import SCHEMAS
from nextstop.sources.results import RESULT, ResultFiles, write_daily
from nextstop.sources.tables import Stage
from nextstop.sources.text_files import unpack_lines
from nextstop.streaming.files import ActionFileLoader, watch_action_folders
from tests.support import assert_same_rows, configured

RESULT_DDL = f"file_date string, {RESULT.ddl}"


def write_input_files(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return {"train": str(root / "train"), "test": str(root / "test")}


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        (
            "bigint",
            {"+7": 7, "007": 7, "-9223372036854775808": -(2**63), "0" * 30 + "1": 1},
            ["9223372036854775808", "1.0", "1e3", " 1", "1\r", "1L", "-", "٣"],
        ),
        (
            "double",
            {"1": 1.0, "-.5": -0.5, "2.": 2.0, "1E-2": 0.01, "1e-999": 0.0},
            ["nan", "Infinity", "1e999", "1d", "0x1p3", ".", "1e", "1 "],
        ),
    ],
)
def test_parse_field_accepts_only_plain_numbers(spark, kind, fitting, misfits):
    text_df = create_local_df(
        spark, [[text] for text in [*fitting, *misfits]], "text string"
    )
    parsed = dict(text_df.select("text", parse_field(col("text"), kind)).collect())
    assert parsed == {**fitting, **dict.fromkeys(misfits)}


def test_doubles_round_trip_without_scientific_notation(spark):
    rng = random.Random(3)
    values = [0.0, 1e7, -1e-4, 1709290035.25, 5e-324, 1.7976931348623157e308]
    values += [rng.uniform(-1, 1) * 10.0**exponent for exponent in range(-300, 300, 3)]
    df = create_local_df(spark, [[value] for value in values], "value double")
    for value, text in df.select("value", format_plain_decimal(col("value"))).collect():
        assert "E" not in text and float(text) == value


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["courier_id", *["" if i % 50 == 0 else str(i) for i in range(2, 5001)]]
    roots = write_input_files(
        tmp_path, {"train/courier/courier_20240201.txt": "\n".join(lines)}
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        valid_df = scan_daily(spark, roots, COURIER).good
        rows = valid_df.select(
            "line_no", "courier_id", spark_partition_id().alias("task")
        ).collect()
    assert len({row.task for row in rows}) > 10
    assert sorted(row[:2] for row in rows) == [(i, i) for i in range(2, 5001) if i % 50]


def test_line_numbers_are_preserved_when_parallelism_changes(spark, tmp_path):
    lines = ["courier_id", *map(str, range(2, 3001))]
    roots = write_input_files(
        tmp_path, {"train/courier/courier_20240201.txt": "\n".join(lines)}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    valid_df = scan_daily(session, roots, COURIER).good
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 37)
    assert valid_df.filter("line_no = courier_id").count() == len(lines) - 1


def test_scan_handles_bom_crlf_and_long_quoted_fields(spark, tmp_path):
    note = 'say "hi", ' * 20_000
    escaped_note = note.replace('"', '""')
    text = f'\ufefforder_note,tracking_id\r\n"{escaped_note}",1\r\n\r\nback\\,2\r\n'
    roots = write_input_files(
        tmp_path / "a folder é", {"test/order/order_20240301.txt": text}
    )
    valid_df = scan_daily(spark, roots, ORDER).good.select(
        "line_no", "tracking_id", "order_note"
    )
    assert_same_rows(valid_df.collect(), [(2, 1, note), (4, 2, "back\\")])


def test_ingest_quarantines_malformed_lines_and_keeps_undeclared_columns(
    stage, tmp_path
):
    train_path = "train/courier/courier_20240201.txt"
    test_path = "test/courier/courier_20240301.h1.txt"
    files = {
        train_path: "courier_speed,courier_id\n4.5,1\nfast,2\n4.5\n",
        test_path: "courier_id,max.load,Vehicle\n3,007,van\n",
    }
    staged_df = ingest.ingest_couriers(write_input_files(tmp_path, files), stage)
    assert (
        staged_df.filter("courier_id = 3").first().undeclared
        == '{"max.load":"007","Vehicle":"van"}'
    )
    expanded_df = ingest.read_staged_table(stage, ingest.COURIERS, use_undeclared=True)
    assert_same_rows(
        expanded_df.select(
            "file_date", "courier_id", "max_load", "extra_Vehicle"
        ).collect(),
        [("20240201", 1, None, None), ("20240301", 3, 7.0, "van")],
    )
    assert_same_rows(
        stage.read("quarantine/courier").collect(),
        [(train_path, 3, "bad_number", "fast,2"), (train_path, 4, "bad_width", "4.5")],
    )


def test_undeclared_columns_are_opt_in_and_cast_only_if_fully_numeric(stage, tmp_path):
    files = {
        "train/courier/courier_20240201.txt": "courier_id,load,team\n1,7,12\n2,,north\n"
    }
    ingest.ingest_couriers(write_input_files(tmp_path, files), stage)
    assert (
        "load"
        not in ingest.read_staged_table(
            stage, ingest.COURIERS, use_undeclared=False
        ).columns
    )
    df = ingest.read_staged_table(stage, ingest.COURIERS, use_undeclared=True)
    assert_same_rows(
        df.select("load", "team").collect(), [(7.0, "12"), (None, "north")]
    )


def test_loaders_handle_hundreds_of_undeclared_columns(spark, stage, tmp_path):
    header = ",".join(["courier_id", *[f"extra{i}" for i in range(501)]])
    text = "\n".join([header, "1" + ",x" * 501, "2" + "," * 501, "3,too few"])
    files = {
        f"train/{name}/{name}_20240201.txt": text for name in ("courier", "action")
    }
    roots = write_input_files(tmp_path, files)
    input_files = TextFiles.from_folders(spark, roots, COURIER, ACTION)
    assert [
        row.n_good for row in validate_files(input_files, stage.table("bad")).collect()
    ] == [2, 2]
    column_counts_df = ingest.ingest_couriers(roots, stage).selectExpr(
        "size(json_object_keys(undeclared))"
    )
    assert column_counts_df.collect() == [(501,), (501,)]
    loader = ActionFileLoader(stage)
    loader.start(watch_action_folders(spark, roots)).awaitTermination()
    assert loader.actions.read().count() == 2


def test_entity_without_files_loads_as_empty_table(stage, tmp_path):
    assert ingest.ingest_orders(write_input_files(tmp_path, {}), stage).count() == 0


def test_parallel_write_of_large_file_preserves_line_order(spark, tmp_path):
    lines_df = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id < 5, 'b/small.txt', 'a/large.txt') AS file_path",
        "30000 - id AS line_no",
        "string(id) AS line_text",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert unpack_lines(lines_df, str(tmp_path)) == 2
    assert (tmp_path / "a/large.txt").read_text().split() == [
        *map(str, range(29_999, 4, -1))
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]


def test_write_tasks_are_idempotent_on_retry(spark, tmp_path, monkeypatch):
    def fail_first_attempt(task_fn):
        def wrapper(*args):
            yield from task_fn(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("stands for a lost executor")

        return wrapper

    for name in ("_spool", "_assemble"):
        monkeypatch.setattr(
            text_files, name, fail_first_attempt(getattr(text_files, name))
        )
    lines_df = spark.range(3).selectExpr(
        "'a.txt' AS file_path", "id AS line_no", "'x' AS line_text"
    )
    assert unpack_lines(lines_df, str(tmp_path)) == 1
    assert [path.read_text() for path in tmp_path.iterdir()] == ["x\nx\nx\n"]


def test_unpack_lines_rejects_path_traversal(spark, tmp_path):
    ddl = "file_path string, line_no bigint, line_text string"
    with pytest.raises(PythonException, match="not a plain relative path"):
        unpack_lines(
            create_local_df(spark, [("../out.txt", 1, "x")], ddl),
            str(tmp_path / "inner"),
        )
    assert not (tmp_path / "out.txt").exists()


def test_manifest_is_sorted_and_includes_empty_files(spark, tmp_path):
    write_input_files(
        tmp_path / "é +", {"z/a.1.txt": "", "b,c.txt": "x", "a.txt.bak": "x"}
    )
    write_manifest(file_manifest(spark, str(tmp_path / "é +")), str(tmp_path))
    lines = (tmp_path / "manifest.csv").read_text().splitlines()
    assert lines == ["path,category", "z/a.1.txt,a", '"b,c.txt","b,c"']


@pytest.mark.parametrize(
    "kinds", [[" PICKUP ", 'a,"b"', "c\rd", "\\", "#"], ["a\nb", "c\r\nd"]]
)
def test_result_files_round_trip_special_characters(spark, tmp_path, kinds):
    rows = [
        ("20240301", i, 0, None, 1e-5, None, action_type, 1.7e9)
        for i, action_type in enumerate(kinds)
    ]
    files = write_daily(create_local_df(spark, rows, RESULT_DDL), str(tmp_path))
    assert_same_rows(files.read().drop("file_name").collect(), rows)
    with open(tmp_path / "action_20240301.txt", newline="") as csv_file:
        assert [row["action_type"] for row in csv.DictReader(csv_file)] == kinds


def test_rerun_overwrites_daily_files_and_compressed_copies(spark, tmp_path):
    days = ("20240301", "20240302")
    for expect_time in (1709290000.0, 1709290035.25):
        rows = [(day, 7, 0, 1, 0.5, None, "PICKUP", expect_time) for day in days]
        write_daily(
            create_local_df(spark, rows, RESULT_DDL),
            str(tmp_path),
            compressed_copy=True,
        )
    file_names = [f"action_{day}.txt" for day in days]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        *file_names,
        "compressed",
    ]
    expected = f"{','.join(ACTION.columns)}\n7,0,1,0.5,,PICKUP,1709290035.25\n".encode()
    for name in file_names:
        assert (tmp_path / name).read_bytes() == expected
        assert (
            gzip.decompress((tmp_path / "compressed" / f"{name}.gz").read_bytes())
            == expected
        )


def write_results(spark, folder, days, expect_time, compressed_copy=False):
    rows = [(day, 7, 0, 1, 0.5, None, "PICKUP", expect_time) for day in days]
    return write_daily(
        create_local_df(spark, rows, RESULT_DDL), str(folder), compressed_copy
    )


def read_folder_contents(folder):
    return {
        path.name: path.read_bytes() for path in folder.rglob("*") if path.is_file()
    }


def test_rerun_without_compression_refreshes_existing_compressed_copy(spark, tmp_path):
    (tmp_path / "action_notes.txt").write_text("not a result")
    write_results(spark, tmp_path, ["20240301"], 1.0, compressed_copy=True)
    write_results(spark, tmp_path, ["20240301"], 2.0)
    files = read_folder_contents(tmp_path)
    assert gzip.decompress(files.pop("action_20240301.txt.gz")) == files.pop(
        "action_20240301.txt"
    )
    assert files == {"action_notes.txt": b"not a result"}
    assert ResultFiles.in_folder(spark, str(tmp_path)).read().first().expect_time == 2.0


def test_rerun_preserves_files_for_omitted_days(spark, tmp_path):
    write_results(spark, tmp_path, ["20240301", "20240302"], 1.0, compressed_copy=True)
    before = read_folder_contents(tmp_path)
    files = write_results(spark, tmp_path, ["20240301"], 2.0)
    assert files.read().select("file_date", "expect_time").collect() == [
        ("20240301", 2.0)
    ]
    changed = {
        name
        for name, content in read_folder_contents(tmp_path).items()
        if content != before.pop(name)
    }
    assert changed == {"action_20240301.txt", "action_20240301.txt.gz"} and not before


def test_result_files_are_splittable_unless_they_contain_multiline_values(
    spark, tmp_path
):
    action_types = {"20240301": 'say "a,b"', "20240302": "two\nlines"}
    rows = [
        (day, i, 0, 1, None, None, action_types[day], 1.0)
        for day in action_types
        for i in range(200)
    ]
    write_daily(create_local_df(spark, rows, RESULT_DDL), str(tmp_path))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        results_df = (
            ResultFiles.in_folder(spark, str(tmp_path)).read().drop("file_name")
        )
        actual_rows = results_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in actual_rows], rows)
    n_tasks = [
        len({row.task for row in actual_rows if row.file_date == day})
        for day in action_types
    ]
    assert n_tasks[0] > 3 and n_tasks[1] == 1


def test_reads_and_writes_on_hadoop_only_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.trial.link./shared", tmp_path.as_uri())
    root = "viewfs://trial/shared"
    for expect_time in (1.0, 2.0):
        rows = [
            ("20240301", courier_id, 0, 1, None, None, "PICKUP", expect_time)
            for courier_id in (8, 7)
        ]
        files = write_daily(
            create_local_df(spark, rows, RESULT_DDL), f"{root}/out", True
        )
    assert_same_rows(files.read().drop("file_name").collect(), rows)
    compressed = (tmp_path / "out/compressed/action_20240301.txt.gz").read_bytes()
    assert gzip.decompress(compressed).split()[1:] == [
        b"7,0,1,,,PICKUP,2.0",
        b"8,0,1,,,PICKUP,2.0",
    ]

    path = "train/courier/courier_20240201.txt"
    archive_df = create_local_df(
        spark, [(path, 2, "5"), (path, 1, "courier_id")], SCHEMAS["file_lines"]
    )
    assert unpack_lines(archive_df, root) == 1
    assert [
        row.path for row in file_manifest(spark, f"{root}/train", "train/").collect()
    ] == [path]
    write_input_files(tmp_path, {"train/courier/_20240202.txt": "courier_id\n1"})
    stage = Stage(spark, f"{root}/stage")
    staged_df = ingest.ingest_couriers({"train": f"{root}/train"}, stage)
    assert staged_df.select("file_path", "line_no", "courier_id").collect() == [
        (path, 2, 5)
    ]
    quarantined_row = ("train/courier/_20240202.txt", None, "unreadable_name", None)
    assert stage.read("quarantine/courier").collect() == [quarantined_row]
