"""Tests that files load regardless of file name. The malformed lines are synthetic test data."""

import bz2
import gzip

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from nextstop import cli
from nextstop.plans import ingest
from nextstop.sources import skipped_files
from nextstop.sources.daily_files import TextFiles
from nextstop.sources.filesystem import Location
from nextstop.sources.skipped_files import SkippedFiles, read_skipped_files
from tests.support import assert_same_rows, options

CONTENT = b"courier_id,courier_level\n1,\nnine,9\n\n2,3\n"


@settings(deadline=None)
@given(st.text("ab\n\r", max_size=30), st.integers(1, 12), st.integers(1, 12))
def test_reads_each_line_once_for_any_split_and_block_size(
    tmp_path_factory, text, split_bytes, block_bytes
):
    input_dir = tmp_path_factory.mktemp("splits")
    (input_dir / "_lines").write_bytes(text.encode())
    reader = SkippedFiles(
        {"folder": input_dir.as_uri(), "split_bytes": split_bytes}
    ).reader(None)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skipped_files, "BLOCK_BYTES", block_bytes)
        batches = [
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        ]
    lines = [line.decode() for batch in batches for line in batch["line"].to_pylist()]
    assert lines == (text.removesuffix("\n").split("\n") if text else [])


def test_large_file_lines_and_line_numbers_match_spark_text_reader(spark, tmp_path):
    content = (
        b"\xef\xbb\xbf"
        + b"".join(b"%d \xff\xc3\xa9\r\n" % i for i in range(2000))
        + b"end"
    )
    for name in ("_hidden", "plain"):
        (tmp_path / name).write_bytes(content)
    raw_df = read_skipped_files(
        Location(spark.newSession(), str(tmp_path)), split_bytes=5000
    )
    lines_df = TextFiles.from_scan(
        raw_df.withColumnRenamed("encoded_name", "encoded_path")
    ).lines
    rows = sorted(
        lines_df.select("line_no", F.hex("line_text"), spark_partition_id()).collect()
    )
    native_df = spark.read.text(str(tmp_path / "plain"), lineSep="\n").select(
        F.hex("value")
    )
    assert [row[:2] for row in rows] == [
        (i, *row) for i, row in enumerate(native_df.collect(), 1)
    ]
    assert len({row[2] for row in rows}) > 3


def test_load_ingests_and_reports_all_files_without_modifying_them(
    stage, tmp_path, capsys
):
    files = {
        "courier_20240201.txt": CONTENT,
        "_20240202.txt": CONTENT,
        ".hidden é+%41_20240203": CONTENT,
        "b_20240204._COPYING_": CONTENT,
        "10:30_20240205.txt": CONTENT,
        "copy [1]_20240206.CSV": CONTENT,
        "export_20240207.txt.gz": gzip.compress(CONTENT),
        "_20240208": gzip.compress(CONTENT[:9]) + gzip.compress(CONTENT[9:]),
        "_20240209.bz2": bz2.compress(CONTENT),
        "_20240210.gz": CONTENT,
    }
    empty_files = {"_20240211.txt": b"courier_id\n", "_20240212.txt": b""}
    courier_dir = tmp_path / "my train" / "courier"
    (courier_dir / "_old").mkdir(parents=True)
    ignored_files = {"_old/_20240101.txt": CONTENT, ".gone.txt.crc": b"crc\0"}
    for name, content in (files | empty_files | ignored_files).items():
        (courier_dir / name).write_bytes(content)

    cli.main(
        [
            "load",
            *options(
                train=courier_dir.parent, test=tmp_path / "none", stage=stage.root
            ),
        ]
    )
    assert capsys.readouterr().out == "12 files: 20 lines loaded, 10 quarantined\n"
    expected = [
        (
            f"train/courier/{name}",
            "train",
            "courier",
            None if name[0] == "." else str(day),
        )
        + ((2, 1, 7, 3) if name in files else (0, 0, 0, 0))
        for day, name in enumerate(files | empty_files, 20240201)
    ]
    assert_same_rows(ingest.file_accounts(stage).collect(), expected)
    quarantined_df = stage.read("quarantine/courier").drop("file_path").distinct()
    assert quarantined_df.collect() == [(3, "bad_number", "nine,9")]
    assert all(
        (courier_dir / name).read_bytes() == content for name, content in files.items()
    )
