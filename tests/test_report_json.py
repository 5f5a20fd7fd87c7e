"""JSON export and import. The broken files are made up for the tests."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.support import assert_tables_equal, rows
from threatlens.jobs.ingestion import import_report_files
from threatlens.jobs.reporting import export_reports
from threatlens.schemas import REPORT_SCHEMA
from threatlens.sources import json_arrays
from threatlens.sources.report_json import (
    get_export_table,
    read_report_files,
    unpack_files,
)
from threatlens.sources.store import Store

BAD_FILES = {
    "empty.json": b"",
    "blank.json": b" \n",
    "cut off.json": b'[{"report_id": "a"}, {"report',
    "trailing+.json": b'[{"report_id": "a"}] and more',
    "closed twice%.json": b'[{"report_id": "a"}]]',
    "two.json": b"[], []",
    "object.json": b'{"report_id": "a"}',
    "mixed.json": b'[{"report_id": "a"}, 3]',
    "with_null.json": b"[null]",
    "quotes.json": b"[{'report_id': 'a'}]",
    "nan.json": b'[{"confidence": NaN}]',
    "cut with repeats.json": b'[{"x": 1, "x": 2}, {',
    "comma first.json": b'[          , {"report_id": "a"}]',
    "comma twice.json": b'[{"report_id": "a"},          ,          {}]',
    "comma last.json": b'[{"report_id": "a"},          ]',
    "lines.json": b'{"report_id": "a", "title": "b"}\n{"report_id": "c", "title": "d"}\n',
    "crossed.json": b'[{"report_id": "a", "labels": ["x"}, {"title": "b"]}]',
    "latin1.json": b'[{"title": "\xe9"}]',
}


def test_export_round_trips_and_overwrites_previous_export(spark, folder):
    special_chars = ' "quoted" \\ \r\n\t\x00\x1c\x85  😀 '
    records = [
        (
            "a",
            datetime(2025, 3, 9, 2, 30, 0, 1),
            "",
            special_chars,
            "apt",
            ["x", None],
            "",
            0.1 + 0.2,
        ),
        ("b", None, None, None, None, [], None, float("nan")),
        ("c", datetime(1500, 1, 1), "null", "{}", "apt", None, " low", 1e-300),
    ]
    reports_df = make_df(spark, REPORT_SCHEMA, records)
    store = Store.create(spark, f"{folder}/store")
    for batch_df in (reports_df.limit(1), reports_df):
        store.upsert_reports(batch_df)
        counts_df = export_reports(spark, store.location, folder)
    assert rows(counts_df) == {("apt", 2), (None, 1)}
    export_table = get_export_table(spark, folder)
    assert_tables_equal(export_table.read().toArrow(), reports_df.toArrow())
    exported_records = [
        json.loads(line)
        for (line,) in spark.read.text(export_table.current_paths()).collect()
    ]
    assert "2025-03-09T02:30:00.000001" in {
        record["timestamp"] for record in exported_records
    }


@pytest.mark.parametrize(
    "last", ["{}", '{"title": "x", "title": null}'], ids=["plain", "repeats"]
)
def test_import_quarantines_malformed_files_and_nulls_invalid_fields(
    spark, tmp_path, last
):
    records = [
        {"report_id": "a", "confidence": 1, "labels": ["x", None], "extra": {"y": 1}},
        {
            "report_id": "a",
            "confidence": "0.5",
            "labels": "x",
            "timestamp": "17/04/2025",
        },
        {"confidence": True, "labels": '["x"]', "timestamp": "2025-04-17T09:30:00"},
        {},
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    content = json.dumps(records, indent=2).replace("{}", last).encode()
    files = {**BAD_FILES, "good.json": content, "none.json": b"[]\n"}
    for name, content in files.items():
        (input_dir / name).write_bytes(content)

    reports_df, bad_files_df = import_report_files(
        spark, str(input_dir), str(tmp_path / "out")
    )
    assert rows(bad_files_df) == set(BAD_FILES.items())
    columns = "file_name", "item_no", "report_id", "confidence", "labels", "timestamp"
    assert rows(reports_df, *columns) == {
        ("good.json", 1, "a", 1.0, ("x", None), None),
        ("good.json", 2, "a", None, None, None),
        ("good.json", 3, None, None, None, datetime(2025, 4, 17, 9, 30)),
        ("good.json", 4, None, None, None, None),
    }


@pytest.mark.parametrize(("n_reports", "n_chars"), [(1_400, 100_000), (1, 21_000_000)])
def test_reads_large_files_and_texts_without_truncation(
    spark, tmp_path, n_reports, n_chars
):
    records = [{"report_id": str(n), "text": "x" * n_chars} for n in range(n_reports)]
    (tmp_path / "large.json").write_text(json.dumps(records))
    reports_df, bad_files_df = read_report_files(spark, str(tmp_path))
    actual = rows(reports_df, "item_no", "report_id", F.length("text"))
    assert actual == {(n + 1, str(n), n_chars) for n in range(n_reports)}
    assert bad_files_df.count() == 0


@pytest.mark.parametrize("split_bytes", [1, 7, 300])
def test_split_read_matches_whole_file_read(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('\\\\""[]{},:é😀 ', k=rng.randint(0, 30)))
        for _ in range(40)
    ]
    texts.append("\\" * 2_500)
    records = [{"text": text, "labels": [text], "x": [{}, [1, 2]]} for text in texts]
    valid_files = {
        "a b%é.json": json.dumps(records, ensure_ascii=False).encode(),
        "indented.json": b"\n "
        + json.dumps(records[:9], indent=1).encode()
        + b"\n" * 20,
        "none.json": b"[" + b" " * 400 + b"]",
    }
    malformed_files = {
        **BAD_FILES,
        "ends early.json": valid_files["a b%é.json"][:1_500],
    }
    for name, content in {**valid_files, **malformed_files}.items():
        (tmp_path / name).write_bytes(content)

    reports_df, bad_files_df = read_report_files(spark, str(tmp_path), split_bytes)
    assert rows(reports_df, "file_name", "item_no", "text", "labels") == {
        (name, item_no, record["text"], (record["text"],))
        for name, content in valid_files.items()
        for item_no, record in enumerate(json.loads(content), 1)
    }
    expected_contents = {
        name: text if len(text) <= split_bytes else None
        for name, text in malformed_files.items()
    }
    assert rows(bad_files_df) == set(expected_contents.items())


def test_large_file_slices_are_close_to_split_size(spark, tmp_path):
    (file := tmp_path / "all.json").write_text(
        json.dumps([{"text": 'a "b", [c], ' * 5}] * 1_000)
    )
    files_df = make_df(
        spark, "path string, length long", [(f"file:{file}", file.stat().st_size)]
    )
    slice_sizes = [
        row.stop - row.start
        for row in json_arrays._compute_slices(files_df, 1_000, 4).collect()
    ]
    assert sum(slice_sizes) == file.stat().st_size and max(slice_sizes) < 1_100


def test_hadoop_only_filesystem_falls_back_to_whole_file_read(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        json.dumps([{"report_id": "a"}, {"report_id": "b"}])
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./in", tmp_path.as_uri()
    )
    reports_df, bad_files_df = read_report_files(
        spark, "viewfs://exports/in", split_bytes=8
    )
    assert rows(reports_df, "item_no", "report_id") == {(1, "a"), (2, "b")}
    assert bad_files_df.collect() == []


def test_reads_unpacked_files_with_special_names(spark, folder):
    names = [
        "_first.json",
        ".hidden",
        "a b+c%20:é[1].json",
        "../up.json",
        "x.gz",
        "y._COPYING_",
    ]
    archive_df = make_df(
        spark, "report_files", [(name, '[{"title": "é"}]') for name in names]
    )
    unpack_files(archive_df, f"{folder}/my files")
    reports_df, _ = read_report_files(spark, f"{folder}/my files")
    assert rows(reports_df, F.url_decode("file_name"), "title") == {
        (name, "é") for name in names
    }
    with pytest.raises(FileExistsError):
        unpack_files(archive_df, f"{folder}/my files")


def test_packs_small_files_into_few_partitions_and_detects_empty_files(spark, tmp_path):
    empty_file_names = ["a b+c%20é.json", "100%.json"]
    for name in [*empty_file_names, "_SUCCESS", ".hidden", "late.json._COPYING_"]:
        (tmp_path / name).touch()
    for i in range(1_000):
        (tmp_path / f"{i}.json").write_text(json.dumps([{"report_id": str(i)}]))
    reports_df, bad_files_df = read_report_files(spark, str(tmp_path))
    assert (
        reports_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    )
    assert rows(reports_df, "file_name", "report_id") == {
        (f"{n}.json", str(n)) for n in range(1_000)
    }
    assert rows(bad_files_df) == {(name, b"") for name in empty_file_names}
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
