import json
import shutil
import uuid
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import time_after_start, make_df
from tests.shuffles import track_shuffles_per_write
from tests.support import LARGE_DATA_CONF, get_executed_plan, rows, settings
from threatlens.sources import key_ranges
from threatlens.sources.commits import Part
from threatlens.sources.files import FileSystem
from threatlens.sources.tables import Table, read_table

SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, folder):
    return Table(spark, folder, "things", SCHEMA)


@pytest.fixture
def of(spark):
    return lambda *pairs: make_df(spark, SCHEMA, pairs)


@pytest.fixture
def ranged(spark, folder, of, monkeypatch):
    """A keyed table holding the even IDs below 2,000 in ten range partitions."""
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 100)
    table = Table(spark, folder, "things", SCHEMA, key=["k"])
    table.upsert(of(*make_numbered_rows(range(0, 2_000, 2))))
    assert len(table.current_paths()) == 10
    return table


def make_numbered_rows(ids, value=0):
    return [(f"id-{n:05d}", value) for n in ids]


def apply_retention(table):
    for path in table.superseded_paths():
        shutil.rmtree(path.removeprefix("file:"))


def test_missing_table_reads_empty_but_missing_input_raises(spark, folder, table):
    assert table.read().dtypes == [("k", "string"), ("v", "int")]
    assert table.read().count() == 0
    with pytest.raises(FileNotFoundError, match="report_feed"):
        read_table(spark, folder, "report_feed")


def test_tagged_write_is_idempotent(table, of):
    for value, tag in enumerate(["first", "first", "second"]):
        table.append(of(("a", value)), tag)
    assert rows(table.read()) == {("a", 0), ("a", 2)}
    assert rows(table.read(before="second")) == {("a", 0)}
    assert rows(table.written_by("second")) == {("a", 2)}
    with pytest.raises(ValueError, match="tag"):
        table.append(of(), "../elsewhere")


def test_compaction_preserves_rows_and_committed_tags(table, of):
    for tag in ("first", "second"):
        table.append(of((tag, 1)), tag)
    table.compact()
    apply_retention(table)
    assert table.append(of(("again", 1), ("again", 2)), "second") == 1
    assert rows(table.read()) == {("first", 1), ("second", 1)}
    assert len(table.current_paths()) == 1


def test_failed_write_leaves_table_readable_and_can_be_retried(table, of):
    table.replace(of(("a", 1)))
    failing_df = table.read().withColumn("v", F.raise_error("k").cast("int"))
    with pytest.raises(PySparkException):
        table.replace(failing_df, "update")
    assert rows(table.read()) == {("a", 1)}
    table.replace(table.read().withColumn("v", F.col("v") + 1), "update")
    assert rows(table.read()) == {("a", 2)}
    first_write, failed_attempt = table.superseded_paths()
    assert "/00000001." in first_write and "/00000002." in failed_attempt


@pytest.mark.parametrize("seed_rows", [0, 30_000], ids=["one_range", "many_ranges"])
def test_repeated_upserts_are_correct_and_limit_partition_growth(
    spark, folder, of, monkeypatch, seed_rows
):
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 2_000)
    expected = {str(i): i for i in range(seed_rows)}
    of(*expected.items()).write.parquet(f"{folder}/things.parquet")
    table = Table(spark, folder, "things", SCHEMA, key=["k"])
    for step in range(1, 6):
        batch = {str(step): -step, str(step + 1): -step, None: step}
        paths_before = set(table.current_paths())
        assert table.upsert(of(*batch.items())) == 3
        expected |= batch
    apply_retention(table)

    reopened = Table(spark, folder, "things")
    assert rows(reopened.read()) == set(expected.items())
    assert spark.read.parquet(f"{folder}/things.parquet").count() == seed_rows
    assert len(reopened.current_paths()) <= len(paths_before) + 1
    assert (len(reopened.current_paths()) > 10) == bool(seed_rows)
    assert len(paths_before - set(reopened.current_paths())) <= 2

    with settings(spark, LARGE_DATA_CONF):
        assert "Exchange" not in get_executed_plan(reopened.read())
        matched_df = reopened.matching(of((None, 0), ("2", 0), ("2", 1)))
        assert rows(matched_df) == {(None, 5), ("2", -2)}
        assert "Aggregate" in get_executed_plan(matched_df)


@pytest.mark.parametrize(
    "ids", [range(2_000, 2_200), range(1, 2_000, 10)], ids=["later", "among"]
)
def test_inserting_new_keys_does_not_rewrite_partitions(ranged, of, ids):
    paths_before = set(ranged.current_paths())
    assert ranged.upsert(of(*make_numbered_rows(ids))) == 200
    assert (
        paths_before < set(ranged.current_paths()) and ranged.superseded_paths() == []
    )
    assert rows(ranged.read()) == set(make_numbered_rows([*range(0, 2_000, 2), *ids]))


def test_updating_key_rewrites_only_its_partition(ranged, of):
    paths_before = set(ranged.current_paths())
    ranged.upsert(of(*make_numbered_rows([-1, 700, 5_000], value=1)))
    [rewritten_path] = paths_before - set(ranged.current_paths())
    assert ranged.superseded_paths() == [rewritten_path]
    apply_retention(ranged)
    assert rows(ranged.read().groupBy("v").count()) == {(0, 999), (1, 3)}


def test_prunes_partitions_outside_batch_key_range(ranged, of, tmp_path):
    for file in sorted(tmp_path.glob("things/*/*/*.parquet"))[:-2]:
        # Deliberately corrupt the file so that any read of it fails.
        file.write_bytes(b"not Parquet")
    batch_df = of(*make_numbered_rows([1_990, 1_998, 2_001], value=1))
    matched_df = ranged.matching(batch_df)
    assert rows(matched_df) == set(make_numbered_rows([1_990, 1_998]))
    assert "PartitionFilters: []" not in get_executed_plan(matched_df)
    ranged.upsert(batch_df)
    assert rows(ranged.matching(batch_df)) == rows(batch_df)
    assert ranged.matching(of()).collect() == [] and ranged.upsert(of()) == 0


def test_fully_overwritten_partitions_are_dropped(ranged, of):
    ranged.upsert(of(*make_numbered_rows(range(0, 2_000, 2), value=1)))
    assert rows(ranged.read().groupBy("v").count()) == {(1, 1_000)}
    assert len(ranged.current_paths()) == 10


def test_shallow_clone_upserts_into_shared_partitions_without_changing_source(
    spark, folder, ranged, of
):
    clone = Table(spark, f"{folder}/a copy", "things", SCHEMA)
    clone.start_from(ranged)
    for ids in ([4, 5], [5, 1_500]):
        clone.upsert(of(*make_numbered_rows(ids, value=1)))
    assert rows(clone.read().groupBy("v").count()) == {(0, 998), (1, 3)}
    clone.compact()
    assert rows(clone.read().groupBy("v").count()) == {(0, 998), (1, 3)}
    assert rows(ranged.read().groupBy("v").count()) == {(0, 1_000)}
    bounds = [key_ranges.get_partition_bounds([path]) for path in clone.current_paths()]
    assert list(sum(bounds, ())) == sorted(sum(bounds, ()))


def test_partition_names_support_arbitrary_key_values(spark, folder, monkeypatch):
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 4)
    schema = "day date, name string, v int"
    names = [None, "", "a/b=%", "é😀", "x" * 999, "x" * 1_000]
    keys = [(day, name) for day in (None, date(2025, 1, 2)) for name in names]
    table = Table(spark, folder, "things", schema, key=["name", "day"])
    table.upsert(make_df(spark, schema, [(*key, 0) for key in keys]))
    table.upsert(make_df(spark, schema, [(*key, 1) for key in keys[::2]]))
    assert rows(table.read()) == {(*key, 1 - n % 2) for n, key in enumerate(keys)}


def test_upsert_shuffles_new_and_rewritten_rows_once(spark, ranged, of, monkeypatch):
    shuffles = track_shuffles_per_write(monkeypatch, "v")
    with settings(spark, LARGE_DATA_CONF):
        ranged.upsert(of(*make_numbered_rows(range(0, 2_500, 5), value=1)))
    assert shuffles == {"things": [1, 1]}
    expected = dict(
        make_numbered_rows(range(0, 2_000, 2))
        + make_numbered_rows(range(0, 2_500, 5), value=1)
    )
    assert rows(ranged.read()) == set(expected.items())


def test_keys_with_long_common_prefix_are_partitioned_evenly(
    spark, folder, of, monkeypatch
):
    monkeypatch.setattr(key_ranges, "RANGE_ROWS", 10)
    table = Table(spark, folder, "things", SCHEMA, key=["k"])
    table.upsert(of(*[("x" * 99 + str(n), n) for n in range(40)]))
    assert [spark.read.parquet(path).count() for path in table.current_paths()] == [
        10
    ] * 4


def test_nondeterministic_keys_can_be_matched_after_write(spark, folder):
    table = Table(spark, folder, "things", SCHEMA, key=["k"])
    random_key = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    table.replace(spark.range(1).select(random_key().alias("k"), F.lit(0).alias("v")))
    assert table.matching(table.read()).count() == 1


def test_keyed_table_rejects_appends_and_key_changes(spark, folder, of):
    Table(spark, folder, "things", SCHEMA, key=["k"]).upsert(of(("a", 1)))
    with pytest.raises(ValueError, match="upserted"):
        Table(spark, folder, "things").append(of(("a", 2)))
    with pytest.raises(ValueError, match="has the key"):
        Table(spark, folder, "things", key=["v"]).upsert(of(("a", 2)))


def test_id_assignment_does_not_scan_existing_rows(table, of, monkeypatch):
    table.append(of(("given", 70)))
    table.append(of(("first", None)).coalesce(1), id_column="v")
    table.append(of(), id_column="v")
    table.compact()
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_scan")
        assert table.append(of(("second", None)).coalesce(1), id_column="v") == 1
    assert rows(table.read()) == {("given", 70), ("first", 71), ("second", 72)}


def test_opening_table_does_not_scan_full_commit_log(spark, folder, table, monkeypatch):
    for number in range(100):
        table._commit(table._log.latest(), [], f"batch-{number}")
    exists_calls = []
    original_exists = FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    reopened = Table(spark, folder, "things")
    assert reopened.is_written("batch-99") and not reopened.is_written("batch-100")
    assert len(exists_calls) < 30


def test_commit_log_grows_roughly_linearly_with_appends(spark, folder, table, tmp_path):
    parts = [Part(f"part-{number}") for number in range(200)]
    for count in range(1, 201):
        table._commit(table._log.latest(), parts[:count], f"batch-{count}")
    entries = [
        json.loads(file.read_text()) for file in tmp_path.glob("things/_commits/*.json")
    ]
    assert sum(len(entry["parts"]) for entry in entries) < 5 * len(parts)
    reopened = Table(spark, folder, "things")
    assert list(reopened._log.latest().parts) == parts
    assert list(reopened._state("batch-128").parts) == parts[:127]


def test_read_since_skips_parts_older_than_cutoff(spark, folder):
    table = Table(spark, folder, "events", "at timestamp_ntz", time_column="at")
    for hours in ([1, 2], [3, 9], [5]):
        table.append(
            make_df(
                spark, "at timestamp_ntz", [(time_after_start(hour),) for hour in hours]
            )
        )
    recent_df = table.read(since=str(time_after_start(5)))
    assert rows(recent_df) == {(time_after_start(5),), (time_after_start(9),)}
    assert len({file.rpartition("/")[0] for file in recent_df.inputFiles()}) == 2
