"""Tests for table storage, upserts and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, expr, lit

from tests.support import collect_tuples, work_done
from tiepoint.operators.upsert import upsert
from tiepoint.sources import keyed, tables
from tiepoint.sources.keyed import KeyedTable
from tiepoint.sources.scratch import ScratchDirectory, get_checkpoint_dir
from tiepoint.sources.tables import BatchLog, DatePartitionedTable, Table

INITIAL_ROWS = [
    ("a", "2025-01-01", 1),
    ("b", "2025-01-02", 2),
    ("c", "2025-01-03", 3),
    ("d", None, 4),
]


def make_dated_df(spark, rows):
    return spark.createDataFrame(rows, "id string, day string, n int").withColumn(
        "day", col("day").cast("date")
    )


@pytest.fixture
def table(spark, place) -> KeyedTable:
    keyed_table = KeyedTable(place / "it's a table", "day", "id", "n")
    keyed_table.replace(make_dated_df(spark, INITIAL_ROWS))
    return keyed_table


def test_upsert_moves_and_deletes_rows_and_skips_unchanged_partitions(spark, table):
    original_files = table.read_dates({"2025-01-03"}).inputFiles()
    updates_df = make_dated_df(
        spark, [("a", "2025-01-02", 9), ("c", "2025-01-03", 3), (None, "2025-01-04", 5)]
    )
    keys_df = updates_df.select("id").union(spark.sql("SELECT 'd'"))

    assert upsert(table, updates_df, keys_df, table.dates_holding(keys_df)) == {
        "2025-01-01",
        "2025-01-02",
        "2025-01-04",
        None,
    }
    assert collect_tuples(table.read()) == [
        (None, "2025-01-04", 5),
        ("a", "2025-01-02", 9),
        *INITIAL_ROWS[1:3],
    ]
    assert table.read_dates({"2025-01-03"}).inputFiles() == original_files
    assert upsert(table, updates_df, keys_df, table.dates_holding(keys_df)) == set()
    assert table.version() == 2


def test_new_records_are_appended_until_partition_needs_compaction(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DATE", 3)
    files = [set(table.read_dates({"2025-01-01"}).inputFiles())]
    for key in "xyz":
        updates_df = make_dated_df(spark, [(key, "2025-01-01", 0)])
        upsert(
            table, updates_df, updates_df.select("id"), table.dates_holding(updates_df)
        )
        files.append(set(table.read_dates({"2025-01-01"}).inputFiles()))
    assert files[0] < files[1] < files[2] and len(files[3]) == 1
    assert table.read().count() == 7


def test_partition_rewrite_does_not_shuffle_unchanged_rows(spark, place):
    table = DatePartitionedTable(place / "table", "day")
    table.replace(
        spark.range(3000).selectExpr(
            "string(nullif(id, 0)) AS id", "DATE '2025-01-01' AS day", "0 AS n"
        )
    )
    changed_rows = [(None, "2025-01-01", 1), ("7", "2025-01-02", 1)]
    updates_df = make_dated_df(spark, changed_rows)
    with work_done(spark) as metrics:
        upsert(table, updates_df, updates_df.select("id"), {"2025-01-01"})
    assert metrics["shuffled"] < 100
    assert (collect_tuples(table.read().filter("n = 1")), table.read().count()) == (
        changed_rows,
        3000,
    )


def test_repeatedly_updated_partition_is_compacted(spark, place, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DATE", 3)
    table = DatePartitionedTable(place / "table", "day")
    table.replace(make_dated_df(spark, [(key, None, 0) for key in "wxyz"]))
    for key in "xyz":
        updates_df = make_dated_df(spark, [(key, None, 1)])
        upsert(table, updates_df, updates_df.select("id"), {None})
    assert len(table.read().inputFiles()) == 1
    assert collect_tuples(table.read(), "id", "n") == [
        ("w", 0),
        ("x", 1),
        ("y", 1),
        ("z", 1),
    ]


def test_max_timestamp_reflects_deletes_without_a_scan(spark, place):
    timestamps = {
        "a": "-0001-01-01",
        "b": "9999-12-31 00:00:00.5",
        "c": "+10000-01-01",
        "d": "+10001-01-01",
    }
    timestamp_col = create_map(
        *(lit(item) for pair in timestamps.items() for item in pair)
    )[col("id")].cast("timestamp_ntz")
    table = KeyedTable(place / "stamped", "day", "id", "at")
    df = make_dated_df(spark, INITIAL_ROWS).withColumn("at", timestamp_col)
    table.replace(df)
    upsert(table, df.limit(0), spark.sql("SELECT 'd' AS id"), {None})
    with work_done(spark) as metrics:
        assert table.greatest_stamp() == "+10000-01-01 00:00:00"
    assert not metrics


def test_key_index_grows_with_table_and_is_not_shuffled_on_lookup(
    spark, table, monkeypatch, configure
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 4000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table.amend(
        spark.range(3000).selectExpr(
            "string(id) AS id", "DATE '2025-02-01' AS day", "0 AS n"
        )
    )
    keys_df = spark.sql("VALUES ('b'), ('d'), ('17'), ('unknown') AS t(id)")
    with work_done(spark) as metrics:
        assert table.dates_holding(keys_df) == {"2025-01-02", None, "2025-02-01"}
    assert metrics["shuffled"] < 10
    assert ["/_keys/" in path for path in table.superseded()] == [True]
    assert [
        entry.name for entry in spark.catalog.listTables() if not entry.isTemporary
    ] == []


def test_date_partitioned_table_can_be_opened_as_keyed_table(spark, place):
    DatePartitionedTable(place / "table", "day").replace(
        make_dated_df(spark, INITIAL_ROWS)
    )
    table = KeyedTable(place / "table", "day", "id", "n")
    assert table.dates_holding(spark.sql("SELECT 'a' AS id")) == {"2025-01-01"}
    assert collect_tuples(table.read()) == INITIAL_ROWS


def test_failed_write_is_not_visible_to_readers(spark, table):
    failing_df = make_dated_df(spark, INITIAL_ROWS).withColumn(
        "n", expr("if(n = 3, raise_error('cut off'), 0)")
    )
    with pytest.raises(Exception, match="cut off"):
        table.replace(failing_df)
    assert collect_tuples(table.read()) == INITIAL_ROWS


def test_write_conflict_raises_and_preserves_first_commit(spark, table):
    def commit_concurrent_write(df):
        DatePartitionedTable(table.location, "day").replace(
            make_dated_df(spark, INITIAL_ROWS[:1])
        )
        return df

    with pytest.raises(FileExistsError):
        table.replace(
            make_dated_df(spark, INITIAL_ROWS[1:]), finish=commit_concurrent_write
        )
    assert collect_tuples(table.read()) == INITIAL_ROWS[:1]


def test_replaced_rows_stay_readable_and_are_listed_for_retention(spark, table):
    table.replace_dates(make_dated_df(spark, []), {"2025-01-01"})
    assert [Path(path).name for path in table.superseded()] == ["day=2025-01-01"]
    table.replace(make_dated_df(spark, []))
    assert table.read().dtypes == table.read(1).dtypes
    assert (collect_tuples(table.read()), collect_tuples(table.read(1))) == (
        [],
        INITIAL_ROWS,
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, place, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"})
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload",
        "date_add(DATE '2025-01-01', int(if(id % 3 = 0, 0, 1 + id % 40))) AS day",
    )
    table = DatePartitionedTable(place / "table", "day")
    table.replace(df)
    assert len(table.read_dates({"2025-01-01"}).inputFiles()) >= 3
    assert table.read().count() == 90_000


def test_summary_table_has_one_sorted_file_per_partition(spark, place):
    table = DatePartitionedTable(
        place / "table",
        "day",
        ["id"],
        one_file_per_date=True,
        descriptions={"id": "A name."},
    )
    table.replace(make_dated_df(spark, [(key, "2025-01-01", 1) for key in "cadb"]))
    (file,) = table.read().inputFiles()
    assert pq.ParquetFile(urlparse(file).path).read()["id"].to_pylist() == list("abcd")


def test_replace_increments_version_and_sets_label(spark, place):
    table = Table(place / "table")
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(1, 6):
        table.replace(spark.range(version), label=f"batch {version}")
        assert (table.version(), table.label(), table.read().count()) == (
            version,
            f"batch {version}",
            version,
        )


def test_batch_log_ignores_duplicate_batch_id(spark, place):
    log = BatchLog(place / "log", "id bigint")
    assert collect_tuples(log.read()) == []
    log.record(0, spark.range(2))
    log.record(0, spark.range(5))
    assert collect_tuples(log.read()) == [(0, 0), (1, 0)]


def test_scratch_directory_is_under_checkpoint_dir_and_deletes_only_itself(spark):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    with ScratchDirectory(spark) as outer:
        materialized_df = outer.hold(spark.range(3))
        with ScratchDirectory(spark) as inner:
            inner_dir = Path(urlparse(inner.path).path)
            assert inner_dir.parent == checkpoint_dir and inner_dir.exists()
        assert not inner_dir.exists()
        assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
