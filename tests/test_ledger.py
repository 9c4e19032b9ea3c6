import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from scenelake import scratch
from scenelake.operators.joins import Batch
from scenelake.operators.patches import GIVEN_COLUMNS
from scenelake.plans.feed import feed_parse
from scenelake.plans.operations import logs_on_day
from scenelake.plans.storage import write_day_partitions
from scenelake.schemas import GRANULE, JOB_LOG, Table
from scenelake.scratch import new_scratch_path, get_scratch_root
from scenelake.sources import ledger as ledger_module
from scenelake.sources.ledger import (
    Append,
    CommitConflictError,
    DayFilter,
    Ledger,
    Note,
    Replace,
    OverwriteDayPartitions,
    Update,
    Upsert,
    retry_on_conflict,
)
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan

NOTES = Table.of("notes", id="bigint", text="string")
OTHERS = NOTES.extended("others")


@pytest.fixture
def notes(spark):
    return lambda texts: create_local_df(
        spark, NOTES, ({"id": id, "text": text} for id, text in texts.items())
    )


def stored(ledger, table=NOTES, version=None):
    rows = Ledger(ledger.spark, ledger.root, version).read(table).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_append_upsert_and_time_travel(ledger, notes):
    assert stored(ledger) == {}
    ledger.commit(Append(NOTES, notes({1: "a", 2: "b", None: "keyless"})))
    ledger.commit(
        Upsert(NOTES, notes({2: None, 3: "c", None: "still one"})), Note("step", 2)
    )
    assert stored(ledger) == {1: "a", 2: None, 3: "c", None: "still one"}
    ledger.commit(Upsert(NOTES, notes({3: "d"})))
    ledger.commit(Append(NOTES, notes({4: "e"})), Append(OTHERS, notes({})))
    assert stored(ledger) == {1: "a", 2: None, 3: "d", 4: "e", None: "still one"}
    assert stored(ledger, version=1) == {1: "a", 2: "b", None: "keyless"}
    reopened = Ledger(ledger.spark, ledger.root)
    assert (reopened.version, reopened.notes, reopened.tables) == (
        4,
        {"step": 2},
        [NOTES, OTHERS],
    )


def test_finds_latest_version_for_any_history_length(ledger):
    for version in range(1, 19):
        ledger.commit(Note("version", version))
        assert Ledger(ledger.spark, ledger.root).notes == {"version": version}


def test_accumulated_patches_are_merged_and_compaction_removes_join(
    ledger, notes, monkeypatch
):
    monkeypatch.setattr(ledger_module, "MAX_PARTS", 2)
    for i in range(6):
        ledger.commit(Upsert(NOTES, notes({i: "own", 9: str(i)})))
        assert len({Path(path).parent for path in ledger.read(NOTES).inputFiles()}) <= 3
    expected = dict.fromkeys(range(6), "own") | {9: "5"}
    assert stored(ledger) == expected
    ledger.compact(NOTES)
    assert stored(ledger) == expected
    assert "Join" not in physical_plan(ledger.read(NOTES))


def test_small_appends_are_compacted_without_rewriting_large_part(
    ledger, notes, monkeypatch
):
    monkeypatch.setattr(ledger_module, "MAX_PARTS", 4)
    large_batch = {-number: str(number) for number in range(1, 5000)}
    ledger.commit(Append(NOTES, notes(large_batch)))
    [large_file] = ledger.read(NOTES).inputFiles()
    for i in range(10):
        ledger.commit(Append(NOTES, notes({i: "small"})))
        files = ledger.read(NOTES).inputFiles()
        assert large_file in files and len({Path(path).parent for path in files}) <= 4
    assert stored(ledger) == large_batch | dict.fromkeys(range(10), "small")


@pytest.mark.parametrize("max_parts", [2, 16])
def test_update_sets_only_specified_columns_of_existing_rows(
    spark, ledger, monkeypatch, max_parts
):
    monkeypatch.setattr(ledger_module, "MAX_PARTS", max_parts)
    table = Table.of("pairs", id="bigint", left="string", right="string")

    def make_df(*rows):
        return create_local_df(
            spark, table, (dict(zip(table.columns, row)) for row in rows)
        )

    def update(column, *rows):
        ledger.commit(
            Update(table, make_df(*rows).withColumn(GIVEN_COLUMNS, F.lit([column])))
        )

    ledger.commit(Append(table, make_df((1, "a", "b"), (2, "a", "b"), (3, "a", "b"))))
    update(
        "left",
        (1, None, "unmeant"),
        (2, "c", "unmeant"),
        (4, "too early", None),
        (5, "unknown", None),
    )
    ledger.commit(Upsert(table, make_df((2, "whole", "row"))))
    ledger.commit(Append(table, make_df((4, "a", "b"))))
    update("right", (1, "unmeant", "d"), (2, "unmeant", "d"))
    assert sorted(ledger.read(table).collect()) == [
        (1, None, "d"),
        (2, "whole", "d"),
        (3, "a", "b"),
        (4, "a", "b"),
    ]


def test_read_filtered_by_batch_returns_latest_rows_for_its_keys_only(ledger, notes):
    ledger.commit(Append(NOTES, notes(dict.fromkeys([1, 2, 3, None], "old"))))
    ledger.commit(Upsert(NOTES, notes({2: "patched", 3: "patched"})))
    ledger.commit(Upsert(NOTES, notes({2: "newest", 4: "added"})))
    batch = Batch.of(notes(dict.fromkeys([2, 4, 5, None])))
    assert dict(ledger.read(NOTES, near=batch).collect()) == {
        2: "newest",
        4: "added",
        None: "old",
    }
    assert ledger.unrecorded(batch, NOTES, OTHERS).collect() == [(5, None)]


def test_failed_commit_leaves_all_tables_unchanged(ledger, notes, spark):
    ledger.commit(Replace(NOTES, notes({1: "a"})))
    failing_df = spark.range(1).withColumn("text", F.raise_error("made-up failure"))
    with pytest.raises(PySparkException):
        ledger.commit(
            Replace(NOTES, notes({1: "b"})),
            Append(OTHERS, failing_df),
            Note("done", True),
        )
    assert (stored(ledger), stored(ledger, OTHERS), ledger.notes) == ({1: "a"}, {}, {})


def test_retained_versions_do_not_reference_unused_folders(ledger, notes):
    for change_type in (Replace, Replace, Upsert, Replace):
        ledger.commit(change_type(NOTES, notes({ledger.version: "text"})))
    stale = Ledger(ledger.spark, ledger.root, version=1)
    assert [
        len(paths)
        for paths in (stale.unused_folders(), *map(ledger.unused_folders, (1, 2, 9)))
    ] == [0, 3, 1, 0]

    [unused_folder] = ledger.unused_folders(2)
    version_files = [
        Ledger(ledger.spark, ledger.root, version).read(NOTES).inputFiles()
        for version in (1, 3, 4)
    ]
    assert [Path(unused_folder).name in "".join(files) for files in version_files] == [
        True,
        False,
        False,
    ]


def test_stale_writer_conflicts_only_on_same_table(ledger, notes):
    same_table_writer, other_table_writer = (
        Ledger(ledger.spark, ledger.root) for _ in range(2)
    )
    ledger.commit(Replace(NOTES, notes({1: "first"})))
    with pytest.raises(CommitConflictError):
        same_table_writer.commit(Replace(NOTES, notes({1: "second"})))
    other_table_writer.commit(Replace(OTHERS, notes({1: "other"})))
    assert (stored(ledger), stored(ledger, OTHERS)) == ({1: "first"}, {1: "other"})


def test_concurrent_commits_do_not_lose_updates(ledger):
    @retry_on_conflict
    def increment_count(writer):
        writer.commit(Note("count", writer.notes.get("count", 0) + 1))

    with ThreadPoolExecutor(8) as pool:
        for _ in range(5):
            list(
                pool.map(
                    increment_count,
                    [Ledger(ledger.spark, ledger.root) for _ in range(8)],
                )
            )
    ledger.refresh()
    assert ledger.notes == {"count": 40}


def test_commit_rejects_schema_mismatch_and_multiple_changes_to_one_table(
    ledger, notes
):
    ledger.commit(Replace(NOTES.without("text"), notes({1: "a"})))
    with pytest.raises(ValueError, match="migrate"):
        ledger.commit(Append(NOTES, notes({2: "b"})))
    with pytest.raises(ValueError, match="once"):
        ledger.commit(Append(OTHERS, notes({})), Append(OTHERS, notes({})))


def test_day_filter_prunes_partitions(ledger, spark):
    ledger.commit(Append(JOB_LOG, create_local_df(spark, JOB_LOG)))
    assert ledger.read(JOB_LOG).isEmpty()
    log_rows = [{"id": day, "logged_at": datetime(2021, 3, day, 12)} for day in (1, 2)]
    ledger.commit(Append(JOB_LOG, create_local_df(spark, JOB_LOG, log_rows)))
    day_df = ledger.read(JOB_LOG, DayFilter("logged_at", [date(2021, 3, 2)]))
    assert [row["id"] for row in day_df.collect()] == [2]
    assert {Path(path).parent.name for path in day_df.inputFiles()} == {
        "day=2021-03-02"
    }


def test_logs_on_day_reads_only_matching_partition(spark, sample_dir, tmp_path):
    write_day_partitions(spark, sample_dir, work_dir=str(tmp_path))
    logs_df = logs_on_day(spark, str(tmp_path))
    assert {Path(path).parent.name for path in logs_df.inputFiles()} == {
        "day=2021-03-21"
    }
    assert_same_rows(logs_df, logs_on_day(spark, sample_dir))


def test_day_partitioning_is_preserved_and_upserted_row_moves_to_new_day(spark, ledger):
    def make_granules(**day_by_uuid):
        rows = (
            {"uuid": uuid, "ingestion_date": datetime(2021, 3, day)}
            for uuid, day in day_by_uuid.items()
        )
        return create_local_df(spark, GRANULE, rows)

    def read_day(day):
        return ledger.read(GRANULE, DayFilter("ingestion_date", [date(2021, 3, day)]))

    ledger.commit(Replace(GRANULE, make_granules(kept=1, moved=1, replaced=2)))
    ledger.commit(
        OverwriteDayPartitions(
            replace(GRANULE, day_of="ingestion_date"), make_granules(new=2)
        )
    )
    ledger.commit(Upsert(GRANULE, make_granules(moved=2)))
    assert [
        sorted(row["uuid"] for row in read_day(day).collect()) for day in (1, 2)
    ] == [["kept"], ["moved", "new"]]
    ledger.commit(Replace(GRANULE, ledger.read(GRANULE)))
    assert {Path(path).parent.name for path in read_day(2).inputFiles()} == {
        "day=2021-03-02"
    }


def test_day_partitions_round_trip_and_overwrite_independently(spark, odd_dir, ledger):
    partitioned_table = replace(GRANULE, day_of="ingestion_date")
    granules_df = read_table(spark, odd_dir, GRANULE)
    ledger.commit(OverwriteDayPartitions(partitioned_table, granules_df))
    assert ledger.read(partitioned_table).dtypes == granules_df.dtypes
    assert_same_rows(ledger.read(partitioned_table), granules_df)

    for day in (date(2021, 3, 18), None):
        in_partition = F.col("ingestion_date").cast("date").eqNullSafe(day)
        replacement_df = granules_df.where(in_partition).orderBy("uuid").limit(1)
        ledger.commit(OverwriteDayPartitions(partitioned_table, replacement_df))
        granules_df = granules_df.where(~in_partition).union(replacement_df)
        assert_same_rows(ledger.read(partitioned_table), granules_df)

    with pytest.raises(ValueError, match="day folders"):
        ledger.commit(OverwriteDayPartitions(NOTES, granules_df))


def test_metric_is_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: time.sleep(1) or {})
    )
    monkeypatch.setattr(scratch, "_REPORT_WAIT_SECONDS", 0.01)
    assert scratch.materialize_with_metric(spark.range(5), F.sum("id"))[1] == 10


def test_size_estimates_stay_bounded_across_materialized_joins(spark):
    df = spark.range(3)
    for _ in range(9):
        df = scratch.materialize(df.join(df, "id"))
    assert (
        len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= 100
    )
    assert sorted(df.collect()) == [(0,), (1,), (2,)]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "label")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_unpacked_pages_are_removed_after_ingestion(spark, odd_dir):
    before = set(Path(get_scratch_root(spark)).glob("*/pages-*"))
    assert (
        feed_parse(spark, odd_dir).count()
        and set(Path(get_scratch_root(spark)).glob("*/pages-*")) == before
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_spark)
