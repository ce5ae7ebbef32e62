from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokehouse.errors import ConcurrentCommitError
from spokehouse.runtime import scratch
from spokehouse.runtime.filesystem import Location
from spokehouse.runtime.threads import run_concurrently
from spokehouse.sources.store import HELD_COLUMN, TableStore
from tests.builders import make_df, collect_dict
from tests.expected import assert_same_rows


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "a store+with odd%20name")


def make_counts_df(spark, *rows):
    return make_df(spark, "key string, n bigint", rows).coalesce(1)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_commits_are_atomic_for_readers(spark, location):
    writer = TableStore(spark, location)
    writer.replace("a", make_counts_df(spark, ("x", 1)))
    writer.commit(run=1)
    writer.replace("a", make_counts_df(spark, ("x", 2)))
    writer.replace("b", make_counts_df(spark))

    old_snapshot = TableStore(spark, location)
    writer.commit(run=2)
    new_snapshot = TableStore(spark, location)
    assert (
        old_snapshot.names,
        old_snapshot.notes,
        old_snapshot.table("a").collect(),
    ) == (["a"], {"run": 1}, [("x", 1)])
    assert (
        new_snapshot.names,
        new_snapshot.notes,
        new_snapshot.table("a").collect(),
    ) == (["a", "b"], {"run": 2}, [("x", 2)])
    (superseded_path,) = new_snapshot.superseded()
    assert superseded_path.split("/")[-1] in old_snapshot.files("a")[0]


def test_concurrent_commit_fails_for_second_writer(spark, location):
    first_writer = TableStore(spark, location)
    second_writer = TableStore(spark, location)
    first_writer.commit(winner="first")
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(winner="second")
    assert TableStore(spark, location).notes == {"winner": "first"}


def test_merge_upserts_or_aggregates_with_null_safe_keys(
    spark, location, at_both_scales
):
    store = TableStore(spark, location)
    store.merge("t", make_counts_df(spark, ("a", 1), ("b", 1), (None, 1)), ["key"])
    store.merge("t", make_counts_df(spark, ("a", 5), ("c", 5)), ["key"])
    store.merge(
        "t", make_counts_df(spark, (None, 10), ("c", 10), ("d", 10)), ["key"], add_up
    )
    store.merge("t", make_counts_df(spark, ("e", 7)), ["key"], add_up)
    store.commit()
    expected = [("a", 5), ("b", 1), (None, 11), ("c", 15), ("d", 10), ("e", 7)]
    assert_same_rows(TableStore(spark, location).table("t").collect(), expected)


def test_merge_into_large_table_preserves_unaffected_files(spark, location, as_if_huge):
    store = TableStore(spark, location)
    store.replace(
        "t", make_counts_df(spark, ("a", 1), ("b", 1)).repartitionByRange(2, "key")
    )
    files_before = set(store.files("t"))
    store.merge("t", make_counts_df(spark, ("a", 2)), ["key"])
    assert len(files_before & set(store.files("t"))) == 1
    assert collect_dict(store.table("t"), "key", "n") == {"a": 2, "b": 1}

    files_before = set(store.files("t"))
    store.merge(
        "t", make_counts_df(spark, ("a", 0), ("b", 0), ("c", 3)), ["key"], add_up
    )
    assert files_before < set(store.files("t"))
    assert sorted(store.table("t").collect()) == [("a", 2), ("b", 1), ("c", 3)]


def test_repeated_appends_trigger_compaction(spark, location, monkeypatch):
    monkeypatch.setattr("spokehouse.sources.store.FOLDERS_PER_COMPACTION", 3)
    store = TableStore(spark, location)
    for i in range(13):
        store.append(
            "t", make_counts_df(spark, ("all", 1), (f"only {i}", 1)), combine=add_up
        )
    assert len({file.split("/")[-2] for file in store.files("t")}) == 3
    assert sorted(
        row.n for row in store.table("t").filter("key = 'all'").collect()
    ) == [1, 3, 9]
    assert add_up(store.table("t")).count() == 14


def test_replaced_file_list_is_bounded(spark, location, as_if_huge, monkeypatch):
    monkeypatch.setattr("spokehouse.sources.store.MAX_REPLACED_FILES", 1)
    store = TableStore(spark, location)
    store.replace(
        "t",
        make_counts_df(spark, ("a", 1), ("b", 1), ("c", 1)).repartitionByRange(
            3, "key"
        ),
    )
    for key in "ab":
        store.merge("t", make_counts_df(spark, (key, 2)), ["key"], add_up)
    assert len({file.split("/")[-2] for file in store.files("t")}) == 1
    assert sorted(store.table("t").collect()) == [("a", 3), ("b", 3), ("c", 1)]


def test_held_rows_are_visible_only_to_writer(spark, location):
    store = TableStore(spark, location)
    store.replace(
        "t",
        make_counts_df(spark, ("done", 1), ("open", 2)).withColumn(
            HELD_COLUMN, when(col("n") == 2, True)
        ),
    )
    assert store.last_write("t").filter(HELD_COLUMN).collect() == [("open", 2, True)]
    store.append("t", make_counts_df(spark, ("settled", 3)))
    assert sorted(store.table("t").collect()) == [("done", 1), ("settled", 3)]


def test_loop_state_retains_only_latest_checkpoint(spark):
    with scratch.LoopState() as state:
        first_df = state.replace(spark.range(3))
        second_df = state.replace(first_df.filter("id > 0"))
        files = [Location(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 2
    assert not files[1].exists()


def test_retract_handles_special_characters_in_partition_values(spark, location):
    store = TableStore(spark, location)
    store.append(
        "t",
        make_counts_df(spark, ("2019 r", 1), ("01/%*", 2), ("007", 3)),
        partition_by=["key"],
    )
    store.append("t", make_counts_df(spark))
    store.append("t", make_counts_df(spark, ("2019 r", 4)))
    store.retract("t", make_counts_df(spark, ("2019 r", 1)))
    assert_same_rows(
        store.table("t").collect(), [("01/%*", 2), ("007", 3), ("2019 r", 4)]
    )


def test_csv_round_trip_preserves_values(spark, location):
    names = [
        ' Pier, "North" ',
        "Café 🚲",
        "back\\slash",
        "#1",
        "two\nlines",
        "null",
        "",
        None,
    ]
    rows = [
        (name, 0.1 + 0.2, datetime(2023, 3, 12, 2, 30, 0, 123456), date(1, 1, 1))
        for name in names
    ]
    store = TableStore(spark, location)
    store.replace(
        "t",
        make_df(spark, "name string, x double, at timestamp_ntz, day date", rows),
        file_format="csv",
    )
    assert_same_rows(store.table("t").collect(), rows)


def test_tables_can_be_queried_by_name(spark, location):
    store = TableStore(spark, location)
    store.replace("tallies", make_counts_df(spark, ("a", 3)))
    store.register_views()
    assert spark.sql("SELECT n FROM tallies").first().n == 3
    with pytest.raises(KeyError, match="tallies"):
        store.table("absent")


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_context_deletes_only_its_own_files_on_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
    exists = [
        Location(spark, df.inputFiles()[0]).exists() for df in (unscoped_df, scoped_df)
    ]
    assert exists == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
