"""Tests for upserts, key constraints and failure recovery in stored tables."""

import itertools
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from loadcast.functions.timegrid import DAY, MICROSECOND, SLOT
from loadcast.schemas import DEMAND, LONG, TEXT, nullable_fields, required_fields
from loadcast.sources.keyed_table import GroupedTable, KeyedTable, RetentionPolicy
from tests.helpers import make_df, collect_sorted
from tests.seasonal_data import TICK, demand_rows

SCHEMA = StructType(
    required_fields(TEXT, "key") + nullable_fields(LONG, "value", "stamp")
)


def write(table: KeyedTable, *rows: tuple) -> None:
    table.upsert(make_df(table.spark, [(*row, None)[:3] for row in rows], SCHEMA))


def read_key_values(table: KeyedTable) -> list[tuple]:
    return collect_sorted(table.read(), "key", "value")


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    keyed_table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])
    keyed_table.load(make_df(spark, [("a", 1, None), ("b", 2, None)], SCHEMA))
    return keyed_table


def test_upsert_updates_inserts_and_preserves_other_rows(table):
    before_df = table.read()
    for _ in range(2):
        write(table, ("b", None), ("c", 3))
        assert read_key_values(table) == [("a", 1), ("b", None), ("c", 3)]
    assert collect_sorted(before_df, "key", "value") == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    ("rows", "message"),
    [([("c", 1), ("c", 2)], "Repeated key"), ([(None, 1)], "Required field")],
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, rows, message):
    with pytest.raises(PySparkException, match=message):
        write(table, ("a", 9), *rows)
    assert read_key_values(table) == [("a", 1), ("b", 2)]
    write(table, ("a", 9))
    assert read_key_values(table) == [("a", 9), ("b", 2)]


def test_read_ignores_uncommitted_files(table):
    write(table, ("a", 9))
    next(Path(table.path).glob("*changes*/_SUCCESS")).unlink()
    write(table, ("c", 3))
    assert read_key_values(table) == [("a", 1), ("b", 2), ("c", 3)]


def test_compaction_preserves_rows_and_deletes_no_folders(table):
    write(table, ("b", 5))
    write(table, ("c", 6))
    assert table.obsolete_folders() == []
    table.compact()
    assert read_key_values(table) == [("a", 1), ("b", 5), ("c", 6)]
    assert all("snapshot" in file for file in table.read().inputFiles())
    assert [Path(folder).is_dir() for folder in table.obsolete_folders()] == [True] * 3
    write(table, ("a", 7))
    assert read_key_values(table) == [("a", 7), ("b", 5), ("c", 6)]


def test_cleanup_bounds_folder_count_without_breaking_recent_readers(spark, table):
    table.load(make_df(spark, [(f"k{i}", 0, None) for i in range(20)], SCHEMA))
    expected = dict(read_key_values(table))
    listings = []
    for i in range(1, 25):
        before_df = table.read()
        expected_before = sorted(expected.items())
        write(table, (f"k{i % 15}", i))
        expected[f"k{i % 15}"] = i
        table.tidy(RetentionPolicy(max_change_sets=3))
        listings.append([folder.name for folder in Path(table.path).iterdir()])
        assert collect_sorted(before_df, "key", "value") == expected_before
    assert (
        read_key_values(table) == sorted(expected.items())
        and max(map(len, listings)) <= 9
    )
    assert any("merged" in name for name in listings[5]) and not set(listings[0]) & set(
        listings[-1]
    )


def test_cleanup_deletes_only_folders_written_by_same_instance(spark, table):
    (Path(table.path) / "notes").mkdir()
    existing_folders = set(Path(table.path).iterdir())
    reopened = KeyedTable(spark, table.path, SCHEMA, ["key"])
    write(reopened, ("a", 5))
    reopened.compact()

    # Simulate a crash partway through deleting the superseded change set.
    next(Path(table.path).glob("*changes*/*.parquet")).unlink()
    for _ in range(2):
        assert read_key_values(reopened) == [("a", 5), ("b", 2)]
        reopened.tidy(RetentionPolicy(grace=0))
    assert len(set(Path(table.path).iterdir()) - existing_folders) == 1 and all(
        folder.exists() for folder in existing_folders
    )
    assert len(reopened.obsolete_folders()) == 1 and reopened.stored_rows() == 4


def test_compacted_table_prunes_partitions_by_day(spark, store):
    table = store.live[DEMAND]
    table.load(make_df(spark, demand_rows({"a": 1}, TICK - 3 * DAY), DEMAND.schema))
    table.upsert(make_df(spark, [(TICK, "a", 9)], DEMAND.schema))
    table.compact()
    today_df = table.read_between(TICK, TICK)
    assert (
        collect_sorted(today_df, "load_mw") == [(9,)]
        and table.read().count() == 3 * 96 + 1
    )
    assert (
        len({Path(file).parent for file in today_df.inputFiles()})
        == 1
        < len(table.read().inputFiles())
    )


def test_create_does_not_overwrite_existing_table(spark, tmp_path, table):
    new_table = KeyedTable(spark, str(tmp_path / "fresh"), SCHEMA, ["key"])
    assert read_key_values(new_table) == []
    for keyed_table in (new_table, table):
        keyed_table.create()
    assert (
        spark.read.parquet(*new_table.read().inputFiles()).columns[:3] == SCHEMA.names
    )
    assert (read_key_values(new_table), read_key_values(table)) == (
        [],
        [("a", 1), ("b", 2)],
    )


@pytest.mark.parametrize(
    "order",
    list(itertools.permutations([("a", 10, 1), ("a", 20, 2), ("a", None, 3)]))[::2],
)
def test_precedence_overrides_write_order_across_compaction(spark, table, order):
    precedence_table = KeyedTable(
        spark, table.path, SCHEMA, ["key"], precedence=["stamp"]
    )
    for position, row in enumerate(order):
        write(precedence_table, row, row)
        if position == 0:
            precedence_table.compact()
    assert read_key_values(precedence_table) == [("a", None), ("b", 2)]


def test_time_range_read_skips_out_of_range_data(spark, store):
    table = store.live[DEMAND]
    table.load(
        make_df(
            spark, demand_rows({"a": 1}, TICK - DAY, TICK - SLOT), DEMAND.schema
        ).coalesce(1)
    )
    table.upsert(
        make_df(spark, [(TICK, "a", 2), (TICK + MICROSECOND, "a", 3)], DEMAND.schema)
    )

    # Corrupt the older file's data pages so that a read succeeds only if it skips them.
    older_file = next(Path(table.path).glob("*snapshot*/*.parquet"))
    older_file.write_bytes(b"PAR1" + bytes(200) + older_file.read_bytes()[204:])
    older_file.with_name(f".{older_file.name}.crc").unlink()
    assert collect_sorted(table.read_between(TICK, TICK), "load_mw") == [(2,)]
    assert table.keys(since=TICK).count() == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_grouped_upsert_replaces_entire_group(spark, tmp_path):
    grouped_table = GroupedTable(spark, str(tmp_path / "groups"), SCHEMA, ["key"])
    write(grouped_table, ("a", 1), ("a", 2), ("b", 3), ("", 4))
    write(grouped_table, ("a", 5))
    assert read_key_values(grouped_table) == [("", 4), ("a", 5), ("b", 3)]
    grouped_table.compact()
    write(grouped_table, ("b", 6), ("b", 7))
    assert read_key_values(grouped_table) == [("", 4), ("a", 5), ("b", 6), ("b", 7)]


def test_merging_late_writes_does_not_create_one_file_per_day(spark, store):
    table = store.live[DEMAND]
    table.load(make_df(spark, demand_rows({"a": 1}), DEMAND.schema))
    for load in (8, 9):
        table.upsert(
            make_df(
                spark,
                [(TICK - days * DAY, "a", load) for days in range(28)],
                DEMAND.schema,
            )
        )
    table.tidy(RetentionPolicy(max_change_sets=0, grace=0))
    assert 1 <= len(list(Path(table.path).glob("*merged*/**/*.parquet"))) <= 8
    assert collect_sorted(table.read_between(TICK - DAY, TICK - DAY), "load_mw") == [
        (9,)
    ]


def test_cleanup_deletes_fully_superseded_groups_without_rewriting_new_files(
    spark, tmp_path
):
    grouped_table = GroupedTable(spark, str(tmp_path), SCHEMA, ["key"])
    retention = RetentionPolicy(max_change_sets=0, grace=0)
    grouped_table.load(make_df(spark, [("a", 0, None)], SCHEMA))
    for value in (1, 2):
        written_files = grouped_table.upsert(
            make_df(spark, [("a", value, None), ("b", value, None)], SCHEMA)
        ).inputFiles()
        for _ in range(2):
            grouped_table.tidy(retention)
            assert (
                set(grouped_table.read().inputFiles()) == set(written_files)
                and grouped_table.stored_rows() == 2
            )
    write(grouped_table, ("a", 3))
    grouped_table.tidy(retention)
    assert (
        read_key_values(grouped_table) == [("a", 3), ("b", 2)]
        and grouped_table.stored_rows() == 2
    )
