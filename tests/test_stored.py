from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.session import (
    resolve_output_folder,
    setting,
    get_checkpoint_dir,
    create_small_dataframe,
)
from forecourt.sources import commits, stored
from forecourt.sources.stored import StoredTable
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.together

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, SCHEMA)


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, output):
    assert StoredTable(spark, output, schema=SCHEMA).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_reader_keeps_snapshot_after_table_is_replaced(spark, rows, output):
    table = StoredTable(spark, output)
    snapshot_df = table.replace(rows(("a", 1)))
    table.replace(rows(("b", 2)))
    assert collect_sorted_tuples(snapshot_df) == [("a", 1)]
    assert collect_sorted_tuples(StoredTable(spark, output).read()) == [("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, rows, output):
    table = StoredTable(spark, output, ["key"])
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "IF(id = 7, raise_error('stop'), id) AS value"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.upsert(failing_df, batch=0)
    assert collect_sorted_tuples(table.read()) == [("a", 1)] and not table.holds(0)


def test_append_adds_rows_and_records_batch_id(spark, rows, output):
    table = StoredTable(spark, output)
    for batch_id, batch_df in enumerate([rows(("a", 1)), rows(), rows(("a", 1))]):
        table.append(batch_df, batch_id)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]
    assert table.holds(1) and not table.holds(3)


@pytest.mark.alone
def test_upsert_replaces_by_key_before_and_after_compaction(
    spark, rows, output, monkeypatch
):
    monkeypatch.setattr(stored, "MIN_FOLDED", 4)
    table = StoredTable(spark, output, ["key"])
    expected = {}
    for batch_id, keys in enumerate([["a", None], ["b"], [None, "b"], ["a"], [None]]):
        expected |= dict.fromkeys(keys, batch_id)
        table.upsert(rows(*[(key, batch_id) for key in keys]), batch_id)
        actual = collect_sorted_tuples(StoredTable(spark, output).read())
        assert len(actual) == len(expected) and dict(actual) == expected
    assert len(table.commits.current()) == 2 and table.holds(0)


@pytest.mark.alone
@pytest.mark.parametrize("key", [["key"], []])
def test_small_writes_are_compacted_without_rewriting_large_commit(
    spark, rows, output, monkeypatch, key
):
    monkeypatch.setattr(stored, "MIN_FOLDED", 3)
    table = StoredTable(spark, output, key)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "id AS value"))
    (large_commit,) = table.commits.current()
    for batch_id in range(5):
        (table.upsert if key else table.append)(
            rows((str(batch_id % 2), -1 - batch_id)), batch_id
        )
    assert (
        table.commits.current()[0] == large_commit and len(table.commits.current()) == 2
    )
    result_df = StoredTable(spark, output).read()
    assert result_df.count() == (50_000 if key else 50_005)
    assert collect_sorted_tuples(result_df.filter("value < 0"), "value") == [
        (n,) for n in range(-5, -3 if key else 0)
    ]


@pytest.mark.alone
def test_long_commit_log_needs_few_file_existence_checks(
    spark, rows, output, monkeypatch
):
    StoredTable(spark, output).append(rows(("a", 1)), 7)
    commit_bytes = Path(output, "_commits", f"{0:010d}.json").read_bytes()
    for version in range(1, 10_000):
        Path(output, "_commits", f"{version:010d}.json").write_bytes(commit_bytes)
    checked_paths = []
    monkeypatch.setattr(
        commits,
        "exists",
        lambda _, path: checked_paths.append(path) or Path(path).exists(),
    )

    table = StoredTable(spark, output)
    assert table.commits.count() == 10_000 and len(checked_paths) < 30
    checked_paths.clear()
    assert table.holds(7) and len(checked_paths) == 1


def test_accumulate_aggregates_new_and_existing_rows_by_key(spark, rows, output):
    table = StoredTable(spark, output, ["key"])
    for batch_df in (rows(("a", 1), ("a", 2), (None, 1)), rows((None, 5), ("b", 1))):
        table.accumulate(batch_df, [F.sum("value").alias("value")])
    assert collect_sorted_tuples(table.read()) == [(None, 6), ("a", 3), ("b", 1)]


@pytest.mark.alone
def test_output_defaults_to_unique_folder_under_checkpoint_dir(spark, tmp_path):
    get_checkpoint_dir(spark)
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            first = resolve_output_folder(spark, None)
            second = resolve_output_folder(spark, None)
    assert first != second and first.startswith(f"{tmp_path}/")
