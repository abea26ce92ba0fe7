"""Tests for keyed table upserts, scoped reads and the shared folder."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from quarterwatt.columns import TIMESTAMP, ZONE
from quarterwatt.functions.clock import DAY
from quarterwatt.operators import incremental
from quarterwatt.operators.incremental import Scope, blocks_of
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.storage.workspace import JobFolder, materialize, get_shared_folder
from tests.market import timestamp_at
from tests.outputs import values

SCHEMA = "zone_id bigint, datetime_utc timestamp, version int"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, [ZONE, TIMESTAMP])


@pytest.fixture
def days(spark):
    """Return a factory that builds a DataFrame from a mapping of day offsets to versions."""
    return lambda versions: spark.createDataFrame(
        [
            (1, timestamp_at("12:00") + day * DAY, version)
            for day, version in versions.items()
        ],
        SCHEMA,
    )


def test_upsert_keeps_last_write_and_preserves_earlier_snapshots(table, days):
    assert not table.exists() and table.read().isEmpty()
    table.upsert(days({0: 5, 1: 5}))
    snapshot_df = table.read()
    table.upsert(days({1: 2, 2: 2}))
    table.upsert(days({2: None}))
    assert values(table.read(), "version") == [5, 2, None]
    assert values(snapshot_df, "version") == [5, 5]


def test_replace_supersedes_all_earlier_writes(table, days):
    table.upsert(days({0: 1}))
    table.upsert(days({1: 1}))
    table.replace(days({1: 2, 2: 2}))
    table.upsert(days({3: 3}))
    assert values(table.read(), "version") == [2, 2, 3]
    assert (table.version(), len(table.obsolete_folders())) == (4, 2)


def test_precedence_column_overrides_write_order(table, days):
    table = replace(table, precedence="version")
    for versions in ({0: 5, 1: 1}, {0: 2, 1: 3}, {0: 2, 1: 3}):
        table.upsert(days(versions))
    assert values(table.read(), "version") == [5, 3]


def test_failed_write_leaves_table_unchanged(table, days):
    table.upsert(days({0: 1}))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.upsert(
            days({0: 2}).withColumn("version", raise_error("disk on fire").cast("int"))
        )
    assert values(table.read(), "version") == [1]
    table.upsert(days({0: 2}))
    assert values(table.read(), "version") == [2]


def test_read_ignores_files_without_commit_marker(table, days):
    table.upsert(days({0: 1}))
    table.upsert(days({0: 2}))
    max(Path(table.path).glob("*/_COMPLETE")).unlink()
    assert values(table.read(), "version") == [1]


def test_compaction_preserves_rows_and_deletions(table, days):
    table = replace(table, max_folders=2)
    table.upsert(days({0: 1, 1: 1, 2: 1}))
    table.upsert(
        days({1: 2, 3: 2}), deleted=col(TIMESTAMP) < timestamp_at("12:00") + 2 * DAY
    )
    table.upsert(days({2: 3}))
    assert len(table.obsolete_folders()) == 3
    assert values(table.read(), "version") == [1, 3, 2]
    table.upsert(days({1: 4}))
    assert values(table.read(), "version") == [1, 4, 3, 2]


def test_compacting_small_batches_does_not_rewrite_large_history(spark, table):
    def make_batch(num_rows, version):
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "1L AS zone_id",
            f"timestamp_seconds(id) AS {TIMESTAMP}",
            f"{version} AS version",
        )

    table.upsert(make_batch(50_000, 0))
    table.upsert(make_batch(3, 1))
    table.compact()
    base_files = set(table.read().inputFiles())
    table.upsert(make_batch(2, 2))
    table.upsert(make_batch(1, 3), deleted=lit(True))
    table.compact()
    assert base_files < set(table.read().inputFiles())
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 49_997,
        1: 1,
        2: 1,
    }


@pytest.mark.parametrize("broadcast_limit", [3, 1_000])
def test_scoped_read_returns_only_selected_blocks(
    table, days, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BLOCKS", broadcast_limit)
    table.upsert(days({day: day for day in range(200)}))
    selected_days = [day * day for day in range(14)]
    scope = Scope.of(blocks_of(days(dict.fromkeys(selected_days, 0))))
    assert len(scope.day_ranges) == 8
    assert values(table.read(scope), "version") == selected_days
    assert table.read(Scope.of(blocks_of(days({})))).isEmpty()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_result_is_written_once_by_first_successful_run(spark, tmp_path):
    def run(write_fn):
        return JobFolder.open(spark, "job", str(tmp_path)).once("model", write_fn)

    with pytest.raises(ZeroDivisionError):
        run(lambda path: 1 / 0)
    written_paths = []
    assert [run(written_paths.append), run(written_paths.append)] == written_paths * 2
