"""Tests that streaming jobs produce the same table regardless of arrival order, batch size and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quarterwatt import jobs
from quarterwatt.storage.keyed_table import KeyedTable
from quarterwatt.streaming.landing import FILES_PER_BATCH_KEY, TRIGGER_INTERVAL_KEY
from tests.comparison import assert_same_rows, run_reference_query
from tests.outputs import values

STREAMED_TABLES = ("imbalance_forecast", "imbalance_actual", "feed_polls")

# The last chunk is small enough that it only causes a few hours of data to be recomputed.
CHUNK_BOUNDARIES = (0.0, 0.5, 0.98, 1.0)


def write_landing_chunk(data_dir: str, landing_dir: Path, chunk_index: int) -> None:
    """Shuffle the rows of each streamed table and write one chunk of them to the landing folder."""
    for name in STREAMED_TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        start, end = (
            round(fraction * len(table))
            for fraction in CHUNK_BOUNDARIES[chunk_index : chunk_index + 2]
        )
        row_indices = np.random.default_rng(3).permutation(len(table))[start:end]
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(table.take(row_indices), landing_dir / "partial")
        (landing_dir / "partial").rename(landing_dir / name / f"{chunk_index}.parquet")


@pytest.fixture
def run_with_mishaps(spark, awkward_dir, tmp_path, configure):
    """Run a job in three micro-batches, crashing after the first is written and stopping after the second."""
    configure(FILES_PER_BATCH_KEY, 1)
    original_upsert = KeyedTable.upsert

    def run(job, result_table: str, **options):
        def start_job():
            return job(
                spark,
                awkward_dir,
                str(tmp_path),
                landing_dir=str(tmp_path / "landing"),
                **options,
            )

        def upsert_then_crash(table, *args, **kwargs):
            upsert_result = original_upsert(table, *args, **kwargs)
            if table.path.endswith(f"/{result_table}"):
                raise RuntimeError("power cut")
            return upsert_result

        write_landing_chunk(awkward_dir, tmp_path / "landing", 0)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            start_job()
        write_landing_chunk(awkward_dir, tmp_path / "landing", 1)
        start_job()
        write_landing_chunk(awkward_dir, tmp_path / "landing", 2)
        return start_job()

    return run


def test_replay_uses_multiple_batches_and_is_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        means_df = jobs.stream_resample_mean(spark, small_dir, str(tmp_path))
        assert (
            len(list(tmp_path.glob("stream_resample_mean/checkpoint/commits/[0-9]*")))
            == 3
        )
    assert_same_rows(means_df, run_reference_query("resample_mean", small_dir))


def test_stream_keeps_running_with_trigger_interval(
    spark, awkward_dir, tmp_path, configure
):
    configure(TRIGGER_INTERVAL_KEY, "100 milliseconds")
    landing_dir = tmp_path / "landing"
    write_landing_chunk(awkward_dir, landing_dir, 0)
    total_rows = pq.read_metadata(f"{awkward_dir}/imbalance_forecast.parquet").num_rows
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_latest_price, spark, "unused", str(tmp_path), str(landing_dir)
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for chunk_index in (1, 2):
                query.processAllAvailable()
                write_landing_chunk(awkward_dir, landing_dir, chunk_index)
            while (
                sum(progress.numInputRows for progress in query.recentProgress)
                < total_rows
                and not future.done()
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert_same_rows(
        future.result(), run_reference_query("stream_latest_price", awkward_dir)
    )
