"""Directories on shared storage, accessible to all executors, for intermediate tables and job outputs."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quarterwatt.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger("quarterwatt")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave the setting out."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarterwatt-"))
        shared_dir = sc.getCheckpointDir()
    return files.qualify_path(spark, shared_dir)


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory as Spark's checkpoint directory, unless one is already set."""
    shared_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The data is written to Parquet in the shared directory, so it survives executor loss and downstream
    reads get column pruning, filter pushdown and accurate size statistics for join planning.
    """
    path = make_scratch_folder(df.sparkSession, "table")
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class JobFolder:
    """The output directory of a job.

    State that persists across runs, such as upserted tables and checkpoints, is stored directly under
    `path`. Results and the report are written to `run`, a new directory under `runs`, so a failed run
    cannot corrupt the output of an earlier one.
    """

    spark: SparkSession
    path: str
    run: str
    figures: dict = field(default_factory=dict)

    @classmethod
    def open(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> "JobFolder":
        """Open the job's directory under `output_dir`, defaulting to a new one under the shared directory."""
        run_id = uuid.uuid4().hex
        path = (
            files.qualify_path(spark, f"{output_dir}/{job_name}")
            if output_dir
            else f"{get_shared_folder(spark)}/{job_name}-{run_id}"
        )
        return cls(
            spark,
            path,
            f"{path}/runs/{datetime.now(UTC):%Y%m%d_%H%M%S_%f}-{run_id[:8]}",
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def result(self, name: str) -> str:
        """Return the path of a named result of this run."""
        return f"{self.run}/{name}"

    def save(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a result as Parquet and return a DataFrame backed by the written files."""
        df.write.parquet(self.result(name), partitionBy=partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.result(name))
            .select(df.columns)
        )

    def once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return the path of a result shared across runs, creating it with `write_fn` unless a run already has."""
        pointer_path = self / f"{name}.path"
        result_path = (
            files.exists(self.spark, pointer_path)
            and files.read_bytes(self.spark, pointer_path).decode()
        )
        if not result_path:
            result_path = self.result(name)
            write_fn(result_path)
            files.write_bytes(self.spark, pointer_path, result_path.encode())
        return result_path

    def report(self, **metrics: object) -> None:
        """Log run metrics and add them to the run's `report.json`."""
        log.info("%s: %s", self.run, json.dumps(metrics))
        self.figures.update(metrics)
        files.write_bytes(
            self.spark, self.result("report.json"), json.dumps(self.figures).encode()
        )
