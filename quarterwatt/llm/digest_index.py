"""A distributed index of text digests, stored as a table with one cuckoo filter and its keys per shard."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, pmod, xxhash64

from quarterwatt.cluster import ship_package
from quarterwatt.llm.arrays import to_binary_array, flatten_values
from quarterwatt.llm.cuckoo import DIGEST_DTYPE, DigestSet
from quarterwatt.llm.frames import partition_count, store
from quarterwatt.storage import files

KEYS_PER_SHARD = 500_000

_SHARD_SCHEMA = "shard int, keys binary, filter binary"


@dataclass(frozen=True)
class DigestIndex:
    """Immutable sharded index. Methods take DataFrames with a 32-byte binary `digest` column; updates return a new index."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_keys: int) -> "DigestIndex":
        """Create an empty index sized so each shard holds at most about KEYS_PER_SHARD of the expected digests."""
        ship_package(spark)
        return cls(
            spark.createDataFrame([], _SHARD_SCHEMA).limit(0),
            partition_count(spark, expected_keys, KEYS_PER_SHARD),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by `save`."""
        ship_package(spark)
        shard_count = int(files.read_bytes(spark, f"{path}/shard_count"))
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), shard_count
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.parquet(f"{path}/shards")
        files.write_bytes(
            self.shards.sparkSession,
            f"{path}/shard_count",
            str(self.shard_count).encode(),
        )

    def insert(self, digests: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Insert digests and return the new index, along with the distinct digests that hit the filter.

        Hits include every digest that was already indexed or is duplicated in the input, plus a few false positives.
        """
        updated_df = store(self._visit(digests, _insert))
        return DigestIndex(
            updated_df.drop("hits"), self.shard_count
        ), updated_df.select(explode("hits").alias("digest"))

    def delete(self, digests: DataFrame) -> "DigestIndex":
        """Return a new index without these digests, so their texts are no longer treated as duplicates."""
        return DigestIndex(
            store(self._visit(digests, _delete).drop("hits")), self.shard_count
        )

    def live(self, digests: DataFrame) -> DataFrame:
        """Return the distinct input digests that are in the index, with no false positives."""
        return self._visit(digests, _lookup).select(explode("hits").alias("digest"))

    def _visit(
        self,
        digests: DataFrame,
        operation: Callable[[DigestSet, np.ndarray], np.ndarray],
    ) -> DataFrame:
        def process_shard(key: tuple, stored: pa.Table, incoming: pa.Table) -> pa.Table:
            shard = (
                DigestSet(stored["keys"][0].as_py(), stored["filter"][0].as_py())
                if len(stored)
                else DigestSet()
            )
            hits = np.unique(
                operation(shard, flatten_values(incoming["digest"], DIGEST_DTYPE)[0])
            )
            return pa.table(
                {
                    "shard": pa.array([key[0].as_py()], pa.int32()),
                    "keys": [shard.keys.tobytes()],
                    "filter": [shard.filter.table.tobytes()],
                    "hits": pa.ListArray.from_arrays(
                        [0, len(hits)], to_binary_array(hits, np.arange(len(hits) + 1))
                    ),
                }
            )

        incoming_df = (
            digests.select("digest")
            .dropna()
            .mapInArrow(_cap_duplicate_digests, "digest binary")
        )
        incoming_df = incoming_df.withColumn(
            "shard", pmod(xxhash64("digest"), lit(self.shard_count)).cast("int")
        )
        cogrouped = self.shards.groupBy("shard").cogroup(incoming_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            process_shard, f"{_SHARD_SCHEMA}, hits array<binary>"
        )


def _cap_duplicate_digests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep at most two copies of each digest per batch, which limits hot-key skew but still reveals duplicates."""
    for batch in batches:
        digests, counts = batch["digest"].value_counts().flatten()
        indices = np.repeat(np.arange(len(digests)), np.minimum(counts.to_numpy(), 2))
        yield pa.record_batch({"digest": digests.take(indices)})


def _insert(shard: DigestSet, digests: np.ndarray) -> np.ndarray:
    """Insert digests and return the filter hits.

    A batch insert cannot detect duplicates within the batch, so repeated digests go in a second pass.
    """
    unique_digests, first_indices = np.unique(digests, return_index=True)
    hits = []
    for batch in (unique_digests, np.delete(digests, first_indices)):
        hits.append(batch[shard.filter.may_contain(batch)])
        shard.insert(batch)
    return np.concatenate(hits)


def _delete(shard: DigestSet, digests: np.ndarray) -> np.ndarray:
    shard.delete(digests)
    return digests[:0]


def _lookup(shard: DigestSet, digests: np.ndarray) -> np.ndarray:
    return digests[shard.contains(digests)]
