"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order and treated as a circular sequence. The mix is a
sequence of blocks, each allocated to the source with the highest quotient, and is split into shards so that
every shard closely matches the target proportions. A source fills its quotas with consecutive blocks from a
seeded start block. This samples uniformly, repeats no word until all have been used, and truncates at most
two documents per source.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from quarterwatt.llm.arrays import chunk_batches
from quarterwatt.llm.corpus import DOC_ID, TEXT, select_texts
from quarterwatt.llm.frames import (
    broadcast_if_small,
    hash_range_bucket,
    partition_count,
    store,
    with_prefix_sum,
)
from quarterwatt.llm.words import Words

SOURCE = "source"


@dataclass(frozen=True)
class MixSettings:
    """Mixing options: sample `share` times the corpus word count, using each word at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 1
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class MixResult:
    """The DataFrames that describe a mix. Sources are identified by `source_key`, a non-null join key.

    sizes    `doc_id`, `source` and `size` of every input row
    targets  `source`, `source_size`, `weight` and `target` of every source
    quotas   `shard`, `quota` (the source's block count in it) and `first_seat` (its block count in earlier shards)
    spans    `shard`, `seat` (block index in the source), `doc_id`, `size`, `start` and `length`: a document's
             word range in a block
    """

    sizes: DataFrame
    targets: DataFrame
    quotas: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return `size`, `source_size`, `target` and `taken` (words sampled, including repeats) per `doc_id`.

        Duplicate input rows are aggregated into one row with their sizes summed.
        """
        available_df = self.sizes.select(
            DOC_ID, "source_key", "size", lit(0).alias("length")
        )
        sampled_df = self.spans.select(
            DOC_ID, "source_key", lit(0).alias("size"), "length"
        )
        by_document = available_df.unionByName(sampled_df).groupBy(DOC_ID, "source_key")
        totals = by_document.agg(
            F.sum("size").alias("size"), F.sum("length").alias("taken")
        )
        with_targets = totals.join(
            _broadcast_targets_if_small(self.targets), "source_key"
        )
        return with_targets.select(
            DOC_ID, "size", "source_size", "target", "taken", SOURCE
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the mix as whole documents with all columns, one row each time a document's middle word is sampled."""
        midpoint_offset = expr("size div 2") - col("start")
        sampled_ids = store(
            self.spans.where(
                (midpoint_offset >= 0) & (midpoint_offset < col("length"))
            ).select(DOC_ID)
        )
        if not self.sizes.groupBy(DOC_ID).count().where(col("count") > 1).isEmpty():
            documents = documents.dropDuplicates([DOC_ID])
        sampled_ids = broadcast_if_small(sampled_ids, 32)
        return documents.join(
            sampled_ids, documents[DOC_ID] == sampled_ids[DOC_ID]
        ).drop(sampled_ids[DOC_ID])


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of `doc_id`, `source` and `size` (word count). Duplicate rows are kept."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, TEXT, 1 << 20):
            yield chunk.drop_columns(TEXT).append_column(
                "size", pa.array(Words.of(chunk[TEXT]).counts)
            )

    texts = select_texts(documents, col(SOURCE).cast("string"))
    return store(texts.mapInArrow(count_words, "doc_id long, source string, size long"))


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to the sources in code-point order, nulls last."""
    source_order = col(SOURCE).asc_nulls_last()
    sources = store(
        sizes.select(SOURCE)
        .distinct()
        .orderBy(source_order)
        .withColumn("stretch", spark_partition_id())
    )
    ranked = with_prefix_sum(
        sources, "rank", lit(1), [], col("stretch"), [source_order]
    )
    return ranked.select(
        SOURCE, array(*map(lit, cycle))[col("rank") % len(cycle)].alias("weight")
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixResult:
    """Mix the documents from `document_sizes` according to `weights`, which has one `weight` per `source`.

    A null source is treated like any other. Sources with no words or no positive weight contribute
    nothing. Ties between quotients are broken by source name. Results are deterministic for a given
    seed, regardless of row order or partitioning.
    """
    sizes = sizes.select(DOC_ID, SOURCE, "size", _source_key().alias("source_key"))
    targets = _compute_source_targets(sizes, weights, settings)
    quotas = store(_allocate_shard_quotas(targets, settings))
    return MixResult(
        sizes, targets, quotas, _select_blocks(sizes, targets, quotas, settings)
    )


def _source_key() -> Column:
    return coalesce(concat(lit("+"), SOURCE), lit("null"))


def _broadcast_targets_if_small(targets: DataFrame) -> DataFrame:
    return broadcast_if_small(targets, 96 + 2 * octet_length("source_key"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap (water-filling).

    Each iteration runs one aggregation over the materialized sources. It raises the words per unit of weight
    by dividing the budget left by the currently capped sources among the uncapped ones.
    """
    weights = weights.select(
        _source_key().alias("source_key"), col("weight").cast("double")
    )
    sources = sizes.groupBy("source_key", SOURCE).agg(
        F.sum("size").alias("source_size")
    )
    sources = store(
        sources.join(weights.where(col("weight") > 0), "source_key", "left").fillna(
            0, ["weight"]
        )
    )
    weight = col("weight")
    max_words = col("source_size") * settings.max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= weight * words_per_weight
        remaining_words = settings.share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if not (next_words_per_weight and next_words_per_weight > words_per_weight):
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _allocate_shard_quotas(targets: DataFrame, settings: MixSettings) -> DataFrame:
    """Rank candidate blocks by the quotient `target / (2 * seat + 1)` and count those allocated per shard and source."""
    spark = targets.sparkSession
    target_blocks = col("target") / settings.block_words
    active_sources = targets.where(col("target") > 0)
    total_target_blocks, num_sources = active_sources.agg(
        coalesce(F.sum(target_blocks), lit(0.0)), count("*")
    ).first()
    num_blocks = round(total_target_blocks)
    # Shrinking the divisor (the block size) by this factor guarantees enough candidates to allocate every block.
    oversampling = 1 + (num_sources + 1) / max(total_target_blocks, 0.5)
    max_blocks = ceil(col("source_size") * settings.max_epochs / settings.block_words)
    candidates = _explode_with_index(
        active_sources.select(
            "source_key",
            "target",
            least(ceil(target_blocks * oversampling), max_blocks).alias("n"),
        )
    )
    inverse_quotient = (2 * col("seat") + 1) / col("target")
    range_bucket = floor(
        least(inverse_quotient * settings.block_words, lit(4.0))
        * 2
        * partition_count(spark)
    )
    ranked = with_prefix_sum(
        candidates, "rank", lit(1), [], range_bucket, [inverse_quotient, "source_key"]
    )
    allocated = ranked.where(col("rank") < num_blocks).withColumn(
        "shard", expr(f"rank div {settings.shard_blocks}")
    )
    return allocated.groupBy("shard", "source_key").agg(
        count("*").alias("quota"), F.min("seat").alias("first_seat")
    )


def _explode_with_index(df: DataFrame, fanout: int = 256) -> DataFrame:
    """Repeat each row `n` times with a zero-based `seat` index. Explodes and repartitions in stages so `n` can be huge."""
    df = df.withColumn("seat", lit(0).cast("long"))
    for step in (fanout * fanout, fanout, 1):
        df = df.withColumn("seat", explode(sequence("seat", col("n") - 1, lit(step))))
        df = df.withColumn("n", least("n", col("seat") + step))
        if step > 1:
            df = df.repartition(partition_count(df.sparkSession), "source_key", "seat")
    return df.drop("n")


def _select_blocks(
    sizes: DataFrame, targets: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split each source into blocks from its seeded start block, and join the document spans to the allocated blocks."""
    block_words = settings.block_words
    seed = lit(settings.seed)
    source_size = col("source_size")
    hashed = sizes.where(col("size") > 0).select(
        DOC_ID, "source_key", "size", xxhash64(DOC_ID, seed).alias("draw")
    )
    range_bucket = hash_range_bucket(sizes.sparkSession, col("draw"))
    with_offsets = with_prefix_sum(
        hashed, "place", col("size"), ["source_key"], range_bucket, ["draw", DOC_ID]
    )
    start_offset = (
        pmod(
            xxhash64("source_key", seed),
            greatest(ceil(source_size / block_words), lit(1)),
        )
        * block_words
    )
    epoch_spans = (
        with_offsets.join(_broadcast_targets_if_small(targets), "source_key")
        .withColumn("lap", explode(sequence(lit(0), lit(settings.max_epochs))))
        .withColumn("place", col("place") + col("lap") * source_size - start_offset)
        .withColumn("low", greatest("place", lit(0)))
        .withColumn(
            "high", least(col("place") + col("size"), settings.max_epochs * source_size)
        )
        .where(col("low") < col("high"))
    )
    block_spans = epoch_spans.withColumn(
        "seat",
        explode(expr(f"sequence(low div {block_words}, (high - 1) div {block_words})")),
    )
    span_start = greatest("low", col("seat") * block_words)
    span_end = least("high", (col("seat") + 1) * block_words)
    block_spans = block_spans.select(
        "source_key",
        "seat",
        DOC_ID,
        "size",
        (span_start - col("place")).alias("start"),
        (span_end - span_start).alias("length"),
    )
    block_index = explode(sequence("first_seat", col("first_seat") + col("quota") - 1))
    allocated = quotas.repartition(partition_count(quotas.sparkSession)).select(
        "shard", "source_key", block_index.alias("seat")
    )
    return block_spans.join(allocated.hint("merge"), ["source_key", "seat"])
