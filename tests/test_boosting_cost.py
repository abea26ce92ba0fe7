"""Tests for optimizations that reduce the cost of a boosting round without changing its results."""

import numpy as np
import pytest

from quarterwatt.features.feature_set import FeatureSet
from quarterwatt.models.blocks import cache_for_zip

FEATURES = FeatureSet(("signal", "noise"), "actual")


def test_blocks_are_cached_deserialized_in_memory_and_on_disk(spark):
    blocks_rdd = cache_for_zip(spark.sparkContext.parallelize([b"block"], 1))
    storage_level = blocks_rdd.getStorageLevel()
    blocks_rdd.unpersist()
    assert (
        storage_level.deserialized and storage_level.useMemory and storage_level.useDisk
    )
