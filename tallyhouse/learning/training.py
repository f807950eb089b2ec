"""Training data preparation for MLlib's iterative estimators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.sources.scratch import checkpoint


@contextmanager
def training_set(
    df: DataFrame, key: str, rows_per_task: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``df``, deterministically partitioned and cached until the block exits, with its row count.

    MLlib generates random numbers per partition, so a seed alone does not make a fit reproducible. Here each row's
    partition and position depend only on its unique ``key``. Lost partitions are recomputed from a checkpoint.
    """
    checkpointed = checkpoint(df)
    row_count = checkpointed.count()
    partitioned = (
        checkpointed.repartition(max(1, math.ceil(row_count / rows_per_task)), key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        yield partitioned, row_count
    finally:
        partitioned.unpersist()
