"""Bootstrap confidence interval for the correlation between two integer columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when, zeroifnull

from tallyhouse.functions.stats import BivariateStats

_SUM_COLUMNS = ("n", "x", "y", "xx", "yy", "xy")


def bootstrap_correlation_interval(
    df: DataFrame,
    x: str,
    y: str,
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with ``rows`` (the count of non-null pairs), ``correlation``, ``ci_low`` and ``ci_high``.

    Uses the Poisson bootstrap: each resample gives every row a Poisson(1) weight. The n rows with the same (x, y) pair
    have a combined Poisson(n) weight, so the data is aggregated once and only the counts are resampled. The RNG is
    seeded from each pair's values, which makes the result independent of row order and partitioning.
    """

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Resample 0 is the original sample.
        sums = np.zeros((len(_SUM_COLUMNS), resamples + 1))
        for batch in batches:
            for a, b, count in zip(*(column.to_pylist() for column in batch.columns)):
                weights = np.random.default_rng(
                    [seed, a % 2**64, b % 2**64]
                ).poisson(count, resamples)
                sums += np.outer(
                    np.array([1, a, b, a * a, b * b, a * b], dtype=float),
                    np.append(count, weights),
                )
        yield pa.record_batch(
            [np.arange(resamples + 1), *sums], names=["resample", *_SUM_COLUMNS]
        )

    pair_counts = df.dropna(subset=[x, y]).groupBy(x, y).count()
    totals = (
        pair_counts.mapInArrow(
            compute_weighted_sums,
            ", ".join(
                ["resample bigint", *(f"{name} double" for name in _SUM_COLUMNS)]
            ),
        )
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = map(col, _SUM_COLUMNS)
    estimate = BivariateStats(
        n * sum_xx - sum_x * sum_x,
        n * sum_yy - sum_y * sum_y,
        n * sum_xy - sum_x * sum_y,
    ).correlation()
    is_original = col("resample") == 0
    tail_prob = (1 - confidence) / 2
    bounds = percentile(when(~is_original, estimate), [tail_prob, 1 - tail_prob])
    return totals.agg(
        zeroifnull(F.max(when(is_original, n))).cast("bigint").alias("rows"),
        F.max(when(is_original, estimate)).alias("correlation"),
        bounds[0].alias("ci_low"),
        bounds[1].alias("ci_high"),
    )
