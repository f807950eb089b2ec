"""Row numbers, ntiles and ranks over groups of any size.

A window function sorts each group in a single task. These operators split the sort order into bounded segments, apply
the window within each segment, and offset the result by the number of rows in the preceding segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    signum,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.reuse import reuse_shuffles
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import checkpoint

# ``monotonically_increasing_id`` stores the row index in this many low bits, with the partition ID above them.
_ROW_BITS = 33

# Bands per factor of e in ``rank_descending``. This covers the full range of doubles in fewer than 400,000 bands.
_BANDS_PER_LOG_UNIT = 256


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``position``, ``group_size``, and ``previous_<name>`` for each column named in ``previous``.

    Equivalent to ``row_number``, ``count`` and ``lag`` over a window, but distributes large groups across tasks.
    ``order_by`` should have no ties within a group. If ``group_by`` is empty, all rows are numbered as one group.
    """
    sorted_rows = _range_partition_and_sort(df, [*group_by, *order_by])
    group_key = struct(*group_by) if group_by else lit(0)

    # Only a group on some partition's first row can span partitions, so there are at most two segments per partition.
    boundary_rows = sorted_rows.withColumn("_group", group_key)
    if group_by:
        boundary_groups = boundary_rows.filter(
            col("_row") == shiftleft("_slice", _ROW_BITS)
        ).select("_group")
        boundary_rows = boundary_rows.join(broadcast(boundary_groups), "_group", "semi")
    group_window = Window.partitionBy("_group").orderBy("_slice")
    segments = (
        boundary_rows.groupBy("_group", "_slice")
        .agg(
            count("*").alias("count"),
            *(max_by(name, "_row").alias(name) for name in previous),
        )
        .select(
            "_group",
            "_slice",
            _count_preceding_rows(group_window).alias("_rows_before"),
            F.sum("count").over(Window.partitionBy("_group")).alias("_group_size"),
            *(
                lag(name).over(group_window).alias(f"_carried_{name}")
                for name in previous
            ),
        )
    )

    segment_window = Window.partitionBy("_slice", *group_by).orderBy("_row")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_rows = sorted_rows.withColumns(
        {
            "_group": group_key,
            "_position": row_number().over(segment_window),
            "_piece_size": count("*").over(full_segment_window),
            **{f"_lag_{name}": lag(name).over(segment_window) for name in previous},
        }
    )
    is_segment_start = col("_position") == 1
    return numbered_rows.join(broadcast(segments), ["_group", "_slice"], "left").select(
        *df.columns,
        (zeroifnull("_rows_before") + col("_position")).alias("position"),
        coalesce("_group_size", "_piece_size").alias("group_size"),
        *(
            when(is_segment_start, col(f"_carried_{name}"))
            .otherwise(col(f"_lag_{name}"))
            .alias(f"previous_{name}")
            for name in previous
        ),
    )


def select_median_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each group's median row in the given order (two for even-sized groups), with its ``group_size``."""
    sorted_rows = _range_partition_and_sort(df, [*group_by, *order_by])
    segments = sorted_rows.groupBy(*group_by, "_slice").agg(
        count("*").alias("count"), F.min("_row").alias("_first_row")
    )
    group_window = Window.partitionBy(*group_by)
    segment_offsets = segments.withColumns(
        {
            "group_size": F.sum("count").over(group_window),
            "_before": _count_preceding_rows(group_window.orderBy("_slice")),
        }
    )
    median_indices = sequence(
        shiftright(col("group_size") - 1, 1), shiftright("group_size", 1)
    )
    offset = col("_index") - col("_before")
    median_ids = checkpoint(
        segment_offsets.withColumn("_index", explode(median_indices))
        .filter((offset >= 0) & (offset < col("count")))
        .select((col("_first_row") + offset).alias("_row"), "group_size")
    )
    return (
        filter_by_keys(sorted_rows, median_ids, ["_row"])
        .join(median_ids, "_row")
        .select(*df.columns, "group_size")
    )


def assign_ntiles(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_tiles: int, output_col: str
) -> DataFrame:
    """Assign all rows to consecutive, evenly sized tiles, with larger tiles first, as ``ntile`` does."""
    index = col("position") - 1
    row_count = col("group_size")
    size = floor(row_count / num_tiles)
    remainder = row_count % num_tiles
    in_larger_tile = index < remainder * (size + 1)
    tile = when(in_larger_tile, floor(index / (size + 1))).otherwise(
        floor((index - remainder) / size)
    )
    return with_row_numbers(df, [], order_by).select(
        *df.columns, (tile + 1).alias(output_col)
    )


def rank_descending(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Rank all rows by a numeric ``measure``, highest first. Ties share a rank and leave a gap; nulls get no rank.

    Rows are first counted per value, with one salt per shuffle partition, so a large tie never ends up in one task.
    Distinct values are then ranked within narrow logarithmic bands, and only the band totals go to a single task.
    The result is lazy, so it can back a view.
    """
    salt = pmod(F.hash(*df.columns), lit(get_shuffle_partitions(df.sparkSession)))
    salted_rows = reuse_shuffles(df).withColumn("_part", salt)
    band = floor(signum(measure) * log1p(F.abs(measure)) * _BANDS_PER_LOG_UNIT)
    value_counts = (
        salted_rows.filter(col(measure).isNotNull())
        .groupBy(measure, "_part")
        .count()
        .withColumn("_band", band)
    )
    band_counts = value_counts.groupBy("_band").agg(F.sum("count").alias("count"))
    band_offsets = band_counts.select(
        "_band",
        _count_preceding_rows(Window.orderBy(desc("_band"))).alias("_above_band"),
    )
    band_window = Window.partitionBy("_band").orderBy(desc(measure))
    offset_in_band = F.sum("count").over(band_window) - F.sum("count").over(
        band_window.rangeBetween(0, 0)
    )
    ranks = (
        value_counts.withColumn("_above_value", offset_in_band)
        .join(broadcast(band_offsets), "_band", "left")
        .select(
            measure,
            "_part",
            (col("_above_band") + col("_above_value") + 1).alias(output_col),
        )
    )
    return salted_rows.join(ranks, [measure, "_part"], "left").select(
        *df.columns, output_col
    )


def rank_labels(measure: ColumnOrName, *partition_by: ColumnOrName) -> Column:
    """Rank rows already aggregated to one per label, such as a category or state, by descending ``measure``.

    Their count does not grow with data volume, so a plain window is enough. Otherwise use :func:`rank_descending`.
    """
    return (
        rank()
        .over(Window.partitionBy(*partition_by).orderBy(desc(measure)))
        .cast("bigint")
    )


def total_over_labels(measure: ColumnOrName) -> Column:
    """Return the grand total of ``measure`` on every row, for rows already aggregated to one per label."""
    return F.sum(measure).over(Window.partitionBy())


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Sort into balanced range partitions, adding ``_slice`` (partition ID) and ``_row`` (consecutive per partition).

    The result is checkpointed because the partition boundaries come from sampling and must not change between reads.
    """
    sorted_rows = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_rows = checkpoint(
        sorted_rows.withColumn("_row", monotonically_increasing_id())
    )
    return indexed_rows.withColumn("_slice", shiftright("_row", _ROW_BITS))


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")
