"""Shared corpus utilities: reading tables, materialising intermediate results and running NumPy over text batches."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.memory import release_freed_memory
from tallyhouse.session import configure
from tallyhouse.sources.scratch import new_scratch_path, materialize_to_parquet

# Sized so that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**19

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and a default byte limit that keeps Arrow batches small even for long texts."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory, then release the shuffle files and memory it used."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_to_parquet(df, new_scratch_path(spark, label))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        release_freed_memory(spark)


def row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash. Unlike ``doc_id`` alone, it handles null and duplicate ids.

    Add it before exploding a document. In the same ``select``, Spark would hash the text once per exploded row.
    """
    # Match the type read back from Parquet. A cast at join time would prevent reusing a shuffle on this key.
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def normalise_text(text: ColumnOrName = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 bytes, as all operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of about ``chunk_bytes``. Texts are never split, so a slice may overrun by one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[pa.Array]:
    """Split ``texts`` into chunks using :func:`chunk_slices`."""
    return [texts[chunk] for chunk in chunk_slices(texts, chunk_bytes)]


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName = "text",
    *extra_cols: ColumnOrName,
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps chunks of non-null text and ``extra_cols`` to one value per row."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in chunk_slices(columns[0])
            ]
        )

    return arrow_udf(process_batch, result_type)(normalise_text(text), *extra_cols)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Split ``values`` into one list per pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
