"""Data folder layout and raw table readers.

Each raw table is a Parquet file or folder named ``raw_<table>.parquet``. Tables built from those raw tables are
stored alongside them in ``derived/``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import RAW_COLUMNS, get_raw_ddl
from tallyhouse.sources.versions import VersionedFolder


def raw_name(table: str) -> str:
    """Return the name under which a raw table is stored and published."""
    if table not in RAW_COLUMNS:
        raise ValueError(
            f"Unknown table {table!r}; expected one of: {', '.join(RAW_COLUMNS)}"
        )
    return table if table == "landing_files" else f"raw_{table}"


def get_raw_path(data_dir: str, table: str) -> str:
    """Return the path of a raw table in ``data_dir``."""
    return f"{data_dir}/{raw_name(table)}.parquet"


def get_builds_folder(spark: SparkSession, data_dir: str) -> VersionedFolder:
    """Return the folder of derived tables in ``data_dir``, which has one version per build."""
    return VersionedFolder(spark, f"{data_dir}/derived")


def get_latest_build_path(spark: SparkSession, data_dir: str) -> str | None:
    """Return the path of the latest completed build in ``data_dir``, or ``None`` if there is none."""
    builds = get_builds_folder(spark, data_dir).history()
    return builds[-1].path if builds else None


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its stored schema, so that staging can detect missing columns."""
    return spark.read.parquet(get_raw_path(data_dir, table))


def stream_raw(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    reader = spark.readStream.schema(get_raw_ddl(table)).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or a folder.
    return reader.parquet(f"{data_dir}/{{{raw_name(table)}}}.parquet")
