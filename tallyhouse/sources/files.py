"""File metadata helpers for any Hadoop-compatible file system. File contents are only read by Spark jobs."""

from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import create_literal_df


class FileEntry(NamedTuple):
    """A file or folder."""

    name: str
    path: str


def _get_java_class(spark: SparkSession, class_name: str):
    # Chained attribute access would search the classpath once per segment of the fully qualified name.
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _as_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings, fetching all elements in a single Py4J call."""
    joined = (
        _get_java_class(spark, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(java_array)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's entries sorted by name. A file path returns just that file, and a missing path an empty list."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    return sorted(
        FileEntry(full_path.rpartition("/")[2], full_path)
        for full_path in _as_strings(spark, paths)
    )


def list_input_files(df: DataFrame) -> set[str]:
    """Return the input file paths of ``df``, including zero-byte files."""
    return {
        unquote(uri).replace(":///", ":/")
        for uri in _as_strings(df.sparkSession, df._jdf.inputFiles())
    }


def find_empty_files(files_df: DataFrame) -> list[str]:
    """Return the paths of zero-byte input files, which produce no row in a ``binaryFile`` scan."""
    paths_df = create_literal_df(
        files_df.sparkSession,
        ((path,) for path in list_input_files(files_df)),
        "path string",
    )
    return [path for (path,) in paths_df.join(files_df, "path", "anti").collect()]


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a scan, this is based on the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Unlike a folder rename, this is atomic even on object stores."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and authority Spark would resolve it to, for use outside Spark's readers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
