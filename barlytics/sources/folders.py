"""Folder utilities built on the Hadoop FileSystem API that Spark uses for reads and writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, percent-encoded URI with a scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString().rstrip("/")


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing ``path`` through any mount table and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return qualify_uri(spark, fs.resolvePath(hadoop_path).toString())


def storage_setting(spark: SparkSession, name: str) -> str | None:
    """Return a Hadoop setting from the session, falling back to the application config as Spark's readers do."""
    return spark.conf.get(name, None) or spark._jsc.hadoopConfiguration().get(name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, parent: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the immediate subfolders of ``parent`` that match the glob ``pattern``."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{parent}/{pattern}")
    return sorted(
        status.getPath().getName()
        for status in fs.globStatus(glob_path) or ()
        if status.isDirectory()
    )


def list_subfolders_containing(
    spark: SparkSession, parent: str, pattern: str, child: str
) -> list[str]:
    """Return the sorted names of subfolders that match ``pattern`` and contain a file or folder named ``child``."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{parent}/{pattern}/{child}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Move a folder. The destination must not exist, but its parent must."""
    fs, destination_path = _get_filesystem_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in ``folder``, as Spark does at the end of a write."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.create(marker_path).close()


def write_with_success_marker(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with ``df`` as Parquet and add a ``_SUCCESS`` marker, even if Spark's is disabled."""
    df.write.parquet(folder, mode="overwrite")
    mark_complete(df.sparkSession, folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_complete_subfolders(
    spark: SparkSession, parent: str, pattern: str
) -> list[str]:
    """Return the sorted names of subfolders that match ``pattern`` and have a ``_SUCCESS`` marker."""
    return list_subfolders_containing(spark, parent, pattern, SUCCESS_MARKER)


def contains_only_csv_output(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is absent or contains only part files and markers from a previous CSV write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    output_entries = fs.globStatus(
        _get_filesystem_and_path(
            spark, f"{path}/{{part-*.csv,{SUCCESS_MARKER},_temporary,.*.crc}}"
        )[1]
    )
    return len(output_entries or ()) == len(fs.listStatus(hadoop_path))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new folder in ``parent`` and delete it on exit. A ``prefix`` starting with ``_`` hides it from Spark."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
