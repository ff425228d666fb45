"""A store of text files addressed by *object key*, the path relative to the store's root.

Reads use Spark's built-in data sources. Listing and writing run on executors through Arrow file systems, which use the
mount table, S3 endpoint and S3 credentials from the Spark configuration.
"""

import os
import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.parallelism import repartition_for_compute
from barlytics.sources.folders import (
    make_folder,
    qualify_uri,
    resolve_uri,
    storage_setting,
)
from barlytics.workspace import materialize_as_parquet, create_small_df

# Spark skips names that start with '_' or '.', infers compression from the file suffix, and cannot handle ':' in paths.
# Affected keys are stored with that character percent-encoded, as Spark itself does with partition values.
HIDDEN_PREFIXES = ("_", ".")
COMPRESSED_SUFFIX_PATTERN = "(?i:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_ESCAPE_CODES = "25|2E|3A|5F"
_NEEDS_ESCAPE = re.compile(
    f"(?<![^/])[_.]|[.](?={COMPRESSED_SUFFIX_PATTERN}|_COPYING_$)|:|%(?={_ESCAPE_CODES})"
)

# Hadoop appends this suffix to a file while it is being uploaded.
IN_PROGRESS_SUFFIX = "._COPYING_"

LISTING_BATCH_ROWS = 10_000

# Hadoop config key (without the "fs.s3a." prefix) -> equivalent Arrow S3FileSystem option.
S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def _encode_object_key(object_key: str) -> str:
    return _NEEDS_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", object_key)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _decode_object_key(path: Column) -> Column:
    return _percent_decode(F.regexp_replace(path, f"%(?!{_ESCAPE_CODES})", "%25"))


def object_key_from_uri(spark: SparkSession, root: str, file_uri: Column) -> Column:
    """Extract the object key of a file under ``root`` from its ``_metadata.file_path``."""
    depth = urlsplit(qualify_uri(spark, root)).path.count("/")
    relative_path = F.regexp_extract(
        file_uri, f"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(.*)", 1
    )
    return _decode_object_key(_percent_decode(relative_path))


def get_s3_options(
    get_setting: Callable[[str], str | None], bucket: str
) -> dict[str, str]:
    """Build Arrow's S3 options for a bucket from Hadoop's ``fs.s3a`` settings. Per-bucket settings take precedence."""

    def lookup(name: str) -> str | None:
        return get_setting(f"fs.s3a.bucket.{bucket}.{name}") or get_setting(
            f"fs.s3a.{name}"
        )

    options = {
        option: lookup(name) for name, option in S3_OPTIONS.items() if lookup(name)
    }
    return options | {
        "scheme": "http" if lookup("connection.ssl.enabled") == "false" else "https"
    }


def _make_filesystem_factory(
    spark: SparkSession, root: str
) -> Callable[[], fs.SubTreeFileSystem]:
    """Return a factory for tasks to open ``root`` with Spark's path resolution, endpoint and credentials."""
    uri = resolve_uri(spark, root)
    scheme, bucket, path, *_ = urlsplit(uri)
    if scheme in ("s3", "s3a", "s3n"):
        options = get_s3_options(partial(storage_setting, spark), bucket)
        return lambda: fs.SubTreeFileSystem(
            bucket + unquote(path), fs.S3FileSystem(**options)
        )
    return lambda: fs.SubTreeFileSystem(*reversed(fs.FileSystem.from_uri(uri)))


def _iter_entries(
    filesystem: fs.SubTreeFileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each direct child of ``folder``. The size is ``None`` for subfolders.

    Local folders are scanned lazily. For remote folders, Arrow can only return the full listing at once.
    """
    if isinstance(filesystem.base_fs, fs.LocalFileSystem):
        with os.scandir(filesystem.base_path + folder) as entries:
            yield from (
                (entry.name, None if entry.is_dir() else entry.stat().st_size)
                for entry in entries
            )
    else:
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        yield from (
            (entry.base_name, entry.size if entry.is_file else None)
            for entry in entries
        )


def _is_visible(name: str) -> bool:
    return not name.startswith(HIDDEN_PREFIXES) and not name.endswith(
        IN_PROGRESS_SUFFIX
    )


def list_folder(
    filesystem: fs.SubTreeFileSystem, folder: str, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``path`` and ``size_bytes`` for a folder's visible entries, in batches of at most ``batch_rows``."""
    visible_entries = (
        entry for entry in _iter_entries(filesystem, folder) if _is_visible(entry[0])
    )
    for entries in batched(visible_entries, batch_rows):
        paths = [posixpath.join(folder, name) for name, _ in entries]
        yield pa.record_batch(
            {
                "path": paths,
                "size_bytes": pa.array([size for _, size in entries], pa.int64()),
            }
        )


def list_files(
    spark: SparkSession,
    root: str,
    top_folders: Sequence[str],
    batch_rows: int = LISTING_BATCH_ROWS,
) -> DataFrame:
    """Recursively list files in ``top_folders`` as ``object_key``, ``size_bytes`` and ``path`` relative to ``root``.

    The listing is breadth-first, with each level's folders distributed across all tasks. Unlike Spark's file sources,
    it includes empty files. Like them, it skips marker files, checksums and in-progress uploads.
    """
    open_filesystem = _make_filesystem_factory(spark, root)

    def list_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem()
        for batch in batches:
            for folder in batch["path"].to_pylist():
                yield from list_folder(filesystem, folder, batch_rows)

    folders_df = create_small_df(
        spark, [(name,) for name in top_folders], "path string"
    )
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        entries_df = repartition_for_compute(folders_df, "path").mapInArrow(
            list_contents, "path string, size_bytes bigint"
        )
        level_dfs.append(materialize_as_parquet(entries_df, "listing"))
        folders_df = level_dfs[-1].filter("size_bytes IS NULL")
    files_df = reduce(DataFrame.union, level_dfs).filter("size_bytes IS NOT NULL")
    return files_df.select(
        _decode_object_key(F.col("path")).alias("object_key"), "size_bytes", "path"
    )


def list_objects(
    spark: SparkSession, root: str, batch_rows: int = LISTING_BATCH_ROWS
) -> DataFrame:
    """List the ``object_key`` and ``size_bytes`` of every file in the store."""
    return list_files(spark, root, [""], batch_rows).drop("path")


def write_objects(files_df: DataFrame, root: str) -> None:
    """Write each row's ``body`` as a UTF-8 file at its ``object_key``. Task retries are idempotent."""
    spark = files_df.sparkSession
    make_folder(spark, root)
    open_filesystem = _make_filesystem_factory(spark, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_filesystem()
        created_folders = {""}
        for batch in batches:
            for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
                path = _encode_object_key(key)
                if (folder := path.rpartition("/")[0]) not in created_folders:
                    filesystem.create_dir(folder)
                    created_folders.add(folder)
                with filesystem.open_output_stream(path) as output:
                    output.write(body.as_buffer())
            yield batch.select(["object_key"])

    written_df = files_df.select("object_key", "body").mapInArrow(
        write_partition, "object_key string"
    )
    written_df.write.format("noop").mode("append").save()
