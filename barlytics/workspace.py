"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="barlytics-")
    if checkpoint_dir is None or urlsplit(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared folder."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    log.info("Using %s for %s", folder, purpose)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, so that all later actions see the same rows and partitioning."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to Parquet in the shared folder and read it back, so that join planning uses its actual size."""
    folder = new_temp_path(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as coefficients. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type).coalesce(1)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
