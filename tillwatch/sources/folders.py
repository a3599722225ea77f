"""File operations and scratch space on the cluster's shared file system."""

import json
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local

_SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"
_MIN_REPARTITION_BYTES = 1 << 19
_ROW_GROUP_BYTES = 128 << 20
_run_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)
_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, which PySpark does not expose."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _get_fs_and_path(spark, staging_path)[1], target
    ):
        raise FileExistsError(f"{path} was created by another writer")


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a small JSON file."""
    fs, staging_path = _get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(staging_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    publish(spark, f"{path}.draft", path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition an input with fewer row groups than cores, ahead of an expensive step.

    Tiny inputs are not worth the shuffle, and large ones already have enough partitions.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < num_cores:
        return rows
    total_bytes = sum(get_size_bytes(spark, unquote(path)) for path in files)
    should_repartition = (
        _MIN_REPARTITION_BYTES < total_bytes < num_cores * _ROW_GROUP_BYTES
    )
    return rows.repartition(num_cores, "row_seq") if should_repartition else rows


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillwatch-")
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def _get_or_create_run_folder(spark: SparkSession) -> str:
    with _lock:
        shared_folder = _get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_folder)
        if key not in _run_folders:
            folder = f"{shared_folder.rstrip('/')}/tillwatch-{uuid.uuid4().hex}"
            fs, hadoop_path = _get_fs_and_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _run_folders[key] = folder
        return _run_folders[key]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared folder named by `spark.checkpoint.dir`.

    It lies in a folder that this application creates for itself and that goes when it exits.
    """
    return f"{_step_folder.get() or _get_or_create_run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch tables and checkpoints on exit. Needed by long-running streams."""
    folder = new_scratch_path(spark, "step")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        remove(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    if _step_folder.get():
        # Spark's own checkpoints are stored outside the step folder and would not be cleaned up.
        return materialize(rows)
    with _lock:
        _get_shared_folder(rows.sparkSession)
    # `toDF` assigns new attribute IDs, so joining the result to its source is not ambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This costs more to write than `checkpoint`. Use it when readers benefit from column pruning, or
    when the optimizer needs accurate size statistics to choose between broadcast and shuffle joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pack(rows: DataFrame) -> DataFrame:
    """Materialize with zstd compression, for when size on disk matters more than write time."""
    return materialize(rows, compression="zstd")
