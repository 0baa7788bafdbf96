"""Utilities for small files and working directories on any Hadoop file system configured for the session."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelmill.session import is_local

# Maps each DataFrame returned by ``write_fresh`` in this process to its folder. Only these folders are ever deleted.
_MADE_HERE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames written by ``materialize`` within the innermost ``freeing_intermediates`` scope.
_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_file(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last path in name order that matches a glob, or None if nothing matches or the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_file(spark: SparkSession, path: str, length: int | None = None) -> bytes:
    """Read a whole file as bytes, or only its first ``length`` bytes if given."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if length is None else stream.readNBytes(length)
        )
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors see and that outlives each of them: ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/reelmill/{purpose}-{uuid.uuid4().hex}"


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if Spark's readers would skip any file at or under a path, other than _SUCCESS markers and checksums."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hidden_paths = (
        [hadoop_path]
        if hadoop_path.getName().startswith(("_", ".")) and fs.isFile(hadoop_path)
        else []
    )
    while not hidden_paths and fs.globStatus(hadoop_path.suffix("/*")):
        matches = (
            status.getPath()
            for status in fs.globStatus(hadoop_path.suffix("/{_*,.*,*._COPYING_}"))
        )
        hidden_paths = [
            entry
            for entry in matches
            if not re.fullmatch(r"_SUCCESS|\..*\.crc", entry.getName())
        ]
        hadoop_path = hadoop_path.suffix("/*")
    if hidden_paths:
        raise ValueError(
            f"Spark cannot read {hidden_paths[0].toString()} under that name; rename it or take it away"
        )


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if a folder contains anything other than previous Spark output, since overwriting deletes all of it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        spark_output_files = fs.globStatus(
            hadoop_path.suffix("/{part-*,_*,.*.crc,.spark-staging-*}")
        )
        if len(fs.listStatus(hadoop_path)) > len(spark_output_files):
            raise FileExistsError(
                f"{folder} holds more than an earlier output and will not be overwritten"
            )


def write_parquet(rows: DataFrame, folder: str, overwrite: bool = True) -> DataFrame:
    """Write a DataFrame as Parquet and return a DataFrame backed by the written files."""
    if overwrite:
        require_safe_to_overwrite(rows.sparkSession, folder)
    rows.write.parquet(folder, mode="overwrite" if overwrite else "errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_fresh(rows: DataFrame, parent: str) -> tuple[DataFrame, str]:
    """Write Parquet to a new, randomly named subfolder. Return the reloaded DataFrame and the subfolder name."""
    name = uuid.uuid4().hex
    written_df = write_parquet(rows, f"{parent}/{name}", overwrite=False)
    _MADE_HERE[written_df] = f"{parent}/{name}"
    return written_df, name


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the checkpoint directory so that several steps can reuse it.

    Unlike a cache, the copy survives executor loss, supports column pruning, and has a known size.
    It is written to a new, uniquely named folder that is deleted by ``release_materialized``, at the end of the
    enclosing ``freeing_intermediates`` scope, or otherwise when the application exits.
    """
    written_df, _ = write_fresh(
        rows, f"{get_checkpoint_dir(rows.sparkSession)}/reelmill/work"
    )
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, _MADE_HERE[written_df])
    fs.deleteOnExit(hadoop_path)
    _INTERMEDIATES.get([]).append(written_df)
    return written_df


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """Release every DataFrame materialized in a block or decorated job, including by its parallel steps, on exit.

    Cleanup also runs on failure. Results used afterwards must be read from the job's outputs, not its intermediates.
    Other concurrent jobs are not affected.
    """
    intermediates: list[DataFrame] = []
    token = _INTERMEDIATES.set(intermediates)
    try:
        yield
    finally:
        _INTERMEDIATES.reset(token)
        for df in intermediates:
            release_materialized(df)


def materialize_result(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Run a job, materialize its result, and release its intermediate DataFrames."""
    outer_context = copy_context()
    with freeing_intermediates():
        return outer_context.run(materialize, job(*args))


def release_materialized(rows: DataFrame) -> None:
    """Delete the folder that ``write_fresh`` or ``materialize`` created for this DataFrame instance, if any."""
    if path := _MADE_HERE.pop(rows, None):
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, truncating its lineage and preserving its partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
