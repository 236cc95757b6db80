"""Shared storage utilities: directory listings, work directories and checkpointing.

Paths go through Hadoop's FileSystem API, so they may be local, HDFS or object store URLs.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _open(spark: SparkSession, path: str) -> closing:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return closing(fs.open(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def to_stream_glob(path: str) -> str:
    """Convert ``path`` to a glob, since a file stream source accepts a single file only as a pattern."""
    parent, slash, name = escape_glob(path.rstrip("/")).rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URL."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a mounted disk rather than in HDFS or an object store."""
    fs, _ = _resolve_filesystem(spark, path)
    return fs.getUri().getScheme() == "file"


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def list_matches(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern, relative to ``folder``."""
    fs, glob_path = _resolve_filesystem(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(glob_path) or []
    return sorted(
        "/".join(status.getPath().toString().split("/")[-depth:]) for status in statuses
    )


def list_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file directly in ``folder`` that matches a glob, including hidden files."""
    fs, glob_path = _resolve_filesystem(spark, f"{escape_glob(folder)}/{pattern}")
    statuses = fs.globStatus(glob_path) or []
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def remove_own(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Only pass directories that the caller created during this run."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent directory if needed."""
    fs, target_path = _resolve_filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_filesystem(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_file(
    spark: SparkSession, path: str, content: bytes, followed_by: str | None = None
) -> None:
    """Atomically create a file from a short byte string, appending the file at ``followed_by`` if given."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
    fs, hadoop_path = _resolve_filesystem(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(content)
        if followed_by:
            with _open(spark, followed_by) as input_stream:
                input_stream.transferTo(output_stream)
    if exists(spark, path):
        raise FileExistsError(path)
    move(spark, temp_path, path)


def starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file begins with the given bytes."""
    with _open(spark, path) as stream:
        return bytes(stream.readNBytes(len(prefix))) == prefix


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    write_file(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`."""
    with _open(spark, path) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder for as long as it lasts.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="vitrine-")
    fs, hadoop_path = _resolve_filesystem(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_work_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    path = f"{get_shared_dir(spark).rstrip('/')}/vitrine-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty directory in shared storage and delete it when the block exits."""
    path = create_work_dir(spark)
    try:
        yield path
    finally:
        remove_own(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, using shared storage to survive executor loss."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
