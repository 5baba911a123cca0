"""Utilities for file I/O on any Hadoop-compatible file system and for shared scratch directories."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_SCRATCH_NAME = f"joulebook-{uuid.uuid4().hex}"
_CHUNK_BYTES = 2**22
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, as Spark's readers report it."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_new_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified path. Fail if it already exists."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise FileExistsError(f"Cannot create {path}")
    return qualify_path(spark, path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes. The file must fit in memory."""
    with _open_file(spark, path) as stream:
        return b"".join(iter(lambda: bytes(stream.readNBytes(_CHUNK_BYTES)), b""))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file by writing to a temporary path and renaming it, so readers never see a partial write."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        for offset in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[offset : offset + _CHUNK_BYTES])
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file that becomes visible at ``path`` only once fully written."""
    write_bytes(spark, path, text.encode())


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Stream the part files, in order, into a new file. The parts are left unchanged."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as output_stream:
        for part in parts:
            with _open_file(spark, part) as input_stream:
                input_stream.transferTo(output_stream)


def compute_md5(spark: SparkSession, path: str) -> str:
    """Return a file's MD5 hash. MD5 cannot be parallelized, so the file is streamed in a single pass."""
    with _open_file(spark, path) as stream:
        return getattr(
            spark._jvm, "org.apache.commons.codec.digest.DigestUtils"
        ).md5Hex(stream)


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to shared scratch space so that Spark ML can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_process_scratch_dir(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that every executor can access.

    The path is in a per-process directory under ``spark.checkpoint.dir``, which is deleted
    when the application exits. That setting is optional only in local mode.
    """
    return (
        f"{_scoped_scratch.get() or _get_process_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    All results must be collected or published before the block exits.
    """
    scratch_dir = new_scratch_path(spark)
    file_system, hadoop_path = _locate(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        file_system.delete(hadoop_path, True)


@contextmanager
def mounted_scratch(spark: SparkSession) -> Iterator[str | None]:
    """Yield the local path of a shared directory that is deleted on exit, or None if scratch storage is remote."""
    with scratch_scope(spark):
        file_system, hadoop_path = _locate(spark, _scoped_scratch.get())
        uri = file_system.makeQualified(hadoop_path).toUri()
        yield uri.getPath() if uri.getScheme() == "file" else None


def _get_process_scratch_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    scratch_dir = f"{shared_dir.rstrip('/')}/{_SCRATCH_NAME}"
    file_system, hadoop_path = _locate(spark, scratch_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def _open_file(spark: SparkSession, path: str) -> closing:
    file_system, hadoop_path = _locate(spark, path)
    return closing(file_system.open(hadoop_path))


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
