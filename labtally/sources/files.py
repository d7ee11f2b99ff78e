"""Hadoop file system helpers for small reads and writes, without the overhead of a Spark job."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, which is independent of the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def get_file_fingerprint(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return a file's full path and a fingerprint of its size and modification time in milliseconds."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        status.getPath().toString(),
        f"{status.getLen()} {status.getModificationTime()}",
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file as UTF-8 text."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file atomically. If it already exists, leave it unchanged and return ``False``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.unfinished")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    created = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not created and not fs.exists(hadoop_path):
        raise OSError(f"{path} can't be created")
    return created


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
