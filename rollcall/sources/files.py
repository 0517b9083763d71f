"""File utilities for any Hadoop-compatible file system."""

import re
import secrets

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def has_entry(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of ``folder`` matches the glob ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return bool(file_system.globStatus(hadoop_path))


def list_hidden_paths(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and folders that Spark's readers skip because of their names.

    The file system does the glob matching, so only hidden paths are transferred to Python.
    """

    def list_matches(pattern: str):
        file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
        return file_system.globStatus(hadoop_path) or []

    hidden_paths, parent_glob = [], escape_glob(folder)
    while len(list_matches(f"{parent_glob}/*")):
        hidden_paths += [
            status.getPath().toString()
            for status in list_matches(f"{parent_glob}/{{[_.]*,*._COPYING_}}")
        ]
        parent_glob += "/*"
    return [path for path in hidden_paths if not re.search(r"/_[^/]*=[^/]*$", path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Do nothing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def publish_atomically(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename a fully written folder to ``path``, which must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"cannot publish {staging_path} as {path}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def isolated_write_options() -> dict[str, int]:
    """Return write options that give a job its own temporary folder.

    Otherwise, jobs with the same output path share a temporary folder, and an append would also commit
    the completed task output of an earlier job that was killed before it could clean up.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def no_checksum_write_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return write options that disable ``.crc`` sidecar files on a local or mounted file system.

    Writing one costs as much as writing a small data file. Use these options for formats with built-in checksums.
    """
    if not qualify_path(spark, path).startswith(
        "file:"
    ) or spark._jsc.hadoopConfiguration().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
