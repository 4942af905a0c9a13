"""Helpers for paths and small marker files, using the same Hadoop file systems as Spark."""

import re
from functools import lru_cache

from pyspark.sql import SparkSession

# Matches the URI scheme and authority of a path, both of which are optional.
_URI_PREFIX_PATTERN = re.compile(r"([\w+.-]+:)?(//[^/]*)?")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    path_class, fs = _get_file_system(spark, _URI_PREFIX_PATTERN.match(path)[0])
    return fs, path_class(path.removesuffix("/."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the full URI of ``path``, as the catalog resolves relative paths in its warehouse."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.mkdirs(jvm_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def list_visible(spark: SparkSession, directory: str, depth: int = 1) -> list[str]:
    """List relative paths ``depth`` levels below a directory, skipping those that Spark ignores."""
    names = [
        name for name in list_names(spark, directory) if not name.startswith(("_", "."))
    ]
    if depth == 1:
        return names
    child_paths = {
        name: list_visible(spark, f"{directory}/{name}", depth - 1) for name in names
    }
    return [f"{name}/{path}" for name, paths in child_paths.items() for path in paths]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within a file system, creating the target's parents if needed."""
    (fs, source_path), (_, target_path) = hadoop_path(spark, source), hadoop_path(
        spark, target
    )
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, creating its parent directory if needed."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    parent, _, name = path.rpartition("/")
    write_text(spark, f"{parent}/_unfinished-{name}", text)
    move(spark, f"{parent}/_unfinished-{name}", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_header(spark, path, 2**31 - 1).decode()


def read_header(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, jvm_path = hadoop_path(spark, path)
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


@lru_cache(maxsize=16)
def _get_file_system(spark: SparkSession, store: str):
    """Return Hadoop's ``Path`` class and the store's ``FileSystem``, caching the costly lookup."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return path_class, path_class(f"{store}/").getFileSystem(hadoop_conf)
