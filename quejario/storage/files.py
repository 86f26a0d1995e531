"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Expected entries in a table folder: data files, partitions and commit artifacts.
_TABLE_ENTRY = re.compile(
    r"part-.*\.parquet|\w+=.*|_SUCCESS|_swap|_temporary|__magic.*|\.spark-staging-.*"
)


def get_filesystem_and_path(spark: SparkSession, uri: str):
    """Return the Hadoop FileSystem and Path for `uri`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified `uri`, with a scheme and no dot segments or trailing slash."""
    file_system, path = get_filesystem_and_path(spark, uri)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    file_system, path = get_filesystem_and_path(spark, uri)
    return file_system.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    file_system, path = get_filesystem_and_path(spark, uri)
    return file_system.isFile(path)


def entries(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted entry names in the folder `uri`, or an empty list if it does not exist."""
    file_system, path = get_filesystem_and_path(spark, uri)
    if not file_system.exists(path):
        return []
    hadoop = spark._jvm.org.apache.hadoop
    paths = hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    # Concatenate the paths in the JVM to avoid one Py4J round trip per entry.
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def list_subfolders(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted subfolder names in `uri`, excluding hidden folders."""
    file_system, path = get_filesystem_and_path(spark, uri)
    if not file_system.exists(path):
        return []
    statuses = file_system.listStatus(path)
    names = [status.getPath().getName() for status in statuses if status.isDirectory()]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. The target's parent folder must exist."""
    file_system, path = get_filesystem_and_path(spark, source)
    if not file_system.rename(path, get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def write_text_file(spark: SparkSession, uri: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    write_bytes(spark, uri, text.encode())


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    file_system, path = get_filesystem_and_path(spark, uri)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(content))


def read_text_file(spark: SparkSession, uri: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = get_filesystem_and_path(spark, uri)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if either path contains the other, since overwriting the target would destroy input."""
    outer, inner = sorted(
        f"{qualify_uri(spark, uri).rstrip('/')}/" for uri in (source, target)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"the source {source} overlaps {target}, which this job replaces"
        )


def require_safe_overwrite(spark: SparkSession, uri: str) -> None:
    """Raise if `uri` holds anything but a Parquet table, to guard against mistyped output paths."""
    if is_file(spark, uri) or not all(map(_TABLE_ENTRY.fullmatch, entries(spark, uri))):
        raise FileExistsError(
            f"{uri} is no table that Spark wrote, and will not be replaced"
        )
