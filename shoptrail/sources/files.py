"""File system operations that Spark's reader and writer APIs do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder with a single rename. `target` must not already exist."""
    file_system, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def retire_folder(spark: SparkSession, path: str) -> None:
    """Archive an obsolete folder under a sibling `_retired` folder, which readers ignore."""
    parent, _, name = path.rpartition("/")
    rename(spark, path, f"{parent}/_retired/{name}-{uuid.uuid4().hex[:16]}")


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as a single string to avoid a Py4J round trip per entry.
    hadoop = spark._jvm.org.apache.hadoop
    java_util = spark._jvm.java.util
    paths = hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(hadoop_path))
    listing = java_util.Arrays.deepToString(
        java_util.Collections.singleton(paths).toArray()
    )
    return re.findall(r"/([^/]+?)(?:, |\]\]$)", listing)


def parse_partition_values(names: Iterable[str], partition_key: str) -> list[int]:
    """Return the sorted integer values from names of the form `<partition_key>=N`."""
    prefix = f"{partition_key}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )
