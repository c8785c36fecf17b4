"""File operations missing from Spark's readers and writers, for any Hadoop file system."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# A local file system rename overwrites an existing file, so serialize renames within a process.
_RENAME_LOCK = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted file system rather than HDFS or an object store."""
    return _resolve_path(spark, path)[0].getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, as required for a table location."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    names = (entry.rpartition("/")[2] for entry in _fetch_java_strings(spark, paths))
    return sorted(
        name for name in names if name.startswith(prefix) and name[0] not in "_."
    )


def list_file_sizes(
    spark: SparkSession, folder: str, depth: int
) -> dict[str, list[int]]:
    """Return the sizes of data files ``depth`` levels down, keyed by relative ``a/b/`` path."""
    fs, pattern = _resolve_path(spark, f"{folder}/{'*/' * depth}part-*")
    sizes: dict[str, list[int]] = {}
    for status in fs.globStatus(pattern) or ():
        levels = status.getPath().toString().split("/")[-1 - depth : -1]
        sizes.setdefault("".join(f"{level}/" for level in levels), []).append(
            status.getLen()
        )
    return sizes


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    with temporary_folder(spark, path.rpartition("/")[0]) as staging_dir:
        fs, hadoop_path = _resolve_path(spark, f"{staging_dir}/text")
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())
        _rename_path(spark, f"{staging_dir}/text", path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden path under ``parent`` and delete it recursively on exit."""
    temp_dir = f"{parent}/_writing-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def publish_folder(
    rows: DataFrame, parent: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Atomically write rows to the new Parquet directory ``parent/name``.

    The rows are staged in a hidden directory that is then renamed. This requires a file system with
    atomic directory renames, such as HDFS or an object store with a hierarchical namespace.
    """
    spark = rows.sparkSession
    target = f"{parent}/{name}"
    with temporary_folder(spark, parent) as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
        _rename_path(spark, staging_dir, target)
    return target


def read_folders(
    spark: SparkSession, schema: str, folders: Sequence[str], root: str | None = None
) -> DataFrame:
    """Read Parquet directories with an explicit schema; the result is empty if none are given.

    If ``root`` is set, ``column=value`` directories below it are read as partition columns.
    """
    reader = spark.read.schema(schema)
    if not folders:
        return reader.parquet().limit(0)
    return (reader.option("basePath", root) if root else reader).parquet(*folders)


def _rename_path(spark: SparkSession, hidden: str, target: str) -> None:
    fs, destination = _resolve_path(spark, target)
    with _RENAME_LOCK:
        if not fs.exists(destination) and fs.rename(
            _resolve_path(spark, hidden)[1], destination
        ):
            return
    if fs.exists(destination):
        raise FileExistsError(f"another writer has published {target}")
    raise OSError(f"could not rename {hidden} to {target}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _fetch_java_strings(spark: SparkSession, array: JavaArray) -> list[str]:
    """Fetch a Java array as one string; thousands of per-element Py4J calls would take seconds."""
    java = spark._jvm.java
    objects = spark.sparkContext._gateway.new_array(java.lang.Object, len(array))
    java.lang.System.arraycopy(array, 0, objects, 0, len(array))
    join = spark._jvm.org.apache.hadoop.util.StringUtils.join
    return join("\n", java.util.Arrays.asList(objects)).splitlines()
