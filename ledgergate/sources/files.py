"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from urllib.parse import unquote, urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def child(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting the target.

    Raises FileExistsError if the target exists, otherwise FileNotFoundError if the source is missing.
    """
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    cause = None
    try:
        if not fs.exists(dst) and fs.rename(src, dst):
            return
    except Py4JJavaError as error:
        cause = error
    fallback_type = OSError if fs.exists(src) else FileNotFoundError
    error_type = FileExistsError if fs.exists(dst) else fallback_type
    raise error_type(f"cannot move {source} to {target}") from cause


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a config file, into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    temp_path = child(str(path).rpartition("/")[0], f"_draft-{uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def is_hidden(name: str) -> bool:
    """Return whether table readers ignore a file or directory with this name."""
    return name.startswith(("_", "."))


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """List the data files that Spark would read from `folder`, as relative paths."""
    if not exists(spark, folder):
        return []
    uris = spark.read.schema("_unread int").parquet(str(folder)).inputFiles()
    return sorted(to_relative_paths(spark, folder, uris))


def to_relative_paths(spark: SparkSession, folder: str, uris: list[str]) -> list[str]:
    """Convert file URIs reported by Spark to paths relative to `folder`."""
    prefix = child(resolve_hadoop_path(spark, folder)[1].toUri().getPath(), "")
    return [unquote(urlsplit(uri).path).removeprefix(prefix) for uri in uris]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise ValueError if the paths are equal or one is nested inside the other."""
    uri_a, uri_b = (
        resolve_hadoop_path(spark, path)[1].toString() + "/" for path in (first, second)
    )
    if uri_a.startswith(uri_b) or uri_b.startswith(uri_a):
        raise ValueError(f"{first} and {second} must be separate locations")
