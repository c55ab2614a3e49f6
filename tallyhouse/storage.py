"""Directory operations for any file system Spark supports: local, HDFS or object store."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([base.rstrip("/"), *parts])


def name_of(path: str) -> str:
    """Return the last component of a path or URI."""
    return path.rpartition("/")[2]


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, as Spark's readers and writers resolve it."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    return sorted(name_of(path) for path, _ in list_entries(spark, folder))


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Return a `(path, is_directory)` tuple for each entry of a directory."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch each array from the JVM as a single string, since one Py4J call per entry is slow.
    to_scala_seq = spark._jvm.scala.Predef.genericWrapArray
    statuses = fs.listStatus(hadoop_path)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    entries = zip(
        *(to_scala_seq(array).mkString("\0").split("\0") for array in (paths, statuses))
    )
    return [(path, "; isDirectory=true;" in status) for path, status in entries if path]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    fs.create(hadoop_path, False).close()
