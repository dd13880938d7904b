"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file. Return False if it exists, so only one caller succeeds."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        return fs.createNewFile(hadoop_path)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the suffixes of entry names starting with `prefix`; empty if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def has_input_under(df: DataFrame, path: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under `path`."""
    spark = df.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    uri_prefix = f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{uri.getRawPath()}/"
    # Concatenate the paths in the JVM: fetching the list would cost one Py4J call per file.
    input_paths = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "/\n", df._jdf.inputFiles()
    )
    return uri_prefix in f"{input_paths}/"
