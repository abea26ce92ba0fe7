"""Small-file I/O and directory listings on the Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that all readers resolve it to the same file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting the target, which may be on a different file system."""
    keep_source, overwrite = True, True
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_locate(spark, source),
        *_locate(spark, target),
        not keep_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under `parent` that is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
