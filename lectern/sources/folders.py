"""Path utilities built on the Hadoop FileSystem API to support any file system Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` on failure."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller has just created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_leading_bytes(spark: SparkSession, path: str, num_bytes: int = 4096) -> bytes:
    """Read the first decompressed bytes of a file, or of one non-empty data file in a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    files = file_system.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() and not status.getPath().getName().startswith(("_", ".")):
            codecs = spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams
            stream = codecs.createInputStream(
                spark._jsc.hadoopConfiguration(), status.getPath()
            )
            try:
                return bytes(stream.readNBytes(num_bytes))
            finally:
                stream.close()
    return b""


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so that readers never see a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")
