"""Small-file I/O and folder listings on any Hadoop-compatible file system (HDFS, object store or local disk)."""

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` from the JVM, as PySpark has no Python API for them."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file, such as model weights."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent folder if needed."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    temp_path = join(folder, f"_draft-{name}")
    write_bytes(spark, temp_path, content)
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not file_system.rename(
        _get_hadoop_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(f"Could not publish {path}")
