"""Hadoop file system utilities and the shared directory for intermediate results."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_SAMPLED_FILES = 64


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for any supported URI."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``, extrapolated from an evenly spaced sample if there are many files."""
    files = sorted(df.inputFiles())
    if not files:
        return 0
    spark = df.sparkSession
    uri_class = _java_class(spark, "java.net.URI")
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = [
        path_class(uri_class(file))
        for file in files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    ]
    return (
        sum(
            path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
            for path in paths
        )
        * len(files)
        // len(paths)
    )


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file, returning False if it already exists. Only one concurrent writer succeeds."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Hadoop's local file system uses a non-atomic check-then-create.
        local_file = _java_class(spark, "java.io.File")(
            file_system.makeQualified(hadoop_path).toUri()
        )
        local_file.getParentFile().mkdirs()
        return local_file.createNewFile()
    try:
        file_system.create(hadoop_path, False).close()
    except Py4JJavaError:
        if file_system.exists(hadoop_path):
            return False
        raise
    return True


@contextmanager
def _staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that is hidden from readers, and delete it on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    file_system, hadoop_path = _hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        file_system.delete(hadoop_path, True)


def _move(file_system: JavaObject, source: JavaObject, destination: JavaObject) -> None:
    if not file_system.rename(source, destination):
        raise OSError(f"could not move {source} to {destination}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename a directory to ``destination``, which must not already exist."""
    _move(*_hadoop_path(spark, source), _hadoop_path(spark, destination)[1])


def create_atomically(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Run ``write_fn`` on a staging directory, then atomically rename it to ``path``. No-op if ``path`` exists."""
    file_system, destination = _hadoop_path(spark, path)
    if not file_system.exists(destination):
        with _staging_folder(spark, path.rpartition("/")[0]) as staging_dir:
            write_fn(staging_dir)
            _move(file_system, _hadoop_path(spark, staging_dir)[1], destination)


def append_files(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> None:
    """Run ``write_fn`` on a staging directory, then move its files into the table at ``path``.

    Direct concurrent appends are unsafe: the jobs share a temporary directory, which the first to finish deletes.
    """
    file_system, table_path = _hadoop_path(spark, path)
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")

    def move_contents(source: JavaObject, destination: JavaObject) -> None:
        file_system.mkdirs(destination)
        for status in file_system.listStatus(source):
            child_path = status.getPath()
            if not (name := child_path.getName()).startswith("_"):
                (
                    move_contents
                    if status.isDirectory()
                    else partial(_move, file_system)
                )(child_path, path_class(destination, name))

    with _staging_folder(spark, path) as staging_dir:
        write_fn(staging_dir)
        move_contents(path_class(staging_dir), table_path)


def list_folder_numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """Return the sorted numbers of the ``<name>=<number>`` directories or files directly under ``path``."""
    file_system, hadoop_path = _hadoop_path(spark, path)
    if not file_system.isDirectory(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, "{a,b}", to avoid several Py4J calls for each of thousands of paths.
    children = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        children
    )
    return sorted(map(int, re.findall(rf"/{name}=(-?[0-9]+)[,}}]", listing)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured explicitly on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        shared_dir = tempfile.mkdtemp(prefix="jamcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for the stores and outputs of a single run."""
    return f"{get_shared_folder(spark)}/jamcast-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
