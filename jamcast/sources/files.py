"""Plain Parquet inputs and versioned job outputs."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamcast.sources import folders

BYTES_PER_BATCH = 256 << 30


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file or directory as a stream, limiting micro-batch size with ``max_batch_bytes``."""
    if not folders.is_folder(spark, path):
        # The file source rejects a single file or a directory that does not exist yet, but accepts a glob for it.
        escaped = re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path.rstrip("/"))
        parent, slash, name = escaped.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(path)
    )


def replace_output(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``df`` as a new version of the output at ``path`` and return the data read back from it.

    Each run writes the next ``edition=<n>`` directory, which becomes current once committed. Until
    then, or if the run fails, readers see the previous version. Nothing is deleted; expiring old
    versions is left to the file system's retention policy.
    """
    spark = df.sparkSession
    version = max(folders.list_folder_numbers(spark, path, "edition"), default=0) + 1
    version_path = f"{path}/edition={version}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(
        version_path,
        format=file_format,
        partitionBy=list(partition_by) or None,
        **options,
    )
    return spark.read.load(
        version_path, format=file_format, schema=df.schema, **options
    ).select(*df.columns)


def get_current_edition_path(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest committed output version, or None if no run has completed."""
    for version in reversed(folders.list_folder_numbers(spark, path, "edition")):
        if folders.exists(spark, f"{path}/edition={version}/_SUCCESS"):
            return f"{path}/edition={version}"
    return None


def read_output(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the latest committed version of an output written by :func:`replace_output`."""
    version_path = get_current_edition_path(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"no complete output under {path}")
    return spark.read.load(version_path, format=file_format, schema=schema)
