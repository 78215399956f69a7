"""Column expressions and Arrow UDF helpers for text columns."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from jamcast.functions.columns import ColumnLike, as_column
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Process text in slices of about this size so that NumPy's temporary arrays fit in the CPU cache.
SLICE_BYTES = 256 << 10

DOCUMENT_KEY = "STRUCT<id: BIGINT, version: INT>"


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def to_utf8(text: ColumnLike) -> Column:
    """Cast the text to binary. Unlike strings, bytes can be passed to a Python task even if they are invalid UTF-8."""
    return null_to_empty(text).cast("binary")


def content_hash(text: ColumnLike) -> Column:
    """Return the first 128 bits of the text's SHA-256, enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(to_utf8(text), 256), 1, 32))


def document_key(id_column: str, text: ColumnLike) -> Column:
    """Build a composite key of numeric id and text hash that distinguishes documents with null or duplicate ids.

    A null id maps to the minimum BIGINT, and an id that cannot be cast to an integer is hashed.
    """
    raw_id = F.col(id_column)
    numeric_id = F.when(raw_id.isNull(), -(2**63)).otherwise(
        F.coalesce(raw_id.try_cast("long"), F.xxhash64(raw_id))
    )
    return F.struct(numeric_id.alias("id"), F.hash(to_utf8(text)).alias("version"))


def word_count(text: ColumnLike) -> Column:
    """Count the words delimited by ASCII whitespace (space, and tab through carriage return)."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_row, texts)`` batches of about ``SLICE_BYTES``, without splitting any text."""
    start_row, batch, batch_bytes = 0, [], 0
    for text in texts:
        batch.append(text.as_py())
        batch_bytes += len(batch[-1])
        if batch_bytes >= SLICE_BYTES:
            yield start_row, batch
            start_row = start_row + len(batch)
            batch = []
            batch_bytes = 0
    if batch:
        yield start_row, batch


def make_row_udf(
    function: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on the values of each row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, spark_type)


def make_slice_udf(
    function: Callable[[list[bytes]], Any], return_type: str
) -> Callable[[ColumnLike], Column]:
    """Create an Arrow UDF from a ``function`` that takes a batch of texts and returns one value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(function(batch), arrow_type)
            for _, batch in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return lambda text: F.arrow_udf(apply, spark_type)(to_utf8(text))
