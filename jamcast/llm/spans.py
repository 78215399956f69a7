"""Column expressions for byte spans of a text. Runtime is linear in the text length, regardless of the span count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike, bind_once
from jamcast.llm.texts import to_utf8


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given as two arrays, into a sorted array of ``start`` and exclusive ``end``."""

    def merge(bounds: Column) -> Column:
        # With starts and ends sorted independently, a start greater than the previous end marks a gap.
        merged_starts = F.filter(
            bounds.starts,
            lambda pos, i: F.coalesce(pos > F.get(bounds.ends, i - 1), F.lit(True)),
        )
        merged_ends = F.filter(
            bounds.ends,
            lambda pos, i: F.coalesce(pos < F.get(bounds.starts, i + 1), F.lit(True)),
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(
        F.struct(
            F.sort_array(starts).alias("starts"), F.sort_array(ends).alias("ends")
        ),
        merge,
    )


def total_length(spans: Column) -> Column:
    """Return the total byte length of spans from :func:`merge_spans`, or 0 for null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(spans, zero, lambda total, span: total + span.end - span.start),
        zero,
    )


def replace_spans(text: ColumnLike, spans: Column, replacement: str = "") -> Column:
    """Replace each span of the text with ``replacement``. Expects spans from :func:`merge_spans`."""

    def replace(inputs: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), inputs.spans.end)
        ends = F.concat(inputs.spans.start, F.array(F.length(inputs.data)))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(inputs.data, start + 1, end - start),
        )
        return F.array_join(segments.cast("array<string>"), replacement)

    return bind_once(
        F.struct(to_utf8(text).alias("data"), spans.alias("spans")), replace
    )
