"""Column expressions for sorted arrays of half-open spans ``struct<start, end>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_prepend,
    expr,
    size,
    struct,
    transform,
    when,
    zip_with,
)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. ``starts`` and ``ends`` must be sorted ascending."""
    prev_ends = array_prepend(ends, -1)
    next_starts = F.slice(starts, 2, size(starts))
    merged_starts = zip_with(
        starts, prev_ends, lambda start, end: when(start > end, start)
    )
    merged_ends = zip_with(
        ends, next_starts, lambda end, start: when(start.isNull() | (start > end), end)
    )
    return zip_with(
        array_compact(merged_starts), array_compact(merged_ends), _make_span
    )


def spans_within(spans: Column, offset: Column, length: Column) -> Column:
    """Return the spans contained in ``[offset, offset + length)``, relative to ``offset``."""
    shifted = transform(
        spans, lambda span: _make_span(span["start"] - offset, span["end"] - offset)
    )
    return F.filter(
        shifted, lambda span: (span["start"] >= 0) & (span["end"] <= length)
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` outside ``spans``. The first and last may be empty."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(starts, ends, _make_span)


def total_length(spans: Column) -> Column:
    """Return the total length of disjoint ``spans``."""
    return aggregate(
        spans, expr("0L"), lambda total, span: total + span["end"] - span["start"]
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
