"""Column functions for arrays of ``(start, end)`` UTF-8 byte offsets into a text, with ``end`` exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.llm.documents import evaluate_once

_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def count_span_bytes(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE)

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return evaluate_once(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))


def _align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Move a byte offset by ``step`` until it reaches a UTF-8 character boundary."""

    def is_char_boundary(position: Column) -> Column:
        return ~F.substring(data, (position + 1).cast("int"), 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    candidates = [offset + step * distance for distance in range(4)]
    return F.coalesce(
        *(F.when(is_char_boundary(position), position) for position in candidates),
        offset,
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` outside ``spans`` as a string. Expects spans as returned by ``merge_spans``.

    With ``whole_characters``, characters partially covered by a span are also removed.
    """

    def concat_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, index)["start"], F.octet_length(data))
            if whole_characters:
                start = _align_to_char_boundary(data, start, 1)
                end = _align_to_char_boundary(data, end, -1)
            return F.substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return F.concat_ws(
            "", F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap)
        )

    return F.when(
        F.size(spans) > 0, evaluate_once(text.cast("binary"), concat_gaps)
    ).otherwise(text)
