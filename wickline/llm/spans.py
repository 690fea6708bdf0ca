"""Column expressions for text spans: structs of ``kind``, ``start`` and ``end``.

Positions are 0-based code point offsets, and the end is exclusive. All expressions run in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.frames import let


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) by recursive doubling.

    Appending one result at a time would copy the array on every step and take quadratic time.
    """

    def merge_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.coalesce(merge(value, F.get(acc, i - stride)), value),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array.cast("array<long>"), merge_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``value``, ``start`` and ``end`` for each leftmost non-overlapping match.

    The pattern must not produce empty matches.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            prefix_scan(lengths, lambda left, right: left + right),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def preceding_max_ends(spans: Column) -> Column:
    """Given spans sorted by start, return the max end before each one, then the overall max."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), F.lit(0).cast("long"))


def redact_spans(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each span, or group of overlapping spans, with a single marker."""

    def redact(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so an offset can be located without scanning the text.
            utf32_bytes = inputs["wide"].substr(
                (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
            )
            return F.substr(
                F.decode(F.concat(F.lit(b"\0\0\0 "), utf32_bytes), "UTF-32"), F.lit(2)
            )

        def join_segments(max_ends: Column) -> Column:
            segments = F.transform(
                inputs["spans"]["start"],
                lambda start, i: F.when(
                    start >= max_ends[i],
                    F.concat(slice_text(max_ends[i], start), F.lit(marker)),
                ),
            )
            tail = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat(F.array_join(segments, ""), tail)

        return let(preceding_max_ends(inputs["spans"]), join_segments)

    intervals = F.transform(
        spans,
        lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    redaction_inputs = F.struct(
        F.sort_array(intervals).alias("spans"),
        F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide"),
    )
    return F.when(F.size(spans) > 0, let(redaction_inputs, redact)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
