"""Column expressions for text and span arrays. All of them run natively in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_TEXT_OFFSET = 2**62
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def sanitize_text(col_name: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def extract_terms(text: Column) -> Column:
    """Extract runs of digits, letters and non-ASCII characters in order, with A-Z lowercased."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(TERM_PATTERN), 0)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key from the id and a hash of the text. Rows share a key only if both are equal."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan under an associative ``combine``, in O(n log n) by recursive doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _build_gap_spans(
    ends: Column, starts: Column, lower_bound: int | Column, upper_bound: int | Column
) -> Column:
    """Build the gaps from each end to the next start, plus a leading and a trailing gap out to the given bounds."""
    return F.zip_with(
        F.concat(F.array(F.lit(lower_bound)), ends),
        F.concat(starts, F.array(F.lit(upper_bound))),
        span,
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, given in any order, into sorted, disjoint spans."""

    def find_gaps(sorted_spans: Column) -> Column:
        running_max_end = prefix_scan(sorted_spans["end"], F.greatest)
        return F.filter(
            _build_gap_spans(
                running_max_end, sorted_spans["start"], -1, MAX_TEXT_OFFSET
            ),
            lambda gap: gap["end"] > gap["start"],
        )

    def invert_gaps(gaps: Column) -> Column:
        n_spans = F.size(gaps) - 1
        return F.zip_with(
            F.slice(gaps["end"], 1, n_spans), F.slice(gaps["start"], 2, n_spans), span
        )

    return let(
        let(
            F.sort_array(F.transform(spans, lambda s: span(s["start"], s["end"]))),
            find_gaps,
        ),
        invert_gaps,
    )


def _slice_outside_spans(data: Column, spans: Column, unit_bytes: int) -> Column:
    """Return the slices of a binary value outside sorted, disjoint spans measured in units of ``unit_bytes`` bytes."""

    def slice_gaps(binary: Column) -> Column:
        gaps = let(
            spans,
            lambda s: _build_gap_spans(
                s["end"], s["start"], 0, (F.length(binary) / unit_bytes).cast("long")
            ),
        )
        return F.transform(
            gaps,
            lambda g: binary.substr(
                (g["start"] * unit_bytes + 1).cast("int"),
                ((g["end"] - g["start"]) * unit_bytes).cast("int"),
            ),
        )

    return let(data, slice_gaps)


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a binary value."""
    return F.array_join(
        _slice_outside_spans(data, spans, 1).cast("array<string>"), ""
    ).cast("binary")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint code point spans with ``replacement``.

    Slicing a fixed-width encoding keeps the cost linear in the text length, regardless of the number of spans.
    """
    segments = _slice_outside_spans(F.encode(text, "UTF-32"), spans, 4)
    decoded = F.transform(
        segments,
        lambda segment: F.decode(
            F.concat(F.lit(UTF32_BYTE_ORDER_MARK), segment), "UTF-32"
        ),
    )
    return F.array_join(decoded, replacement)


def joined_sha256(values: Column) -> Column:
    """Return the SHA-256 hex digest of an array's comma-joined values."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)
