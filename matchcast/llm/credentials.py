"""Finds credentials, also those made of several parts, with built-in functions only and without a shuffle.

A *strong* part, such as a long value assigned to ``password``, is reported wherever it stands. A *weak* part, such as
a user name, a host or a short password, is common in harmless text. It is reported only if an interval join finds a
complementary part close by in the same scope: a secret for an identifier or endpoint, and either of those for a
secret. The join is a sort-merge over each document's own parts, so it takes n log n steps for n parts.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.expressions import (
    let,
    merge_spans,
    replace_spans,
    prefix_scan,
    sanitize_text,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_END = "scope end"
# A bare run of hex digits is far more often a checksum than a key, so an address beside it proves nothing.
DIGEST = "digest"
COMPLEMENTARY_ROLES = {
    SECRET: (IDENTIFIER, ENDPOINT),
    DIGEST: (IDENTIFIER,),
    IDENTIFIER: (SECRET, DIGEST),
    ENDPOINT: (SECRET,),
}
# Further than any two parts of one text can be apart.
SCOPE_OFFSET = 2**32


@dataclass(frozen=True)
class Detector:
    """A kind of part: group 1 of ``pattern``, which must end the match. Matches are leftmost and do not overlap.

    Parts under ``shortest`` characters are dropped. Those of ``strong_from`` or more are strong, the others weak and
    reported as ``weak_kind`` if there is one. Texts that contain none of ``hints`` are not searched.
    """

    kind: str
    role: str
    pattern: str
    strong_from: int | None = None
    shortest: int = 1
    weak_kind: str | None = None
    hints: tuple[str, ...] = ()


def _build_assignment_pattern(names: str, value: str) -> str:
    return rf"""(?i)(?:{names})["']?\x20*[:=]\x20*["']?({value})"""


HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::[0-9]{1,5})?"
ASSIGNMENT_OPERATORS = (":", "=")

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _build_assignment_pattern(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        strong_from=12,
        shortest=4,
        weak_kind="short_secret",
        hints=ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "access", IDENTIFIER, "(AKIA[A-Z0-9]{14,})", strong_from=18, hints=("AKIA",)
    ),
    Detector("hex", DIGEST, "([0-9a-f]{16,})", strong_from=16),
    Detector(
        "bare_key",
        SECRET,
        r"(?<![\w+/.-])(?=[A-Za-z0-9+/]{40}(?![\w+/]))(?=.{0,39}[A-Z])(?=.{0,39}[a-z])(?=.{0,39}[0-9])(.{40})",
    ),
    Detector(
        "user",
        IDENTIFIER,
        _build_assignment_pattern(
            "user(?:_?name|_?id)?|login|account|(?:client|key)_?id",
            "[A-Za-z0-9_.@-]*[A-Za-z0-9]",
        ),
        hints=ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "host",
        ENDPOINT,
        _build_assignment_pattern(
            "host(?:_?name)?|server|endpoint", rf"(?!\w+://){HOST_PATTERN}"
        ),
        hints=ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        r"://([^\s:/@]{1,64})(?=:[^\s/@]{1,128}@)",
        hints=("://",),
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s:/@]{1,64}:([^\s/@]{1,128})(?=@)",
        hints=("://",),
    ),
    Detector(
        "url_host",
        ENDPOINT,
        rf"://(?:[^\s/@]{{1,193}}@)?({HOST_PATTERN})",
        hints=("://",),
    ),
)
# A blank line or the header of a configuration section ends a scope.
SCOPE_BREAK_DETECTOR = Detector(
    "scope", SCOPE_END, r"(\n)(?=[\x20\t\r]*(?:\n|\[[\w\x20.-]{1,64}\]))"
)


def _parts(text: Column, detector: Detector, rank: int) -> Column:
    """One detector's parts. A match ends where the matches and the gaps up to it add up to."""
    pattern = F.lit(detector.pattern)

    def part(end: Column, length: Column) -> Column:
        strong = (
            length["value"] >= detector.strong_from
            if detector.strong_from
            else F.lit(False)
        )
        return F.struct(
            (end - length["value"]).cast("long").alias("start"),
            F.lit(rank).alias("rank"),
            end.cast("long").alias("end"),
            F.when(strong, detector.kind)
            .otherwise(detector.weak_kind or detector.kind)
            .alias("kind"),
            F.lit(detector.role).alias("role"),
            strong.alias("strong"),
            (end - length["match"]).cast("long").alias("match_start"),
        )

    def measured(value: Column, match: Column) -> Column:
        return F.struct(F.length(value).alias("value"), F.length(match).alias("match"))

    def placed(lengths: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(lengths))
        steps = F.zip_with(
            gaps, lengths, lambda gap, length: F.length(gap) + length["match"]
        )
        return F.zip_with(prefix_scan(steps, operator.add), lengths, part)

    def located(values: Column) -> Column:
        parts = let(
            F.zip_with(values, F.regexp_extract_all(text, pattern, 0), measured), placed
        )
        return F.when(
            F.size(values) > 0,
            F.filter(parts, lambda p: p["end"] - p["start"] >= detector.shortest),
        )

    hinted = reduce(
        operator.or_,
        (text.contains(hint) for hint in detector.hints),
        F.lit(not detector.hints),
    )
    return F.coalesce(
        F.when(hinted, let(F.regexp_extract_all(text, pattern, 1), located)), F.array()
    )


def _offset_by_scope(parts: Column) -> Column:
    """The intervals of sorted parts, moved so that those of different scopes are never close."""
    shifts = prefix_scan(
        F.transform(
            parts, lambda p: (p["role"] == SCOPE_END).cast("long") * SCOPE_OFFSET
        ),
        operator.add,
    )
    return F.zip_with(
        parts,
        shifts,
        lambda p, by: F.struct(
            (p["start"] + by).alias("start"),
            (p["end"] + by).alias("end"),
            p["role"].alias("role"),
        ),
    )


def _has_nearby_role(intervals: Column, roles: Sequence[str], max_gap: int) -> Column:
    """The interval semi-join: for each of the sorted intervals, whether one with such a role is within ``max_gap``."""

    def edges(side: str) -> Column:
        return F.transform(intervals, lambda i: F.when(i["role"].isin(*roles), i[side]))

    last_ends = prefix_scan(edges("end"), F.greatest)
    next_starts = F.reverse(prefix_scan(F.reverse(edges("start")), F.least))
    behind = F.zip_with(intervals, last_ends, lambda i, end: i["start"] - end)
    ahead = F.zip_with(intervals, next_starts, lambda i, start: start - i["end"])
    return F.zip_with(
        behind,
        ahead,
        lambda one, other: F.coalesce(F.least(one, other) <= max_gap, F.lit(False)),
    )


def _has_complement(intervals: Column, max_gap: int) -> Column:
    def for_own_role(interval: Column, close: Column) -> Column:
        return reduce(
            operator.or_,
            ((interval["role"] == role) & close[role] for role in COMPLEMENTARY_ROLES),
        )

    by_role = (
        _has_nearby_role(intervals, others, max_gap).alias(role)
        for role, others in COMPLEMENTARY_ROLES.items()
    )
    return F.zip_with(intervals, F.arrays_zip(*by_role), for_own_role)


def credential_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS, max_gap: int = 200
) -> Column:
    """The reported parts of a text as an array of ``(kind, start, end, role, strong, match_start, linked)``.

    ``start`` is where the value begins, and ``match_start`` where its whole match does, such as an assignment's name.
    Offsets count code points and ends are exclusive. Parts are ordered by start, then strong before weak, then as
    their detectors are listed. ``linked`` says that a complementary part of the same scope is at most ``max_gap``
    characters away.
    """

    def reported(parts: Column) -> Column:
        linked = let(
            _offset_by_scope(parts),
            lambda intervals: _has_complement(intervals, max_gap),
        )
        fields = ("kind", "start", "end", "role", "strong", "match_start")
        spans = F.zip_with(
            parts,
            linked,
            lambda p, b: F.struct(*(p[f].alias(f) for f in fields), b.alias("linked")),
        )
        return F.filter(
            spans, lambda s: s["strong"] | (s["linked"] & (s["role"] != SCOPE_END))
        )

    def scan(bound: Column) -> Column:
        def join(found: Column) -> Column:
            parts = F.concat(found, _parts(bound, SCOPE_BREAK_DETECTOR, len(detectors)))
            order = F.transform(
                parts, lambda p: F.struct(p["start"], ~p["strong"], p.alias("part"))
            )
            return F.when(
                F.size(found) > 0, let(F.sort_array(order)["part"], reported)
            ).otherwise(F.array())

        return let(
            F.concat(
                *(
                    _parts(bound, detector, rank)
                    for rank, detector in enumerate(detectors)
                )
            ),
            join,
        )

    return let(text, scan)


def find_credentials(
    docs: DataFrame,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    max_gap: int = 200,
) -> DataFrame:
    """Add ``credentials``, the ``credential_spans`` of each whole text, replacing a column of that name.

    A null or empty text has none. Rows are scanned one by one, so repeated rows get the same spans.
    """
    return docs.withColumn(
        "credentials", credential_spans(sanitize_text(text_col), detectors, max_gap)
    )


def redact_credentials(
    docs: DataFrame,
    text_col: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    max_gap: int = 200,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of reported parts by ``placeholder``. All other texts, null included, stay as they are."""
    text = sanitize_text(text_col)

    def redacted(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, replace_spans(text, merge_spans(spans), placeholder)
        )

    return docs.withColumn(
        text_col,
        F.coalesce(let(credential_spans(text, detectors, max_gap), redacted), text_col),
    )
