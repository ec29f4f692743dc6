"""Tests for credential detection and redaction. All credentials, names and hosts in this file are fake."""

import random
import re

import pytest

from matchcast.llm.credentials import (
    DETECTORS,
    SCOPE_BREAK_DETECTOR,
    find_credentials,
    redact_credentials,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP" * 2 + "0000"
BARE_KEY = "MadeUpKey0" * 4
HEX = "0123456789abcdef" * 2

CASES = {
    f'🙂 token = "{HEX}"': [("assign", 11, 43), ("hex", 11, 43)],
    "API_KEY:abcdefghijkl": [("assign", 8, 20)],
    "token=secret = not-taken-for-a-value": [],
    "AKIA" + "X" * 13 + " 0123456789abcde": [],
    "password=pass1": [],
    "user=ann host=db.example.test": [],
    "user=ann password=pass1": [("user", 5, 8), ("short_secret", 18, 23)],
    "user=ann\n\npassword=pass1": [],
    "user=ann\n[other]\npassword=pass1": [],
    "user=ann" + " " * 192 + "password=pass1": [],
    "user=ann"
    + " " * 191
    + "password=pass1": [("user", 5, 8), ("short_secret", 208, 213)],
    BARE_KEY: [],
    f"{ACCESS_KEY} {BARE_KEY}": [("access", 0, 20), ("bare_key", 21, 61)],
    "see https://example.test/page": [],
    f"commit {HEX} at https://example.test/x": [("hex", 7, 39)],
    f"client_id=ann {HEX}": [("user", 10, 13), ("hex", 14, 46)],
    "db://ann:pw@example.test:5432/x": [
        ("url_user", 5, 8),
        ("url_password", 9, 11),
        ("url_host", 12, 29),
    ],
}


def spans_by_brute_force(text, max_gap=200):
    scope_breaks = [
        match.start()
        for match in re.finditer(SCOPE_BREAK_DETECTOR.pattern, text, re.ASCII)
    ]
    candidates = []
    for rank, detector in enumerate(DETECTORS):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(1)
            is_weak = end - start < (detector.strong_from or len(text) + 1)
            kind = is_weak and detector.weak_kind or detector.kind
            if end - start >= detector.shortest:
                candidates.append(
                    (
                        start,
                        is_weak,
                        rank,
                        end,
                        kind,
                        detector.role,
                        sum(pos < start for pos in scope_breaks),
                    )
                )
    role_pairs = [
        {"secret", "identifier"},
        {"secret", "endpoint"},
        {"digest", "identifier"},
    ]
    return [
        (kind, start, end)
        for start, is_weak, _, end, kind, role, scope in sorted(candidates)
        if not is_weak
        or any(
            {other[5], role} in role_pairs
            and other[6] == scope
            and max(other[0] - end, start - other[3]) <= max_gap
            for other in candidates
        )
    ]


def scrambled_text(seed):
    rng = random.Random(seed)
    snippets = [
        *CASES,
        "\n\n",
        "\n",
        " ",
        "é🙂" * 60,
        "Secret='",
        "login: bob",
        "server = a.example.test",
    ]
    return "".join(
        rng.choice(snippets) + rng.choice(["", " "]) for _ in range(rng.randrange(30))
    )


@pytest.fixture(scope="module")
def found(spark):
    texts = [
        *CASES,
        *EDGE_CASE_TEXTS,
        *map(scrambled_text, range(150)),
        f"{prose(1, 5)} {HEX} " * 20_000,
        BARE_KEY,
    ]
    result_df = find_credentials(
        with_conflicting_columns(make_documents_df(spark, texts), "credentials")
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    rows = collect_sorted_by_id(result_df)
    assert [row["text"] for row in rows] == texts and rows[0]["odd.name"] == "old"
    return {
        row["text"]: [
            (span["kind"], span["start"], span["end"]) for span in row["credentials"]
        ]
        for row in rows
    }


def test_weak_matches_require_nearby_complementary_match_in_same_scope(found):
    assert {text: found[text] for text in CASES} == CASES


def test_spans_match_brute_force(found):
    for text in map(scrambled_text, range(150)):
        assert found[text] == spans_by_brute_force(text)


def test_edge_cases_have_no_matches_and_long_text_is_fully_scanned(found):
    assert not any(found[text] for text in EDGE_CASE_TEXTS)
    assert max(map(len, found.values())) == 20_000


def test_redaction_replaces_only_detected_spans(spark):
    texts = [
        f'\ufeff🙂 token = "{HEX}"\ufeff é',
        "user=ann password=pass1",
        HEX,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        '\ufeff🙂 token = "[REDACTED]"\ufeff é',
        "user=[REDACTED] password=[REDACTED]",
        "[REDACTED]",
        *EDGE_CASE_TEXTS,
    ]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            redact_credentials(make_documents_df(spark, texts))
        )
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_by_id(find_credentials(make_documents_df(spark, []))) == []
