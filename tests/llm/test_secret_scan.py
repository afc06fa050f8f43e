"""Tests for secret detection and masking. All credentials here are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_spark.llm import queries
from ledger_spark.llm.automata import Automaton, Matcher
from ledger_spark.llm.secret_scan import BASE_RULES, Scanner, find_secrets, mask_secrets
from tests.llm.support import make_documents_df

# Each rule is (kind, pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "token",
        "api_key",
        "apikey",
        "AKIA",
        "AKIAZZZZZZ",
    ],
    *[
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "🙂",
        "abc",
        "12345",
        "0123456789abcdef",
        " " * 260,
    ],
]
SCANNER = Scanner(BASE_RULES)


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_single_pass_scan_matches_reference_regexes(texts):
    actual = [[span[:3] for span in spans] for spans in SCANNER.spans(pa.array(texts))]
    assert actual == [reference_spans(text) for text in texts]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("é token = 'abcdefgh'", [("assign", 2, 19, 11)]),
        ("token=abcdefg", []),
        ("token=secret: abcdefghij", []),
        ("token" + " " * 3000 + "=12345678", [("assign", 0, 3014, 3006)]),
        ("AKIA" + "1" * 32, [("access", 0, 36, 0), ("hex", 4, 36, 4)]),
    ],
)
def test_scanner_returns_expected_spans(text, expected):
    assert SCANNER.spans(pa.array([text])) == [expected]


def test_matches_do_not_cross_text_boundaries():
    assert (
        SCANNER.spans(pa.array(["a" * 20, "b" * 20, "token=", "12345678"])) == [[]] * 4
    )


def test_automaton_is_minimal():
    assert len(Automaton.compile(["(a|b)*abb"]).transitions) == 5
    assert len(Automaton.compile(["aa*|a+a"]).transitions) == 3


@pytest.mark.parametrize("runs", [1, 100])
def test_scan_propagates_non_converging_state(runs):
    odd_run_dfa = Automaton.compile(["ba(aa)*"], anywhere=True)
    states = odd_run_dfa.scan(np.frombuffer((b"b" + b"a" * 1000) * runs, np.uint8))
    assert odd_run_dfa.accepts[states].tolist() == [0, *[1, 0] * 500] * runs


@pytest.mark.parametrize(
    "pattern", ["a{2,4}b?", "[^a]b*", "(?i:A.)+", "(ab|b){2,}", "é[^ab]?"]
)
def test_matcher_agrees_with_python_re(pattern):
    matcher = Matcher(pattern)
    for text in map(str.encode, ["", "aab", "aaaaab", "cbb", "aXAba\n", "abbab", "éc"]):
        match = re.match(pattern.encode(), text)
        assert matcher.end(text, 0) == (match.end() if match else 0)


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "a+?", "^a"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])


def test_detects_and_masks_additional_secret_types(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----"
    cases = [
        ("see ghp_" + "X" * 36, ["github"], "see [SECRET]"),
        (f"a {key} b", ["private_key"], "a [SECRET] b"),
        (
            "https://me:madeup@example.com/",
            ["url_login"],
            "https://[SECRET]example.com/",
        ),
        ("é token=" + "f" * 40 + "Z, ok", ["assign", "hex"], "é token=[SECRET], ok"),
        (
            "x " * 700_000 + "passwd:madeup123",
            ["assign"],
            "x " * 700_000 + "passwd:[SECRET]",
        ),
        ("a token of thanks: https://example.com:80/a@b", [], None),
        (None, [], None),
    ]
    docs = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    detected = find_secrets(docs).collect()
    masked = mask_secrets(docs).collect()
    assert [[span.kind for span in row.secrets] for row in detected] == [
        case[1] for case in cases
    ]
    assert [row.text for row in masked] == [case[2] or case[0] for case in cases]


def test_query_matches_reference_regexes(spark, mixed_dir, mixed_texts):
    rows = queries.document_secrets(spark, mixed_dir).collect()
    assert len(rows) == len(mixed_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(mixed_texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == rule[0] for span in spans) for rule in REFERENCE_RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
