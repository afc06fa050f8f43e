"""Credential detection and masking, using a single automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from ledger_spark.llm.automata import Automaton, Matcher
from ledger_spark.llm.columns import annotate, temp_column_name
from ledger_spark.llm.texts import PAD, as_bytes


class Rule(NamedTuple):
    """A ``secret`` pattern and the ``context`` pattern that must immediately precede it.

    A match whose secret is shorter than ``min_bytes`` is discarded but still consumes its input.
    """

    kind: str
    secret: str
    min_bytes: int = 1
    context: str = ""


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a documented prefix or delimiters.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("github", r"(gh[opsru]|github_pat)_[A-Za-z0-9_]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("bearer", r"[A-Za-z0-9+/_.=-]+", 16, context=r"(?i:authorization: +bearer) +"),
    Rule("url_login", r"[^\x00-\x20/:@]+:[^\x00-\x20/@]+@", context="://"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"
)


class Span(NamedTuple):
    """A match as a half-open range of code points. Its context ends at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


class Scanner:
    """Finds non-overlapping leftmost-longest matches for each rule independently.

    A single reverse scan marks every byte where a match of any rule starts. Forward matching then
    runs only from those positions to find where each match ends.
    """

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._beginnings = Automaton.compile(patterns, anywhere=True, backwards=True)
        self._wholes = [Matcher(pattern) for pattern in patterns]
        self._contexts = [Matcher(rule.context) for rule in rules]

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the matches in each text, sorted by start position and then by rule order."""
        data, offsets = as_bytes(texts)
        states = self._beginnings.scan(np.insert(data, offsets[1:], PAD)[::-1])[::-1]
        offsets = offsets + np.arange(len(offsets))
        match_starts = np.flatnonzero((self._beginnings.accepts != 0)[states])
        rule_masks = self._beginnings.accepts[states[match_starts]]
        spans_by_row = [[] for _ in range(len(texts))]
        for row, (lo, hi) in enumerate(
            pairwise(np.searchsorted(match_starts, offsets))
        ):
            if lo < hi:
                text = texts[row].as_buffer().to_pybytes()
                matches = self._matches(
                    text, match_starts[lo:hi] - offsets[row], rule_masks[lo:hi]
                )
                spans_by_row[row] = sorted(matches, key=lambda span: span.start)
        return spans_by_row

    def _matches(
        self, text: bytes, match_starts: np.ndarray, rule_masks: np.ndarray
    ) -> Iterator[Span]:
        continuation_positions = np.flatnonzero(
            np.frombuffer(text, np.uint8) & 0xC0 == 0x80
        )
        for rule_index, rule in enumerate(self._rules):
            end = 0
            for start in match_starts[rule_masks >> rule_index & 1 == 1].tolist():
                if start >= end:
                    end = self._wholes[rule_index].end(text, start)
                    secret_start = self._contexts[rule_index].end(text, start)
                    if end - secret_start >= rule.min_bytes:
                        byte_offsets = np.array([start, end, secret_start])
                        yield Span(
                            rule.kind,
                            *(
                                byte_offsets
                                - continuation_positions.searchsorted(byte_offsets)
                            ).tolist(),
                        )


_get_scanner = cache(Scanner)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add a ``secrets`` array column of ``Span`` structs, sorted by start and then by rule.

    Matches of different rules may overlap. Null and empty texts have no matches, and texts are
    never truncated. All rows are preserved, including duplicates, and empty input gives empty
    output. An existing ``secrets`` column is overwritten.
    """
    scanner = _get_scanner(tuple(rules))
    return annotate(
        docs, lambda texts: [scanner.spans(texts)], f"secrets {_SPANS_SCHEMA}"
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, using one mask for overlapping secrets.

    Context such as ``password=`` is preserved. For modified texts, ``length_column`` is set to the
    new length. All other texts, including nulls, and all other values are unchanged.
    """
    scanner = _get_scanner(tuple(rules))
    masked_col = temp_column_name()

    def mask_batch(texts: pa.Array) -> list:
        texts_with_spans = zip(texts, scanner.spans(texts))
        return [
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    scanned_df = annotate(docs, mask_batch, f"{masked_col} string")
    if length_column:
        scanned_df = scanned_df.withColumn(
            length_column, coalesce(length(masked_col), length_column)
        )
    return scanned_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)
