"""Credential detection and redaction, matching all rules in a single pass over the bytes.

The combined automaton reports which rules match in which regions of a text. As in other automaton-based regex
engines, the offsets of each match and its ``secret`` group are then resolved only within those candidate regions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidecast.llm.automaton import IDLE, Automaton, compile_patterns
from tidecast.llm.texts import flatten_bytes, map_text_slices

REDACTION = "[REDACTED]"

_TEXT_END = 255
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, secret_start: long, secret_end: long>>"


class SecretRule(NamedTuple):
    """A detection rule defined by a regex over UTF-8 bytes.

    The secret is the ``secret`` group, or the whole match if there is none. Its minimum length is ``least_bytes``.
    """

    kind: str
    pattern: str
    least_bytes: int = 1


# Assignments to credential names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[\w+/.=-]+)""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of service tokens, JWTs, private keys and passwords in URLs.
FORMAT_RULES = (
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 28),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule(
        "private_key", r"PRIVATE KEY-----\r?\n(?P<secret>[A-Za-z0-9+/=\r\n]+)", 40
    ),
    SecretRule("url_password", r"://[\w.-]+:(?P<secret>[^\s/@:]+)@", 6),
)


class Span(NamedTuple):
    """The location of a match and its secret, as zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


class SecretScanner(NamedTuple):
    """Compiled rules. Each rule's matches are leftmost and non-overlapping; secrets that are too short are ignored."""

    rules: Sequence[tuple[SecretRule, re.Pattern[bytes]]]
    automaton: Automaton

    def find(self, text: Column | str) -> Column:
        """Return an array column of :class:`Span` structs, ordered by start and then by rule; empty for null text."""
        return map_text_slices(
            lambda texts: {"spans": self.scan(texts)}, _SPANS_SCHEMA, text
        )["spans"]

    def redact(self, text: Column | str, replacement: str = REDACTION) -> Column:
        """Replace every secret with ``replacement``, merging overlapping secrets. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> dict[str, list[str | None]]:
            indexed_spans = enumerate(self.scan(texts))
            return {
                "text": [
                    (
                        _replace_spans(texts[i].as_py(), spans, replacement)
                        if spans
                        else None
                    )
                    for i, spans in indexed_spans
                ]
            }

        return F.coalesce(
            map_text_slices(redact_batch, "text string", text)["text"], text
        )

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the matching spans for each text. ``texts`` must not contain nulls."""
        content, bounds = flatten_bytes(texts)
        content = np.insert(content, bounds[1:], _TEXT_END)
        text_starts = bounds[:-1] + np.arange(len(texts))
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        continuation_offsets = np.flatnonzero(content >> 6 == 2)
        for start, rule_idx, *other_offsets in sorted(self._matches(content)):
            row = text_starts.searchsorted(start, "right") - 1
            offsets = np.array([text_starts[row], start, *other_offsets])
            offsets -= continuation_offsets.searchsorted(offsets)
            spans[row].append(
                Span(self.rules[rule_idx][0].kind, *(offsets[1:] - offsets[0]).tolist())
            )
        return spans

    def _matches(self, content: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(start, rule_idx, end, secret_start, secret_end)`` for each match, using byte offsets.

        Matches never span an idle state, so each region between idle states can be searched independently.
        """
        states = self.automaton.run(content)
        ends = np.flatnonzero((self.automaton.accepts > 0).take(states))
        if not len(ends):
            return
        idle_offsets = np.append(-1, np.flatnonzero(states == IDLE))
        regions, first_end_idx = np.unique(
            idle_offsets.searchsorted(ends), return_index=True
        )
        rule_masks = np.bitwise_or.reduceat(
            self.automaton.accepts[states[ends]], first_end_idx
        )
        for start, stop, rule_mask in zip(
            idle_offsets[regions - 1] + 1, idle_offsets[regions], rule_masks.tolist()
        ):
            for rule_idx, (rule, pattern) in enumerate(self.rules):
                for match in (
                    pattern.finditer(content.data, start, stop)
                    if rule_mask >> rule_idx & 1
                    else ()
                ):
                    secret_start, secret_end = match.span(
                        pattern.groupindex.get("secret", 0)
                    )
                    if secret_end - secret_start >= rule.least_bytes:
                        yield match.start(), rule_idx, match.end(), secret_start, secret_end


def compile_rules(
    rules: Sequence[SecretRule] = (*GENERIC_RULES, *FORMAT_RULES)
) -> SecretScanner:
    """Compile the rules into a scanner backed by a single minimal automaton."""
    patterns = [rule.pattern.encode() for rule in rules]
    return SecretScanner(
        list(zip(rules, map(re.compile, patterns))), compile_patterns(patterns)
    )


def _replace_spans(text: str, spans: Sequence[Span], replacement: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.secret_end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
