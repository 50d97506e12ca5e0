"""Credential detection using three fixed regexes and a high-entropy string check.

A string is flagged if any sliding window over it has high Shannon entropy. What counts as high
depends on the alphabet, so each character class has its own candidates, window size and threshold.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from monthmill.llm.arrays import ragged_indices, lengths_to_offsets
from monthmill.llm.texts import concat_text_bytes, map_texts

# Secret kind -> (regex, minimum length of its last capture group). Spans cover the full match.
PATTERNS = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 18),
    "hex": (rb"([0-9a-f]{16,})", 16),
}


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: flag runs of ``alphabet`` where a ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Smallest alphabet first. About 99% of random windows reach their threshold; prose stays below it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, min_bits=3.25),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + string.digits, 20, min_bits=3.4
    ),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.65
    ),
)

# Candidates that fully match one of these are treated as false positives, regardless of entropy.
ALLOWLIST_PATTERNS = (
    r"(?i)(.*[/_-])?[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}([/_-].*)?",  # a UUID
    r"(?i).*(example|placeholder|changeme|redacted|xxxxxx).*",  # a placeholder
    r"(?i).*(abcdefgh|01234567|12345678).*",  # sequential characters
    r"((?>[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[0-9]{0,4}+([+/_-]++|$)|[+/_-]++)++",  # words or a path
    r"([A-Z]?[a-z]{2,}+|[A-Z]{2,5}(?=[A-Z][a-z]{2}|$)|[/_-])++[0-9]{0,4}",  # a camel-case name
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Entropy is summed in fixed point so that rounding error does not accumulate over a text.
_FIXED_POINT_UNIT = 2.0**-30


def window_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Compute the Shannon entropy, in bits, of each sliding window of ``window`` symbols.

    Each step changes only the counts of the outgoing and incoming symbols. Only those two terms
    of the ``c * log2(c)`` sum are updated, so the cost per step is independent of window and
    alphabet size. The steps are vectorised as a cumulative sum.
    """
    keys = symbols.astype(np.int64) << 40 | np.arange(window, window + len(symbols))
    order = np.argsort(symbols, kind="stable")
    sorted_keys = keys[order]
    ranks = np.arange(len(keys))
    entry_counts, exit_counts = np.empty((2, len(keys)), np.int64)
    entry_counts[order] = (
        ranks + 1 - np.searchsorted(sorted_keys, sorted_keys - window, "right")
    )
    exit_counts[order] = np.searchsorted(sorted_keys, sorted_keys + window) - ranks

    counts = np.arange(window + 1)
    terms = np.rint(counts * np.log2(np.maximum(counts, 1)) / _FIXED_POINT_UNIT).astype(
        np.int64
    )
    term_deltas = np.diff(terms, prepend=0)
    step_deltas = term_deltas[entry_counts]
    step_deltas[window:] -= term_deltas[exit_counts[:-window]]
    return (
        np.log2(window)
        - np.cumsum(step_deltas)[window - 1 :] * _FIXED_POINT_UNIT / window
    )


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner with configurable character classes and allowlist patterns.

    The allowlist only suppresses high-entropy strings. ``PATTERNS`` matches are always reported.
    """

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``(kind, start, end)`` spans in code points, by start, then kind."""
        data, offsets = concat_text_bytes(texts, b"\n")
        byte_spans = list(_find_pattern_spans(texts, data, offsets))
        is_reported = np.zeros(len(data), bool)
        for char_class in self.classes:
            for start, end in self._random_runs(data, char_class):
                if not is_reported[start:end].all():
                    byte_spans.append((char_class.kind, start, end))
                    is_reported[start:end] = True

        spans = [[] for _ in range(len(texts))]
        if byte_spans:
            char_offsets = lengths_to_offsets(
                np.frombuffer(data, np.uint8) & 0xC0 != 0x80
            )
            for kind, start, end in sorted(byte_spans, key=lambda span: span[1]):
                row = np.searchsorted(offsets, start) - 1
                char_start, char_end = (
                    char_offsets[[start, end]] - char_offsets[offsets[row] + 1]
                )
                spans[row].append((kind, int(char_start), int(char_end)))
        return spans

    def _random_runs(
        self, data: bytes, char_class: CharacterClass
    ) -> Iterator[tuple[int, int]]:
        """Yield the class's maximal runs that have a high-entropy window and are not allowlisted."""
        in_alphabet = np.zeros(256, bool)
        in_alphabet[list(char_class.alphabet.encode("ascii"))] = True
        starts, ends = _find_long_runs(
            data.translate(in_alphabet.tobytes()), char_class.window
        )
        if not len(starts):
            return
        run_ids, positions = ragged_indices(ends - starts)
        symbols = np.frombuffer(data, np.uint8)[starts[run_ids] + positions]
        hits = np.flatnonzero(
            window_entropies(symbols, char_class.window) >= char_class.min_bits
        )
        for run_id in np.unique(
            run_ids[hits[run_ids[hits] == run_ids[hits + char_class.window - 1]]]
        ):
            candidate = data[starts[run_id] : ends[run_id]].decode()
            if not any(re.fullmatch(pattern, candidate) for pattern in self.allowed):
                yield starts[run_id], ends[run_id]


def _find_long_runs(flags: bytes, min_length: int) -> np.ndarray:
    """Return the start and end offsets of all runs of at least ``min_length`` ones."""
    flags = flags + b"\0"
    min_run = b"\1" * min_length
    runs = []
    end = 0
    while (start := flags.find(min_run, end)) >= 0:
        end = flags.find(b"\0", start)
        runs.append((start, end))
    return np.array(runs, np.int64).reshape(-1, 2).T


def _find_pattern_spans(
    texts: pa.Array, data: bytes, offsets: np.ndarray
) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost non-overlapping matches, prefiltering with Arrow's faster regex engine."""
    encoded = texts.cast(pa.large_binary())
    for kind, (pattern, min_length) in PATTERNS.items():
        candidate_rows = pc.indices_nonzero(pc.match_substring_regex(encoded, pattern))
        for row in candidate_rows.to_pylist():
            for match in re.compile(pattern).finditer(
                data, offsets[row], offsets[row + 1]
            ):
                if len(match.groups()[-1]) >= min_length:
                    yield kind, *match.span()


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    output_col: str = "secrets",
) -> DataFrame:
    """Scan each full text and add an array of spans: ``kind``, ``start`` and exclusive ``end``.

    Offsets are zero-based code points. Spans are sorted by start; on a tie, patterns precede
    character classes, each in declaration order. A high-entropy string is reported once, under
    its narrowest class, even if a pattern also matches it: this distinguishes real keys from
    placeholders.

    Null and empty texts have no spans. Rows are scanned independently, so duplicate rows and null
    ids are preserved. An existing ``output_col`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.scan(texts), _SPANS_TYPE)

    return docs.withColumn(
        output_col,
        map_texts(scan_batch, from_arrow_type(_SPANS_TYPE).simpleString(), "text"),
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping and adjacent spans.

    Null texts stay null.
    """

    def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
        clean_segments, redacted_end = [], -1
        for _, start, end in spans:
            if start > redacted_end:
                clean_segments.append(text[max(redacted_end, 0) : start])
            redacted_end = max(redacted_end, end)
        return mask.join([*clean_segments, text[redacted_end:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), scanner.scan(texts), strict=True)
        return pa.array(
            [redact(text, spans) if spans else text for text, spans in pairs], "string"
        )

    return docs.withColumn("text", map_texts(redact_batch, "string", "text"))
