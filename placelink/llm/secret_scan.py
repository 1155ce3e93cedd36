"""Detect credentials with a keyword prefilter, regex matching at each hit, then checksums."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from placelink.llm.batches import slice_text_batches
from placelink.llm.corpus import select_texts

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

# Base62 and Base58 alphabets, ordered by digit value.
_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def build_mask_table(characters: str) -> bytes:
    """Build a translation table mapping ``characters`` to ``#`` and all other bytes to spaces.

    This lets a run of ``#`` act as the keyword for secrets that have no fixed keyword.
    """
    return bytes(ord("#" if chr(byte) in characters else " ") for byte in range(256))


LOWER_CASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with a keyword once mapped through the ``view``
    translation table. Non-ASCII characters are replaced with ``?`` before matching.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    view: bytes = LOWER_CASE_TABLE


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(d) * len(alphabet) ** n for n, d in enumerate(reversed(digits))
    )


def _is_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _number(match["check"], _BASE_62)


def _is_valid_luhn(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_valid_base58check(match: re.Match) -> bool:
    value = _number(match[0], _BASE_58)
    raw = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


# Secrets detected by format alone: credential assignments, access key IDs and hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("akia",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule(
        "hex", ("#" * 24,), "[0-9a-f]+", view=build_mask_table("0123456789abcdef")
    ),
)

# Secrets validated by checksum: GitHub and npm tokens, payment card numbers and wallet keys.
CHECKSUM_RULES = (
    SecretRule(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})\b",
        _is_valid_crc32,
    ),
    SecretRule(
        "card",
        ("####",),
        r"\b[2-6]\d{3}(\d{9,15}|([ -])\d{4}\2\d{4}\2\d{4})\b",
        _is_valid_luhn,
        build_mask_table(string.digits),
    ),
    SecretRule(
        "wallet_key",
        ("#" * 51,),
        rf"\b[5KL][{_BASE_58}]{{50,51}}\b",
        _is_valid_base58check,
        build_mask_table(_BASE_58),
    ),
)


class SecretScanner:
    """Scans text for secrets using one Aho-Corasick keyword automaton per translation table.

    Each rule's keywords are truncated to the same length, so its hits arrive ordered by start
    offset and do not need to be buffered.
    """

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automata = defaultdict(ahocorasick.Automaton)
        for rule_idx, rule in enumerate(rules):
            automaton, length = self._automata[rule.view], min(map(len, rule.keywords))
            for keyword in {keyword[:length] for keyword in rule.keywords}:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (length, rule_idx)]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        ascii_bytes = text.encode("ascii", "replace")
        hits = (
            (last_idx + 1 - length, rule_idx)
            for view, automaton in self._automata.items()
            for last_idx, candidate_rules in automaton.iter(
                ascii_bytes.translate(view).decode()
            )
            for length, rule_idx in candidate_rules
        )
        ascii_text = ascii_bytes.decode()
        next_start = [0] * len(self._rules)
        valid_spans = []
        for start, rule_idx in hits:
            match = start >= next_start[rule_idx] and self._patterns[rule_idx].match(
                ascii_text, start
            )
            if match:
                next_start[rule_idx] = match.end()
                if self._rules[rule_idx].is_valid(match):
                    valid_spans.append((start, rule_idx, match.end()))
        return [
            (self._rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(valid_spans)
        ]


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + CHECKSUM_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule. Each rule yields its leftmost non-overlapping matches; a match that fails
    validation is dropped but still suppresses that rule's matches inside it. No shuffle is needed.

    Null and empty texts have no spans. Null and duplicate IDs pass through unchanged, and an empty
    input returns no rows.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(rules)
        for batch in slice_text_batches(batches):
            spans = pa.array(
                map(scanner.spans, batch["text"].to_pylist()), pa.list_(_SPAN_TYPE)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    return select_texts(docs).mapInArrow(scan_batches, schema)
