"""Tests for secret scanning. All credentials and card numbers here are fake."""

import hashlib
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placelink.llm.secret_scan import (
    BASE_RULES,
    CHECKSUM_RULES,
    SecretScanner,
    find_secrets,
)
from tests.llm import brute_force, made_up

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secreToken",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
    ),
    *(
        "akia",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "é",
        "𠀀",
        "-",
        "abc",
        "ABCDEFGH",
        "0123456789ab",
        "f",
    ),
]


def encode_base_n(value: int, alphabet: str, width: int) -> str:
    exponents = reversed(range(width))
    return "".join(
        alphabet[value // len(alphabet) ** n % len(alphabet)] for n in exponents
    )


def crc_token(body: str) -> str:
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), alphabet, 6)}"


def wallet_key(secret: bytes) -> str:
    alphabet = "".join(sorted(set(string.digits + string.ascii_letters) - set("0IOl")))
    payload = b"\x80" + secret
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum, "big"), alphabet, 51)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_does_not_change_matches(text):
    assert SecretScanner(BASE_RULES).spans(text) == brute_force.find_base_secrets(text)


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("crc_token", crc_token("MadeUp" * 5)),
        ("card", "4000 0000 0000 0002"),
        ("card", "4000000000000002"),
        ("wallet_key", wallet_key(bytes(32))),
    ],
)
def test_detects_secret_only_with_valid_checksum(kind, secret):
    scanner = SecretScanner(CHECKSUM_RULES)
    assert scanner.spans(f"é𠀀 {secret}.") == [(kind, 3, 3 + len(secret))]
    assert scanner.spans(f"é𠀀 {secret[:-1]}{'3' if secret[-1] != '3' else '4'}.") == []


def test_spans_of_different_kinds_may_overlap(spark):
    text = f"é token = '{'ab' * 12}' and token={crc_token('x' * 30)}"
    (row,) = find_secrets(made_up.documents(spark, [text])).collect()
    assert list(map(tuple, row.spans)) == [
        ("assign", 2, 35),
        ("hex", 11, 35),
        ("assign", 41, 87),
        ("crc_token", 47, 87),
    ]
