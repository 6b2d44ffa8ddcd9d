"""Tests for secret scanning and redaction. All credentials here are fake and grant no access."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import secrets
from reelmart.llm.secrets import (
    GENERIC_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.brute_force import find_generic_secrets
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    make_edge_case_texts,
)

TEXT_FRAGMENTS = [
    "token",
    "PassWd",
    "secre",
    "api_key",
    "apikey",
    "toKen",
    "AKIA",
    "ABCDEF0123",
    "abcdef012345",
    *"t=:'\" é🎬\n",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_keyword_prefilter_preserves_all_generic_matches(text):
    assert [
        match[:3] for match in SecretScanner(GENERIC_RULES)(text)
    ] == find_generic_secrets(text)


def encode_base_n(number: int, alphabet: str, num_digits: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(num_digits))
    )


def make_crc32_token(prefix: str) -> str:
    body = "MadeUpForTheTest".ljust(30, "x")
    return (
        f"{prefix}_{body}{encode_base_n(zlib.crc32(body.encode()), secrets.BASE62, 6)}"
    )


def make_wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(74)
    return encode_base_n(
        int.from_bytes(
            data + hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
        ),
        secrets.BASE58,
        111,
    )


def make_jwt() -> str:
    parts = (b'{"alg":"HS256"}', b'{"sub":"nobody"}', b"made up for the test")
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github", make_crc32_token("ghp")),
        ("npm", make_crc32_token("npm")),
        ("wallet", make_wallet_key()),
        ("jwt", make_jwt()),
    ],
)
def test_detects_only_tokens_that_pass_validation(kind, token):
    assert [match[:3] for match in SecretScanner()(f"é {token}, then")] == [
        (kind, 2, 2 + len(token))
    ]
    assert SecretScanner()(f"é {token[:5]}k{token[6:]}, then") == []


def test_bech32_checksum_matches_published_test_vector():
    assert secrets.has_bech32_check("A12UEL5L")
    assert not secrets.has_bech32_check("A12UEL5M")


def test_detects_pem_private_keys_and_url_passwords():
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp' * 10}\n-----END RSA PRIVATE KEY-----"
    text = f"{pem_block} db://user:made-up@example.com and http://example.com:80/a@b"
    assert [
        (kind, text[start:end]) for kind, _, _, start, end in SecretScanner()(text)
    ] == [
        ("private_key", pem_block),
        ("url_password", "made-up"),
    ]


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_edge_case_texts(),
        (40, f"{'🎬 ' * 100_000}token = '{'ab12' * 10}'"),
        (41, f"AKIA{'X' * 16}"),
    ]
    scanned_df = find_secrets(documents(spark, rows))
    actual = Counter(
        (row.doc_id, *(match[:3] for match in row.secrets))
        for row in scanned_df.collect()
    )
    assert actual == Counter(
        (doc_id, *find_generic_secrets(text)) for doc_id, text in rows
    )
    assert_colliding_columns_preserved(scanned_df)
    assert find_secrets(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_matches_and_removes_all_secrets(spark):
    rows = [
        (1, f"é token = \"{'ab12' * 10}\" and passwd:made-up"),
        (2, "token = short"),
        (3, None),
    ]
    redacted = dict(
        redact_secrets(documents(spark, rows)).select("doc_id", "redacted").collect()
    )
    assert redacted == {1: 'é token = "[SECRET]" and passwd:[SECRET]', 2: None, 3: None}
    assert SecretScanner()(redacted[1]) == []
