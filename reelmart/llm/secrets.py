"""Secret scanning: an Aho-Corasick keyword prefilter, an anchored regex match at each hit, then checksum validation.

A single automaton scans each text once, regardless of the number of rules. No shuffle is required.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame

from reelmart.llm.documents import map_texts

# Standard encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Lowercase the automaton's input and map every hex digit to 0, so that hex strings can also be matched as a keyword.
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()


def _normalize_text(text: str) -> str:
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32(token: str) -> bool:
    """Check whether the last six characters are the Base62-encoded CRC-32 of the payload after the prefix."""
    return zlib.crc32(token.partition("_")[2][:-6].encode()) == _decode_base_n(
        token[-6:], BASE62
    )


def has_base58_check(key: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_bech32_check(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_web_token_header(token: str) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one type of secret.

    Every match of ``pattern`` must start with one of the ASCII ``keywords`` (case-insensitive). The secret value is
    the named group ``secret`` if present, otherwise the whole match. A match whose secret is shorter than
    ``min_length`` or fails ``valid`` is discarded, but still suppresses overlapping matches of the same rule.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    min_length: int = 1
    valid: Callable[[str], bool] = bool


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

# Published token formats. Checksum or structure checks filter out false positives.
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}\b",
        valid=has_crc32,
    ),
    SecretRule("npm", ("npm_",), r"npm_[0-9A-Za-z]{36}\b", valid=has_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{BASE58}]{{107}}\b",
        valid=has_base58_check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        valid=has_bech32_check,
    ),
    SecretRule(
        "jwt",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{2,}+\.[\w-]{16,}",
        valid=has_web_token_header,
    ),
    SecretRule("slack", ("xox",), r"\bxox[abprs]-\d{8,}-[0-9A-Za-z-]{10,}"),
    SecretRule("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[0-9A-Za-z]{20,}"),
    SecretRule("google", ("AIza",), r"\bAIza[\w-]{35}(?![\w-])"),
    SecretRule(
        "url_password", ("://",), r"://[^\s/:@]++:(?P<secret>[^\s/@\[\]]{3,}+)@"
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----)){32,}+-----END [A-Z ]{11,40}-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Finds the leftmost non-overlapping matches of each rule."""

    def __init__(self, rules: Sequence[SecretRule] = RULES):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_text(keyword)].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword) - 1, rule_ids))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int, int, int]]:
        hits = self._automaton.iter(_normalize_text(text))
        findings, last_match_end = [], defaultdict(int)
        for start, rule_id in sorted(
            (end - offset, rule_id)
            for end, (offset, rule_ids) in hits
            for rule_id in rule_ids
        ):
            rule, pattern = self._rules[rule_id]
            if start >= last_match_end[rule_id] and (
                match := pattern.match(text, start)
            ):
                last_match_end[rule_id] = match.end()
                group = pattern.groupindex.get("secret", 0)
                if len(match[group]) >= rule.min_length and rule.valid(match[group]):
                    findings.append((rule.kind, *match.span(), *match.span(group)))
        return findings


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    *,
    text_column: str = "text",
    into: str = "secrets",
) -> DataFrame:
    """Add a column of secret matches, ordered by start offset and then by rule. Null or empty text has no matches.

    Each match has a ``kind``, a ``start`` and an exclusive ``end`` in code points, plus ``secret_start`` and
    ``secret_end`` for the secret value. Rows are scanned independently, so ids and duplicate rows have no effect.
    """
    match_schema = (
        "struct<kind: string, start: int, end: int, secret_start: int, secret_end: int>"
    )
    return docs.withColumn(
        into, map_texts(SecretScanner(rules), text_column, f"array<{match_schema}>")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[SECRET]",
    *,
    text_column: str = "text",
    into: str = "redacted",
) -> DataFrame:
    """Add a column of text with secrets replaced by ``mask``, or null if none. Overlapping secrets share one mask."""
    scanner = SecretScanner(rules)

    def redact(text: str) -> str | None:
        segments, cursor = [], 0
        for start, end in sorted(match[-2:] for match in scanner(text)):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]]) if segments else None

    return docs.withColumn(into, map_texts(redact, text_column, "string"))
