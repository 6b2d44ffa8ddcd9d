"""License detection by patience alignment, measuring the fraction of a template's words that appear in order.

Each template is aligned with a window around every occurrence of its anchor, the first word of ``marks``. The window
is short enough that most of its words are unique, regardless of text length or notice count. No shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelmart.llm.documents import map_texts
from reelmart.llm.license_templates import TEMPLATES, LicenseTemplate
from reelmart.llm.patience import align

# On each side of the anchor, the window spans STRETCH times the template's length on that side, plus SPARE_WORDS.
STRETCH, SPARE_WORDS = 1.5, 2

# Matches a word or a version number. The "v" in "v3" and "GPLv3" is a separate token.
_WORD = re.compile(r"\d+(?:\.\d+)*|[al]?gpl|v(?=\d)|[^\W_]+", re.IGNORECASE)
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "https": "http",
    "noderivs": "noderivatives",
}


def _normalize_word(word: str) -> str:
    word = word.lower()
    return _SPELLINGS.get(word) or word.removesuffix(".0")


def _tokenize(text: str) -> list[str]:
    return list(map(_normalize_word, _WORD.findall(text)))


class _TokenizedTemplate(NamedTuple):
    template: LicenseTemplate
    words: list[str]
    counts: Counter
    marks: list[str]


class _Match(NamedTuple):
    merit: int
    coverage: float
    first: int
    last: int
    template: LicenseTemplate


class LicenseScanner:
    """Finds template matches with at least ``min_coverage``. Where matches overlap, the highest-scoring one is kept."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = 0.8,
    ):
        self._min_coverage = min_coverage
        self._by_mark = defaultdict(list)
        for template in templates:
            words = _tokenize(template.text)
            keywords = _tokenize(template.marks)
            if not keywords or not set(keywords) <= set(words):
                raise ValueError(
                    f"the marks of a template for {template.license} must be words of its text"
                )
            self._by_mark[keywords[0]].append(
                _TokenizedTemplate(template, words, Counter(words), keywords)
            )
        self._cues = [
            *self._by_mark,
            *(variant for variant, word in _SPELLINGS.items() if word in self._by_mark),
        ]

    def _may_match(self, candidate: _TokenizedTemplate, word_set: set[str]) -> bool:
        if not word_set.issuperset(candidate.marks):
            return False
        max_matched_words = sum(
            candidate.counts[word] for word in word_set.intersection(candidate.counts)
        )
        return max_matched_words / len(candidate.words) >= self._min_coverage

    def _around(
        self, candidate: _TokenizedTemplate, words: list[str], anchor_idx: int
    ) -> Iterator[_Match]:
        left_length = candidate.words.index(words[anchor_idx])
        right_length = len(candidate.words) - left_length
        # Try the exact-size window first, since an adjacent notice in the wider one can leave no unique words.
        for scale, padding in ((1, 0), (STRETCH, SPARE_WORDS)):
            start = max(anchor_idx - round(left_length * scale) - padding, 0)
            window = words[start : anchor_idx + round(right_length * scale) + padding]
            pairs = (
                align(candidate.words, window)
                if self._may_match(candidate, set(window))
                else []
            )
            coverage = len(pairs) / len(candidate.words)
            if coverage >= self._min_coverage and {
                window[idx] for _, idx in pairs
            }.issuperset(candidate.marks):
                first = start + pairs[0][1]
                last = start + pairs[-1][1]
                missing = len(candidate.words) - len(pairs)
                inserted = last + 1 - first - len(pairs)
                yield _Match(
                    2 * len(pairs) - missing - inserted,
                    coverage,
                    first,
                    last,
                    candidate.template,
                )
                if not missing:
                    return

    def __call__(self, text: str) -> list[tuple[str, str, float, int, int]]:
        if not any(map(text.lower().__contains__, self._cues)):
            return []
        word_set = set(map(_normalize_word, set(_WORD.findall(text))))
        by_anchor = {
            anchor: candidates
            for anchor in word_set.intersection(self._by_mark)
            if (
                candidates := [
                    candidate
                    for candidate in self._by_mark[anchor]
                    if self._may_match(candidate, word_set)
                ]
            )
        }
        if not by_anchor:
            return []
        words = _tokenize(text)
        spans = [match.span() for match in _WORD.finditer(text)]
        anchor_hits = (
            (candidate, idx)
            for idx, word in enumerate(words)
            for candidate in by_anchor.get(word, ())
        )
        matches = [
            match
            for candidate, idx in anchor_hits
            for match in self._around(candidate, words, idx)
        ]
        results, covered = [], bytearray(len(words))
        for _, coverage, first, last, template in sorted(
            matches, key=lambda match: (-match.merit, -match.coverage)
        ):
            if not any(covered[first : last + 1]):
                covered[first : last + 1] = b"\1" * (last + 1 - first)
                results.append(
                    (
                        template.license,
                        template.category,
                        coverage,
                        spans[first][0],
                        spans[last][1],
                    )
                )
        return sorted(results, key=lambda match: match[3])


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    *,
    text_column: str = "text",
    into: str = "licenses",
) -> DataFrame:
    """Add an array of each text's license matches, ordered by position. Null or empty text has no matches.

    Each match has a ``license``, its ``category``, the ``coverage`` of the template's words, and ``start`` and
    exclusive ``end`` offsets in code points. Matching ignores case, punctuation and line breaks, and ties go to the
    earlier template. Rows are processed independently, so ids and duplicates do not affect the result.
    """
    match_schema = "struct<license: string, category: string, coverage: double, start: int, end: int>"
    return docs.withColumn(
        into,
        map_texts(
            LicenseScanner(templates, min_coverage),
            text_column,
            f"array<{match_schema}>",
        ),
    )
