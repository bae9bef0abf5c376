"""Detect licenses in documents by word-level alignment against templates. Requires no shuffle."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from lodgerank.llm.columns import add_text_fields
from lodgerank.llm.license_templates import TEMPLATES, LicenseTemplate
from lodgerank.llm.patience import Pair, align

RESULT_SCHEMA = "license string, coverage double, matches array<struct<license: string, start: long, end: long, coverage: double>>"

_WORD = re.compile(r"[^\W_]+")

# Maximum number of inserted words in a match, as a fraction of the template length.
_MAX_INSERTION_RATIO = 0.5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each full text and add its template ``matches``, plus the best match's ``license`` and ``coverage``.

    Coverage is the fraction of template words matched in order by patience alignment, within a window of at most
    1.5 times the template length. Case and punctuation are ignored. Matches are half-open code-point spans, in text
    order. When matches overlap, the one with the highest score (aligned minus missing words) is kept. Ties are
    broken by earliest start, then shortest span, then template order.

    A match must cover at least ``min_coverage`` of a template or its opening. Reported coverage is always relative
    to the full template, so a license without its disclaimer is still identified, with lower coverage.

    Texts with no match, including null and empty ones, get a null license and coverage 0. Rows are neither
    dropped nor merged.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    return add_text_fields(
        docs, RESULT_SCHEMA, _LicenseScanner(templates, min_coverage).scan
    )


@dataclass(frozen=True)
class _Pattern:
    number: int
    license: str
    words: list[str]
    word_counts: Counter[str]
    required: list[str]
    needed: int
    template_words: int

    @property
    def reach(self) -> int:
        return int(len(self.words) * (1 + _MAX_INSERTION_RATIO))

    def cues(self) -> set[str]:
        """Return trigger words, at least one of which appears in every match.

        Uses the longest required word if there is one, or else the n + 1 longest words when a match may omit n.
        """
        longest_first = sorted(self.required or self.words, key=len, reverse=True)
        return set(
            longest_first[: 1 if self.required else len(self.words) - self.needed + 1]
        )


@dataclass(frozen=True)
class _Match:
    license: str
    start: int
    end: int
    coverage: float


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._by_cue: dict[str, list[_Pattern]] = defaultdict(list)
        for template_idx, template in enumerate(templates):
            template_words = _tokenize(template.text)
            required = _tokenize(template.required)
            for words in filter(None, (template_words, _tokenize(template.opening))):
                min_aligned = math.ceil(min_coverage * len(words) - 1e-9)
                pattern = _Pattern(
                    template_idx,
                    template.license,
                    words,
                    Counter(words),
                    required,
                    min_aligned,
                    len(template_words),
                )
                for trigger_word in pattern.cues():
                    self._by_cue[trigger_word].append(pattern)

    def scan(self, text: str) -> tuple:
        words = _tokenize(text)
        candidates = (
            sorted(set(self._alignments(words)))
            if not self._by_cue.keys().isdisjoint(words)
            else []
        )
        if not candidates:
            return None, 0.0, []
        spans = [word.span() for word in _WORD.finditer(text)]
        matches, matched_mask = [], bytearray(len(words))
        for _, first, last, _, spdx_id, coverage in candidates:
            if not any(matched_mask[first : last + 1]):
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                matches.append(
                    _Match(spdx_id, spans[first][0], spans[last][1], coverage)
                )
        sorted_matches = sorted(matches, key=lambda match: match.start)
        return (
            matches[0].license,
            matches[0].coverage,
            [astuple(match) for match in sorted_matches],
        )

    def _alignments(self, words: list[str]) -> Iterator[tuple]:
        """Yield template alignments around each trigger word, as tuples that sort best match first."""
        for pos, word in enumerate(words):
            for pattern in self._by_cue.get(word, ()):
                if pairs := _align_around(words, pos, pattern):
                    cost = len(pattern.words) - 2 * len(pairs)
                    coverage = len(pairs) / pattern.template_words
                    yield cost, pairs[0][0], pairs[-1][
                        0
                    ], pattern.number, pattern.license, coverage


def _tokenize(text: str) -> list[str]:
    # Dotted capital I is the only letter that expands when lowercased, which would split the word.
    return _WORD.findall(text.replace("İ", "I").lower())


def _align_around(words: list[str], pos: int, pattern: _Pattern) -> list[Pair]:
    """Return the best qualifying alignment around the trigger word at ``pos``, or an empty list.

    Tries the window an exact copy would occupy before a wider one, where an adjacent copy of the license
    can leave no unique words to anchor on.
    """
    offset = pattern.words.index(words[pos])
    pattern_len = len(pattern.words)
    best: list[Pair] = []
    for start, end in (
        (pos - offset, pos - offset + pattern_len),
        (pos - pattern.reach + 1, pos + pattern.reach),
    ):
        start = max(start, 0)
        window = words[start:end]
        if not all(word in window for word in pattern.required):
            continue
        if (Counter(window) & pattern.word_counts).total() < max(
            pattern.needed, len(best) + 1
        ):
            continue
        pairs = _densest_window(
            [(start + i, j) for i, j in align(window, pattern.words)], pattern.reach
        )
        aligned_words = {words[text_pos] for text_pos, _ in pairs}
        if len(pairs) >= max(
            pattern.needed, len(best) + 1
        ) and aligned_words.issuperset(pattern.required):
            best = pairs
    return best


def _densest_window(pairs: list[Pair], window_size: int) -> list[Pair]:
    """Return the longest run of pairs spanning at most ``window_size`` words of the text."""
    best, left = slice(0, 0), 0
    for right, (text_pos, _) in enumerate(pairs):
        while text_pos - pairs[left][0] >= window_size:
            left += 1
        if right + 1 - left > best.stop - best.start:
            best = slice(left, right + 1)
    return pairs[best]
