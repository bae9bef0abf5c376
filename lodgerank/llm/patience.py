"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both indices.

    The anchors are the longest increasing subsequence of words that occur exactly once on each side.
    Gaps between anchors are aligned the same way, since a repeated word may be unique within a gap.
    Each gap's common prefix and suffix are matched first.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_gap, template_gap = gaps.pop()
        # Only extend from a boundary next to an aligned word, since the outer text boundaries are arbitrary.
        while (
            text_gap
            and template_gap
            and template_gap.start > 0
            and text[text_gap[0]] == template[template_gap[0]]
        ):
            aligned.append((text_gap[0], template_gap[0]))
            text_gap, template_gap = text_gap[1:], template_gap[1:]
        while (
            text_gap
            and template_gap
            and template_gap.stop < len(template)
            and text[text_gap[-1]] == template[template_gap[-1]]
        ):
            aligned.append((text_gap[-1], template_gap[-1]))
            text_gap, template_gap = text_gap[:-1], template_gap[:-1]

        template_positions = _unique_word_positions(template, template_gap)
        candidates = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, text_gap).items()
            if word in template_positions
        ]
        anchors = longest_increasing(candidates)
        aligned += anchors
        if anchors:
            bounds = zip(
                [(text_gap.start - 1, template_gap.start - 1), *anchors],
                [*anchors, (text_gap.stop, template_gap.stop)],
            )
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in bounds
                if c > a + 1 and d > b + 1
            ]
    return sorted(aligned)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest increasing subsequence by each pair's second element, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(words: Sequence[str], index_range: range) -> dict[str, int]:
    positions: dict[str, int] = {}
    for pos in index_range:
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
