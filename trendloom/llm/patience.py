"""Patience alignment of two sequences of words."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def patience_alignment(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, ascending in both sequences.

    Words that occur once in each sequence are anchors, and their longest increasing subsequence is kept. Each
    anchor is extended over adjacent matching words. The remaining gaps are aligned in the same way, since a
    word that repeats in the full sequence is often unique within a gap.
    """
    pairs: list[Pair] = []
    sentinels = ((-1, -1), (len(text), len(template)))
    gaps = [sentinels]
    while gaps:
        left, right = gaps.pop()
        text_range = range(left[0] + 1, right[0])
        template_range = range(left[1] + 1, right[1])
        while (
            left not in sentinels
            and text_range
            and template_range
            and text[text_range[0]] == template[template_range[0]]
        ):
            left = (text_range[0], template_range[0])
            text_range = text_range[1:]
            template_range = template_range[1:]
            pairs.append(left)
        while (
            right not in sentinels
            and text_range
            and template_range
            and text[text_range[-1]] == template[template_range[-1]]
        ):
            right = (text_range[-1], template_range[-1])
            text_range = text_range[:-1]
            template_range = template_range[:-1]
            pairs.append(right)
        if (
            text_range
            and template_range
            and (
                anchors := longest_increasing_subsequence(
                    _find_anchors(text, template, text_range, template_range)
                )
            )
        ):
            pairs += anchors
            gaps += pairwise([left, *anchors, right])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_range: range,
    template_range: range,
) -> list[Pair]:
    """Return the index pairs of words that occur exactly once in each range.

    If all shared words repeat, as in a duplicated notice, fall back to the first occurrences of the rarest ones.
    """
    text_counts = Counter(text[i] for i in text_range)
    template_counts = Counter(template[i] for i in template_range)
    total_counts = {
        word: count + template_counts[word]
        for word, count in text_counts.items()
        if word in template_counts
    }
    min_count = min(total_counts.values(), default=0)
    first_in_text = {text[i]: i for i in reversed(text_range)}
    first_in_template = {template[i]: i for i in reversed(template_range)}
    return [
        (first_in_text[word], first_in_template[word])
        for word, count in total_counts.items()
        if count == min_count
    ]
