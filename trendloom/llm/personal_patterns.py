"""Regex patterns that detect PII by its format, and context patterns that provide weak labels for the tagger."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A text span in code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Pattern(NamedTuple):
    """A regex for one PII type. `hint` is a cheap prefilter for the texts, and `check` validates each match."""

    kind: str
    hint: str
    expression: regex.Pattern
    check: Callable[[str], bool] = bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


# The lookbehinds don't affect the results. They prevent retrying a failed match at every position of a long run.
FORMAT_PATTERNS = (
    Pattern(
        "email",
        "@[A-Za-z0-9-]",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    Pattern(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    Pattern(
        "card",
        "[0-9][ 0-9-]{15}",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    Pattern(
        "phone", r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number
    ),
)

# Keywords that precede a credential or a name, and common access key prefixes.
CONTEXT_PATTERNS = (
    Pattern(
        "secret",
        r"[:=]",
        regex.compile(
            r"""(?i)(?:api[_-]?key|passw(?:or)?d|secret|token)["']? ?[:=] ?["']?\K(?=[a-z]*+[0-9])[\w+/-]{8,}+"""
        ),
    ),
    Pattern(
        "secret",
        "AKIA|ghp_|sk-|xox",
        regex.compile(r"\b(?:AKIA|ghp_|sk-|xox[abp]-)[A-Za-z0-9-]{16,}+"),
    ),
    Pattern(
        "name",
        "Dear|Dr|Mr|Ms|Prof|name is",
        regex.compile(
            r"\b(?:(?:Dear|Dr|Mr|Mrs|Ms|Prof|[Mm]y name is)\.? ){1,3}+\K\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?"
        ),
    ),
)


def find_matching_spans(
    texts: pa.Array, patterns: tuple[Pattern, ...] = FORMAT_PATTERNS
) -> list[list[Span]]:
    """Return each text's matching spans, ordered by pattern and then by start offset.

    Matches are leftmost and non-overlapping within a pattern. A match that fails validation is dropped,
    and its substrings are not retried.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(pattern.hint for pattern in patterns))
    )
    candidates = texts.take(candidate_rows)
    for pii_type, prefilter, expression, is_valid in patterns:
        mask = pc.match_substring_regex(candidates, prefilter)
        for row, text in zip(
            candidate_rows.filter(mask).to_pylist(),
            candidates.filter(mask).to_pylist(),
            strict=True,
        ):
            spans[row] += [
                Span(pii_type, *match.span())
                for match in expression.finditer(text)
                if is_valid(match[0])
            ]
    return spans
