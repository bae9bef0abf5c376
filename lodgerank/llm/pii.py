"""Detect and redact PII using pattern matching, checksum validation, and context-based scoring."""

from __future__ import annotations

import ipaddress
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lodgerank.llm.columns import add_text_fields

RESULT_SCHEMA = "pii array<struct<kind: string, start: long, end: long, score: double>>, redacted string"

Spans = Iterator[tuple[int, int]]

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2

# Context words that suggest a number is not PII.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit dummy invoice isbn order sample serial sku tracking version".split()
)

_LETTERS = re.compile(r"[^\W\d_]+")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}\b")


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type. Validated spans get the base ``score``, boosted by a nearby ``context`` word."""

    kind: str
    propose: Callable[[str], Spans]
    confirm: Callable[[str], bool]
    score: float
    context: str


def regex_matcher(pattern: str) -> Callable[[str], Spans]:
    """Build a matcher that yields leftmost non-overlapping match spans, using the first capture group if present."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(min(compiled.groups, 1)) for match in compiled.finditer(text)
    )


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid check digits (ISO 7064)."""
    account = account.replace(" ", "")
    return (
        len(account) >= 15
        and int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97
        == 1
    )


def _find_emails(text: str) -> Spans:
    """Yield email address spans. Scanning backward from each ``@`` keeps runtime linear on text with long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_ibans(text: str) -> Spans:
    """Yield candidate IBAN spans.

    A space-separated match can include the words after it, so trailing groups are trimmed until the checksum passes.
    """
    pos = 0
    while match := _IBAN.search(text, pos):
        account = match[0]
        while " " in account and not passes_mod_97(account):
            account = account.rpartition(" ")[0]
        pos = match.start() + len(account)
        yield match.start(), pos


def _has_digits(
    fewest: int, most: int, value: str, check: Callable[[str], bool] = bool
) -> bool:
    digits = "".join(filter(str.isdigit, value))
    return fewest <= len(digits) <= most and check(digits)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy_token(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return (
        entropy >= 3 and any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    )


# The first four recognizers score at least 0.5 in any context. The last three need a context boost to reach 0.5.
# Patterns put a plain character class before the lookbehind so the regex engine can skip non-matching text.
RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.9, "contact email mail write"),
    Recognizer(
        "ip",
        regex_matcher(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"),
        _is_ip,
        0.75,
        "address host ip server",
    ),
    Recognizer(
        "card",
        regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        partial(_has_digits, 14, 19, check=passes_luhn),
        0.8,
        "amex card credit debit mastercard payment visa",
    ),
    Recognizer(
        "phone",
        regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        partial(_has_digits, 10, 15),
        0.75,
        "call fax mobile phone tel",
    ),
    Recognizer("iban", _find_ibans, passes_mod_97, 0.8, "account bank iban transfer"),
    Recognizer(
        "ipv6",
        regex_matcher(r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
        _is_ipv6,
        0.6,
        "address host ip ipv server",
    ),
    Recognizer(
        "ssn",
        regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        regex_matcher(r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[ ().0-9-]{5,18}[0-9](?!\w)"),
        partial(_has_digits, 7, 11),
        0.25,
        "call fax mobile phone tel telephone",
    ),
    Recognizer(
        "secret",
        regex_matcher(r"""[=:] ?["']?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,}+={0,2})"""),
        _is_high_entropy_token,
        0.35,
        "apikey auth credential key passwd password secret token",
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Scan each full text and add the ``pii`` spans scoring at least ``min_score``, plus the ``redacted`` text.

    Spans are half-open code-point ranges, sorted by start offset and then recognizer order. Spans of different
    types may overlap, in which case both are redacted with the first span's tag, such as ``<EMAIL>``. Null text is
    treated as empty. Rows are neither dropped nor merged, and no shuffle is required.
    """
    return add_text_fields(
        docs, RESULT_SCHEMA, partial(_scan_and_redact, tuple(recognizers), min_score)
    )


def _scan_and_redact(
    recognizers: Sequence[Recognizer], min_score: float, text: str
) -> tuple[list[tuple], str]:
    valid_spans = (
        (recognizer.kind, start, end, _score(recognizer, text, start, end))
        for recognizer in recognizers
        for start, end in recognizer.propose(text)
        if recognizer.confirm(text[start:end])
    )
    spans = sorted(
        (span for span in valid_spans if span[3] >= min_score), key=lambda span: span[1]
    )
    parts, pos = [], 0
    for kind, start, end, _ in spans:
        if start >= pos:
            parts += (text[pos:start], f"<{kind.upper()}>")
        pos = max(pos, end)
    return spans, "".join(parts) + text[pos:]


def _score(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
    context_words = set(_LETTERS.findall(context.lower()))
    has_positive, has_negative = (
        not context_words.isdisjoint(words)
        for words in (recognizer.context.split(), _NEGATIVE_CONTEXT_WORDS)
    )
    return round(
        min(
            max(
                recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative, 0.0
            ),
            1.0,
        ),
        6,
    )
