"""PII span detection: strict rule-based matches, and candidate spans for a model to classify.

Offsets are in code points and end offsets are exclusive. Every search runs in time linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "iban", "secret")

# Prefilter that matches every text with a rule span or a candidate. Written for RE2, which skips other texts quickly.
TRIGGER_PATTERN = r"[0-9@=:]|(?i:[\[(]at[\])]| dot )|[A-Z]{16}"

# Cue words for each PII kind, cue words for non-PII numbers, and well-known access key prefixes.
PII_CUES = {
    "email": "email mail contact write reach courriel correo".split(),
    "ip": "ip address host client server from".split(),
    "card": "card visa mastercard amex credit debit karte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono".split(),
    "national_id": "ssn social security taxpayer passport".split(),
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "secret": "password passwd pwd token secret key apikey bearer passwort contraseña".split(),
}
NON_PII_CUES = "order invoice isbn version serial tracking total price commit checksum timestamp date page ref".split()
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "sk-", "sk_", "xoxb-")

_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile(r"[0-9]+")
_WORDS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(19|20)\d\d[-./]?[01]\d[-./]?[0-3]\d(?!\d)|[0-3]?\d[-./][0-3]?\d[-./](19|20)\d\d"
)
_NUMBER_GROUP = re.compile(r"[+(0-9](?:[().-]{0,2}[0-9])*+\)?")
_GROUPS_PER_NUMBER = 6

# High-recall patterns as (kind, prefilter, pattern). Every match of a pattern contains a match of its prefilter.
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = [
    ("email", "@", r"(?<![\w.%+-])([\w.%+-]++ ?@ ?[\w-]++(?:\.[\w-]++)+)"),
    (
        "email",
        r"[\[(](?i:at)",
        rf"(?i)(?<![\w.+-])([\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:{_OBFUSCATED_DOT}|\.)[\w-]++)+)",
    ),
    ("email", " (?i:dot) ", r"(?i)(?<![\w.+-])([\w.+-]++ at [\w-]++(?: dot [\w-]++)+)"),
    ("ip", ":", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    (
        "iban",
        "[A-Z][0-9][0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
    ),
    ("secret", "[=:]", r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.])"""),
    (
        "secret",
        "",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{16})([A-Za-z0-9_+/-]{16,})",
    ),
]
_CANDIDATE_REGEXES = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS
]

_CHARACTER_CLASSES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield spans for well-formed emails, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched leftmost first without overlap. A match that fails validation is dropped, not retried.
    """
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            yield Span("email", start, prev_end := domain.end())
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall PII candidates. Candidates can overlap, and most may be false positives."""
    for kind, prefilter, pattern in _CANDIDATE_REGEXES:
        if prefilter.search(text):
            yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))

    # Any short run of consecutive digit groups separated by single spaces may form a number.
    starts, end = [], 0
    for group in _NUMBER_GROUP.finditer(text):
        starts = (
            [*starts[1 - _GROUPS_PER_NUMBER :], group.start()]
            if group.start() == end + 1
            else [group.start()]
        )
        end = group.end()
        for start in starts:
            n_digits = len(_extract_digits(text[start:end]))
            for kind, min_digits, max_digits in (
                ("phone", 7, 15),
                ("national_id", 9, 9),
                ("card", 13, 19),
            ):
                if min_digits <= n_digits <= max_digits:
                    yield Span(kind, start, end - group[0].endswith(")"))


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a feature vector describing a candidate span's format and context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - 40) : span.start]
    after = text[span.end : span.end + 2]
    char_classes = value.translate(_CHARACTER_CLASSES)
    digit_groups = _DIGITS.findall(value) or [""]
    digits = "".join(digit_groups)
    nearest_words = _WORDS.findall(before.lower())[::-1]

    def get_cue_distance(cues: list[str]) -> int:
        return next((i for i, word in enumerate(nearest_words[:4]) if word in cues), 4)

    return [
        *(span.kind == kind for kind in KINDS),
        *map(
            len,
            (
                value,
                digits,
                digit_groups,
                digit_groups[0],
                digit_groups[-1],
                max(digit_groups, key=len),
            ),
        ),
        *(char_classes.count(symbol) / len(value) for symbol in "aA9"),
        *map(value.count, " .-(:/_["),
        sum(map(str.__ne__, char_classes, char_classes[1:])) / len(value),
        sum(map(value.lower().count, "aeiou")) / len(value),
        len((_WORDS.findall(value) or [""])[-1]),
        int(digits[:1] or -1),
        not value.strip(string.hexdigits),
        value.startswith("+"),
        value.startswith(KEY_PREFIXES),
        bool(_DATE.match(value)),
        _passes_checksum(span.kind, value),
        get_cue_distance(PII_CUES[span.kind]),
        get_cue_distance(NON_PII_CUES),
        before.rstrip("\"' ").endswith(("=", ":")),
        before[-1:].isalnum() or after[:1].isalnum(),
        before.rstrip(") ")[-1:].isdigit(),
        after[-1:].isdigit(),
    ]


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _passes_checksum(kind: str, value: str) -> bool:
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(value))
        except ValueError:
            return False
    return (
        passes_luhn(_extract_digits(value))
        if kind == "card"
        else kind == "iban" and iban_remainder(value.replace(" ", "")) == 1
    )
