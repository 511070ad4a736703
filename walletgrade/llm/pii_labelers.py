"""Candidate span extraction and labeling functions for PII detection.

Candidate extraction favours recall. A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain.
Labelers may be noisy: ``weak_labels`` estimates the reliability of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "bank_account", "secret", "person", "address")

# Gazetteers: common given names, family names, street suffixes and public mail providers.
GIVEN_NAMES = frozenset(
    """alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emily emma francisco hans isabel james jane javier jean jennifer john jose josé
    joseph juan julia karl klaus laura linda lucas luis manuel maria maría marie mary michael
    michel nicolas pablo patricia paul peter petra pierre richard robert sarah sophie stefan susan
    thomas ursula william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    hoffmann johnson jones leroy lópez martin martínez meyer miller moreau müller pérez petit
    rodríguez sánchez schmidt schneider smith taylor wagner weber williams wilson""".split()
)
STREET_WORDS = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street".split()
MAIL_PROVIDERS = (
    "@gmail.",
    "@gmx.",
    "@hotmail.",
    "@icloud.",
    "@mail",
    "@outlook.",
    "@yahoo.",
)
# Prefixes of the major card networks' numbers and of well-known services' API keys.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "glpat-", "sk_live_", "xoxb-", "xoxp-")

# Context keywords for each PII kind, and keywords that indicate a non-PII identifier or place.
CUES = {
    "email": r"e-?mail|contact|write to|courriel|correo",
    "ip": r"ip|host|client|logged in from",
    "card": r"card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": r"phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": r"ssn|social security",
    "bank_account": r"iban|account|konto|compte|cuenta",
    "secret": r"passw(?:or)?d|secret|token|key",
    "person": r"mr|mrs|ms|dr|prof|herr|frau|mme|sra?|name is|dear|signed|regards",
    "address": r"address|lives? at|deliver to|ship to",
}
_CUE = {
    kind: re.compile(rf"(?<![^\W_])(?:{words})\b", re.I) for kind, words in CUES.items()
}
_NON_PII_CONTEXT = re.compile(
    r"\b(?:version|v|build|release|section|chapter|isbn|order|invoice|serial|part|sku|tracking"
    r"|saint|lake|mount|hotel)\b(?: (?:number|no|id|code))?\W{0,3}$",
    re.I,
)
_CONTEXT_CHARS = 32

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Every number pattern matches within one of these spans, so a text is scanned for digits only once.
_NUMERIC_SPAN = re.compile(r"[0-9+(][0-9+() .-]{6,}")
_BASE_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_OTHER_NUMBERS = {
    "phone": re.compile(
        r"(?<![0-9])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![0-9])"
    ),
    "national_id": re.compile(r"(?<![0-9-])\d{3}-\d{2}-\d{4}(?![0-9-])"),
}
_NAME = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}+"
_OBFUSCATED_EMAIL = (
    r"\b([\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+)"
)
_PREFIXED_API_KEY = rf"\b((?:{'|'.join(KEY_PREFIXES)})[\w-]{{16,}})"
_ASSIGNED_SECRET = (
    r"(?i:passw(?:or)?d|secret|token|api[_-]?key)\"? ?[=:] ?[\"']?([\w+/@#!$-]{6,})"
)
_STREET_ADDRESS = rf"\b([0-9]{{1,5}} (?:{_NAME} ){{1,3}}(?:{'|'.join(STREET_WORDS)}))\b"
_BANK_ACCOUNT = r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"
# Each pattern runs only on texts that contain one of its literal triggers. Group 1 is the span.
_KEYWORD_PATTERNS = (
    ("email", ("[at]", "(at)"), re.compile(_OBFUSCATED_EMAIL)),
    ("secret", KEY_PREFIXES, re.compile(_PREFIXED_API_KEY)),
    ("secret", "=:", re.compile(_ASSIGNED_SECRET)),
    ("address", "0123456789", re.compile(_STREET_ADDRESS)),
    ("bank_account", "0123456789", re.compile(_BANK_ACCOUNT)),
)
_NAME_PAIR = re.compile(rf"({_NAME}) (?=({_NAME})\b)")
_TITLE = re.compile(r"\b(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|name is)\.? $")


class Candidate(NamedTuple):
    """A span with code point offsets and context. ``base`` spans are kept regardless of votes."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: str
    after: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _has_valid_size(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    return len(_extract_digits(value)) in (
        range(12, 20) if kind == "card" else range(9, 16)
    )


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    # Anchoring on each @ keeps the search linear, even in a very long run of letters.
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.start()
        if start < cursor:
            cursor = domain.end()
            yield "email", start, cursor, True
    for numeric_run in _NUMERIC_SPAN.finditer(text):
        for kind, pattern in _BASE_NUMBERS.items():
            for match in pattern.finditer(text, *numeric_run.span()):
                if _has_valid_size(kind, match[0]):
                    yield kind, *match.span(), kind != "card" or _passes_luhn(
                        _extract_digits(match[0])
                    )
        for kind, pattern in _OTHER_NUMBERS.items():
            yield from (
                (kind, *m.span(), False)
                for m in pattern.finditer(text, *numeric_run.span())
            )
    for kind, triggers, pattern in _KEYWORD_PATTERNS:
        if any(trigger in text for trigger in triggers):
            yield from (
                (kind, *match.span(1), False) for match in pattern.finditer(text)
            )
    for pair in _NAME_PAIR.finditer(text):
        is_known_name = (
            pair[1].lower() in GIVEN_NAMES or pair[2].lower() in FAMILY_NAMES
        )
        if is_known_name or _TITLE.search(
            text, max(0, pair.start() - _CONTEXT_CHARS), pair.start()
        ):
            yield "person", pair.start(), pair.end(2), False


def candidates(text: str) -> Iterator[Candidate]:
    """Yield every candidate PII span in the text, with its surrounding context."""
    for kind, start, end, is_base in _find_candidate_spans(text):
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + 2]
        yield Candidate(kind, start, end, is_base, text[start:end], before, after)


# The standard format of each PII kind.
_STANDARD_FORMATS = {
    "email": r".+[a-zA-Z]{2}",
    "ip": r"(?:(?:0|[1-9]\d{0,2})\.?){4}",
    "card": r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
    "phone": r"[+(].+|\d{3}([.-])\d{3}\1\d{4}",
    "national_id": r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
    "secret": r"(?=\D*\d)(?=[^A-Za-z]*[A-Za-z]).{12,}",
    "address": r"[1-9].+",
}


def usual_form(span: Candidate) -> int:
    """Regex: vote 1 if the value matches the standard format for its kind."""
    return int(
        span.kind in _STANDARD_FORMATS
        and bool(re.fullmatch(_STANDARD_FORMATS[span.kind], span.value))
    )


def check_digits(span: Candidate) -> int:
    """Regex: vote 1 if a card (Luhn) or IBAN (mod 97) checksum is valid, and -1 if it is not."""
    if span.kind == "card":
        return 1 if _passes_luhn(_extract_digits(span.value)) else -1
    if span.kind == "bank_account":
        rearranged = (span.value[4:] + span.value[:4]).replace(" ", "")
        return (
            1
            if int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
            else -1
        )
    return 0


def placeholder(span: Candidate) -> int:
    """Regex: vote -1 for a likely placeholder, with at most two distinct word characters."""
    return -int(len(set(re.sub(r"\W", "", span.value))) <= 2)


def listed_start(span: Candidate) -> int:
    """Gazetteer: vote 1 for a known given name, card prefix or key prefix; -1 for other cards."""
    if span.kind == "person":
        return int(span.value.split()[0].lower() in GIVEN_NAMES)
    if span.kind == "card":
        return 1 if span.value.startswith(CARD_PREFIXES) else -1
    return int(span.kind == "secret" and span.value.startswith(KEY_PREFIXES))


def listed_end(span: Candidate) -> int:
    """Gazetteer: vote 1 for a known family name, street suffix or mail provider."""
    if span.kind == "email":
        return int(any(provider in span.value.lower() for provider in MAIL_PROVIDERS))
    last_word = span.value.split()[-1]
    return int(last_word.lower() in FAMILY_NAMES or last_word in STREET_WORDS)


def announced(span: Candidate) -> int:
    """Context: vote 1 if the preceding context contains a keyword for the span's kind."""
    return int(bool(_CUE[span.kind].search(span.before)))


def called_impersonal(span: Candidate) -> int:
    """Context: vote -1 if the preceding word suggests non-PII, e.g. a version, order or place."""
    return -int(bool(_NON_PII_CONTEXT.search(span.before)))


def part_of_longer_code(span: Candidate) -> int:
    """Context: vote -1 if the value is embedded in a longer word or number."""
    embedded = re.search(r"(?:\w|\d[.-])\Z", span.before) or re.match(
        r"\w|[.-]\d", span.after
    )
    return -int(bool(embedded))


LABELERS = (
    usual_form,
    check_digits,
    placeholder,
    listed_start,
    listed_end,
    announced,
    called_impersonal,
    part_of_longer_code,
)
NUM_AUX_FEATURES = 4


def extract_aux_features(span: Candidate) -> list[int]:
    """Return auxiliary features for the final classifier that no labeler votes on."""
    return [
        int(len(span.value) >= 16),
        int(span.value.isalnum()),
        int(span.before.rstrip(" \"'").endswith((":", "="))),
        int(span.before.rstrip(" ")[-1:] in ("", ".", "\n")),
    ]
