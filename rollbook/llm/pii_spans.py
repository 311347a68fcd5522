"""PII span extraction: strict base patterns, loose candidate patterns and candidate features.

Every pattern runs in time linear in the text length. Offsets are in code points, end-exclusive.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# A text that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = (
    r"[0-9@=:]|[A-Z]{16}|(?i:[\[({] ?(?:at|dot) ?[\])}]| dot | at [^ .]+\.[^ \n.])"
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]+")

_AT = r"(?:@| @ | at | ?[\[({] ?at ?[\])}] ?)"
_DOT = r"(?:\.| dot | ?[\[({] ?dot ?[\])}] ?)"
_LOOSE_DOMAIN = re.compile(
    rf"(?=[@ \[({{]){_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{2,63}}){{1,6}}", re.I
)
_LOOSE_LOCAL_PART = re.compile(r"[\w.%+-]+\Z")
_DIGIT_GROUP = re.compile(r"[+(]{0,2}[0-9]+")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?")
_MAX_GROUPS = 6
# Allowed total digit counts for each kind that is written as digit groups.
_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 12),
}
# The first capture group of each pattern is the span.
_CANDIDATE_PATTERNS = (
    (
        "ip",
        re.compile(r"(?<![\w:])([0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,7})(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])((?=[A-Za-z_+/-]*[0-9]|[A-Z]{16})[\w+/-]{16,})", re.A),
    ),
    ("secret", re.compile(r"""[=:] {0,2}["']?([^\s"',;=:]{5,}[^\s"',;=:.])""")),
)

# Keywords in the left context that indicate the kind of value that follows.
_CONTEXT_CUES = tuple(
    re.compile(keywords)
    for keywords in (
        "password|passwd|pwd|secret|token|key|bearer|credential",
        r"phone|\btel\b|mobile|call|fax|whatsapp",
        "card|visa|amex",
        r"ssn|social security|cpf|tax id|passport",
        "mail|contact|write to",
        "order|invoice|isbn|version|commit|sha|md5|checksum|total|price|date|ticket|serial|http",
    )
)
# Full-span formats: dates, US and Brazilian ids, UUIDs, prefixed access keys, hex and domains.
_FORMAT_PATTERNS = tuple(
    re.compile(pattern)
    for pattern in (
        r"(19|20)\d\d[./-]\d\d?[./-]\d\d?( \d+)?|\d\d?[./-]\d\d?[./-](19|20)\d\d( \d+)?",
        r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}",
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"(AKIA|ASIA)[A-Z0-9]{16}|(gh[pos]_|sk[-_]|xox[bp]-|AIza|eyJ).*",
        r"[0-9a-fA-F]+",
        r".*(\.|dot\W* ?)(com|org|net|edu|gov|br|de|es|fr|uk|io)",
    )
)
_PUNCTUATION = " .-/:@(+_["
_CONTEXT_CHARS = 24
_NUMBER_BEFORE = re.compile(r"[0-9]\)?[ .,:/-]?\Z")
_NUMBER_AFTER = re.compile(r"\)?[ .,:/-]?\(?[0-9]")


class Span(NamedTuple):
    """A character range in a text and its PII kind."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict pattern that pass validation.

    Email matching starts at the ``@`` to avoid repeatedly scanning long words.
    """
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, search_start := domain.end())
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(text: str) -> list[Span]:
    """Return high-recall PII candidates. They may overlap, and most are false positives."""
    candidates = {
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text)
    }
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL_PART.search(
            text, max(domain.start() - 64, 0), domain.start()
        ):
            candidates.add(Span("email", local_part.start(), domain.end()))

    digit_runs: list[tuple[int, int]] = []
    end = 0
    for group in _DIGIT_GROUP.finditer(text):
        open_runs = (
            digit_runs[1 - _MAX_GROUPS :]
            if _GROUP_SEPARATOR.fullmatch(text, end, group.start())
            else []
        )
        num_digits, end = len(group[0].lstrip("+(")), group.end()
        digit_runs = [
            (start, count + num_digits)
            for start, count in (*open_runs, (group.start(), 0))
        ]
        for kind, allowed_counts in _DIGIT_COUNTS.items():
            candidates.update(
                Span(kind, start, end)
                for start, count in digit_runs
                if count in allowed_counts
            )
    return sorted(candidates)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format, checksums and context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    group_sizes = [len(group) for group in _DIGITS.findall(value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        *(
            sum(group_sizes),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *map(value.count, _PUNCTUATION),
        value.startswith("0"),
        passes_luhn(_extract_digits(value)),
        span.kind == "iban" and iban_remainder(value) == 1,
        *(bool(pattern.fullmatch(value)) for pattern in _FORMAT_PATTERNS),
        *(bool(cue.search(left_context)) for cue in _CONTEXT_CUES),
        left_context[-1:].isalnum(),
        right_context[:1].isalnum(),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        bool(_NUMBER_BEFORE.search(left_context)),
        bool(_NUMBER_AFTER.match(right_context)),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))
