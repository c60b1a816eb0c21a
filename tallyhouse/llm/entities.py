"""PII detection: identifiers by regex and checksum, and person names by lexicon and titles."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Common given names, grouped by script and gender.
GIVEN_NAMES = tuple(
    tuple(group.split())
    for group in (
        "Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Gabriela Hannah Isabel Jennifer"
        " Jessica Julia Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Sarah Susan",
        "Antonio Carlos Daniel David François Jacques James Javier John Joseph José Juan Jürgen"
        " Klaus Lukas Matthew Michael Miguel Paul Peter Pierre Richard Robert Thomas William",
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία",
        "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
    )
)
# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = frozenset("Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Sr Sra г-н г-жа".split())
# Particles that can precede a family name.
PARTICLES = tuple("van von der den de del la le di da du dos".split())

_API_KEY_PREFIX = r"AKIA|gh[pousr]_|xox[abp]-|sk_live_"
_WORD = re.compile(r"[^\W\d_]+-[^\W\d_]+|[^\W\d_]{2,}")
_NAME_SEPARATOR = re.compile(
    rf"(\.?) (?:[A-ZА-ЯΑ-Ω]\. ?|(?:{'|'.join(PARTICLES)}) |[DdO]['’]){{0,3}}"
)
_MIN_IBAN_LENGTH = 15


class Mention(NamedTuple):
    """A detected entity span. ``value`` is normalized to ignore case and separator differences."""

    begin: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _folded(found: str) -> str:
    return "".join(char.lower()[0] for char in found)


def _normalize_alphanumeric(found: str) -> str:
    return "".join(filter(str.isalnum, found.lower()))


def _parse_secret(found: str) -> str | None:
    return None if found.isalpha() and found[1:].islower() else found


def _parse_iban(found: str) -> str | None:
    iban = _normalize_alphanumeric(found)
    return iban if len(iban) >= _MIN_IBAN_LENGTH and iban_remainder(iban) == 1 else None


def _trim_to_valid_iban(found: str) -> str:
    """Strip trailing words matched as IBAN groups, such as "BIC", until the IBAN is valid."""
    while found and not _parse_iban(found):
        found = found.rpartition(" ")[0]
    return found


def _parse_card_number(found: str) -> str | None:
    return (
        number
        if luhn_remainder(number := _normalize_alphanumeric(found)) == 0
        else None
    )


def _parse_ip_address(found: str) -> str | None:
    try:
        return str(ipaddress.ip_address(found))
    except ValueError:
        return None


# (kind, regex, parser) rules in priority order. The first capture group is the span to replace.
# The parser returns the normalized value, or None to reject the match.
_IDENTIFIER_RULES = (
    (
        "email",
        r"(?<![\w.%+-])([\w.%+-]+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24})",
        _folded,
    ),
    ("secret", rf"(?a)\b(?:{_API_KEY_PREFIX})([\w-]{{16,}})", _parse_secret),
    (
        "secret",
        r"""(?i)(?:passw(?:or)?d|secret|token|(?:api|access|secret)[_-]?key)["']? ?[:=] ?["']?"""
        r"""([^\s"',;]{5,}[^\W_])""",
        _parse_secret,
    ),
    (
        "iban",
        r"(?a)\b([A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
        _parse_iban,
    ),
    (
        "card",
        r"(?a)(?<![\w+])(?<!\d\.)([2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))\b",
        _parse_card_number,
    ),
    ("ipv4", r"(?a)(?<!\d\.)\b((?:\d{1,3}\.){3}\d{1,3})\b(?!\.\d)", _parse_ip_address),
    (
        "ipv6",
        r"(?ai)(?<![\w:])([\da-f]{4}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})(?![\w:])",
        _parse_ip_address,
    ),
    (
        "ssn",
        r"(?a)(?<![\w-])((?!000|666|9)\d{3}-\d{2}-\d{4})(?![\w-])",
        _normalize_alphanumeric,
    ),
    (
        "phone",
        r"(?a)(?<![\w+])((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})\b",
        _normalize_alphanumeric,
    ),
    (
        "phone",
        r"(?a)(?<!\w)\+(?:[17]|\d{3}(?=[ .-])|\d{2})[ .(-]{0,2}(\d(?:[ .()-]{0,2}\d){6,11})\b",
        _normalize_alphanumeric,
    ),
)


class EntityDetector:
    """Detects non-overlapping entity mentions, sorted by position."""

    def __init__(self, given_names: Iterable[Sequence[str]] = GIVEN_NAMES):
        names = [name for group in given_names for name in group]
        self._given_names = {*names, *map(str.upper, names)}
        self._patterns = [
            (kind, re.compile(regex), parser)
            for kind, regex, parser in _IDENTIFIER_RULES
        ]
        name_triggers = "|".join(map(re.escape, sorted({*self._given_names, *TITLES})))
        self._needed = rf"[0-9@=:]|{_API_KEY_PREFIX}|(?:{name_triggers})[. ]"

    def scan(self, texts: Sequence[bytes]) -> list[list[Mention]]:
        """Return each text's mentions. A linear-time prefilter skips texts that cannot match."""
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.binary()), self._needed
        ).to_pylist()
        return [
            self.mentions(text.decode(errors="replace")) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask, strict=True)
        ]

    def mentions(self, text: str) -> list[Mention]:
        accepted, covered = [], bytearray(len(text))
        for mention in (*self._identifiers(text), *self._names(text)):
            if not any(covered[mention.begin : mention.end]):
                covered[mention.begin : mention.end] = b"\1" * (
                    mention.end - mention.begin
                )
                accepted.append(mention)
        return sorted(accepted)

    def _identifiers(self, text: str) -> Iterator[Mention]:
        for kind, pattern, parser in self._patterns:
            for match in pattern.finditer(text):
                start, matched_text = match.start(1), match[1]
                if kind == "iban":
                    matched_text = _trim_to_valid_iban(matched_text)
                if any(map(str.isalnum, matched_text)) and (
                    value := parser(matched_text)
                ):
                    yield Mention(start, start + len(matched_text), kind, value)

    def _names(self, text: str) -> Iterator[Mention]:
        """Yield name mentions if the text has a name that follows a title or given name.

        Known given names and the detected family names then also match on their own.
        """
        words = [
            word
            for word in _WORD.finditer(text)
            if word[0][0].isupper() or word[0] in TITLES
        ]
        detected_names = {_folded(word) for word in self._introduced(text, words)}
        for word in words if detected_names else ():
            if word[0] in self._given_names:
                yield Mention(*word.span(), "given_name", word[0].title())
            elif _folded(word[0]) in detected_names and word[0] not in TITLES:
                yield Mention(*word.span(), "family_name", _folded(word[0]))

    def _introduced(self, text: str, words: Sequence[re.Match]) -> Iterator[str]:
        """Yield up to two capitalised words after each title or given name.

        Initials and particles between the words are skipped.
        """
        remaining = 0
        for previous, word in pairwise(words):
            if previous[0] in TITLES or previous[0] in self._given_names:
                remaining = 2
            separator = remaining and _NAME_SEPARATOR.fullmatch(
                text, previous.end(), word.start()
            )
            if separator and (previous[0] in TITLES or not separator[1]):
                remaining -= 1
                yield word[0]
            else:
                remaining = 0
