"""Keyed, format-preserving surrogates for personal data."""

from __future__ import annotations

import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Iterable, Sequence
from itertools import pairwise
from random import Random

from tallyhouse.llm.entities import GIVEN_NAMES, iban_remainder, luhn_remainder

# Characters are replaced within their class: digits, or Latin, Cyrillic or Greek vowels/consonants.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
# Suffixes that indicate the gender of a family name.
_GENDERED_SUFFIX_PATTERN = re.compile(
    r"(.{2,}?)([ое]ва?|ина?|ск(?:ий|ая)|[oe]va?|sk[ia]|ο[ςυ]|ης?|ας)?"
)
# Widen a format after this many collisions, as its value space may be nearly exhausted.
_ATTEMPTS_PER_FORMAT = 6


class Surrogates:
    """Generates surrogates deterministically from the key, the entity and the attempt number."""

    def __init__(self, key: bytes, given_names: Iterable[Sequence[str]] = GIVEN_NAMES):
        self._key = key
        self._next_name: dict[str, str] = {}
        for group in given_names:
            cycle = sorted(
                map(str.title, group), key=lambda name: self._random(name).random()
            )
            if len(set(cycle)) < max(2, len(cycle)) or self._next_name.keys() & cycle:
                raise ValueError(
                    "each group needs two given names or more, each listed only once"
                )
            self._next_name.update(pairwise([*cycle, cycle[0]]))

    def propose(self, kind: str, value: str, attempt: int = 0) -> str:
        """Generate a candidate surrogate of the same kind.

        Given names are mapped by a cyclic permutation, so they cannot collide.
        """
        random = self._random(kind, value, attempt)
        extra_width = attempt // _ATTEMPTS_PER_FORMAT
        match kind:
            case "given_name":
                return self._next_name[value]
            case "family_name":
                stem, suffix = _GENDERED_SUFFIX_PATTERN.fullmatch(value).groups("")
                return (
                    _scramble_text(
                        stem + stem[-2:] * extra_width, self._random(stem, attempt)
                    )
                    + suffix
                )
            case "email":
                local_part, _, domain = value.partition("@")
                host, _, tld = domain.rpartition(".")
                host = _scramble_text(host, self._random("host", domain))
                return f"{_scramble_text(local_part + '0' * extra_width, random)}@{host}.{tld}"
            case "phone":
                return f"{random.randint(2, 9)}{_scramble_text(value[1:] + '0' * extra_width, random)}"
            case "ssn":
                return "{:03}{:02}{:04}".format(
                    *(random.randint(1, n) for n in (665, 99, 9999))
                )
            case "card":
                payload = value[0] + _scramble_text(value[1:-1], random)
                return f"{payload}{-luhn_remainder(payload + '0') % 10}"
            case "iban":
                country = value[:2]
                account = _scramble_text(value[4:], random)
                return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            case "ipv4":
                ranges_by_length = (
                    {1: (1, 9), 2: (10, 99), 3: (100, 223)} if not extra_width else {}
                )
                octets = (
                    random.randint(*ranges_by_length.get(len(o), (1, 254)))
                    for o in value.split(".")
                )
                return ".".join(map(str, octets))
            case "ipv6":
                return str(ipaddress.ip_address(_randomize_hex(value, random)))
            case _:
                is_hexadecimal = set(value) <= set("0123456789abcdef")
                return (_randomize_hex if is_hexadecimal else _scramble_text)(
                    value + "0" * extra_width, random
                )

    def _random(self, *seed_parts) -> Random:
        return Random(hmac.digest(self._key, ascii(seed_parts).encode(), "sha256"))


def match_mention_format(kind: str, surrogate: str, mention: str) -> str:
    """Format the surrogate with the separators and letter case of the original mention."""
    if kind in ("secret", "ipv4"):
        return surrogate
    if kind in ("given_name", "ipv6"):
        return surrogate.upper() if mention.isupper() else surrogate
    surrogate_chars = iter(surrogate)
    is_number = kind not in ("email", "family_name")
    formatted_chars = [
        (
            char
            if is_number and not char.isalnum()
            else _match_case(next(surrogate_chars), char)
        )
        for char in mention
    ]
    return "".join([*formatted_chars, *surrogate_chars])


def _scramble_text(text: str, random: Random) -> str:
    return "".join(
        _match_case(random.choice(_get_character_class(char.lower()[0])), char)
        for char in text
    )


def _randomize_hex(text: str, random: Random) -> str:
    return re.sub(r"\w", lambda _: f"{random.randint(1, 15):x}", text)


def _get_character_class(char: str) -> Sequence[str]:
    """Return the predefined class, or else nearby code points of the same script and category."""
    if not char.isalnum():
        return char
    for char_class in _CHARACTER_CLASSES:
        if char in char_class:
            return char_class
    block_start = ord(char) & ~0x7F
    return [
        other
        for other in map(chr, range(block_start, block_start + 0x80))
        if _get_script_and_category(other) == _get_script_and_category(char)
    ]


def _get_script_and_category(char: str) -> tuple[str, str]:
    return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)


def _match_case(char: str, reference: str) -> str:
    return char.upper()[0] if reference.isupper() else char
