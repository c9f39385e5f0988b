"""Keyed pseudonymization: surrogate values that preserve an entity's type, gender, script and format."""

import hashlib
import hmac
import string
import unicodedata
from collections.abc import Sequence

from tasteloom.llm.entities import iban_remainder, luhn_remainder

# Vowels and consonants used to generate synthetic words, by script.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуя", "бвгджзклмнпрстфхчш"),
    "GREEK": ("αεηιοω", "βγδζθκλμνξπρστφχ"),
}

# Common name suffixes, by script and entity type.
NAME_ENDINGS = {
    "LATIN": {
        "female_name": ("a", "ia", "ina", "elle", "ette"),
        "male_name": ("o", "an", "us", "ert", "old"),
        "given_name": ("i", "y", "en", "is", "el"),
        "family_name": ("er", "ez", "ley", "mann", "son", "ard"),
    },
    "CYRILLIC": {
        "female_name": ("а", "ия", "ина"),
        "male_name": ("ий", "ан", "ир"),
        "given_name": ("аша", "еня"),
        "family_name": ("ов", "ев", "ин"),
    },
    "GREEK": {
        "female_name": ("α", "η", "ία"),
        "male_name": ("ος", "ης", "ας"),
        "given_name": ("ι", "ις"),
        "family_name": ("άκης", "ίδης"),
    },
}

# Repeated collisions suggest that a format is running out of values, so add one character per this many attempts.
_ATTEMPTS_PER_LENGTH = 8


class _KeyedRandom:
    """A deterministic random generator seeded with the HMAC of a message, and unpredictable without the key."""

    def __init__(self, key: bytes, message: str) -> None:
        self._state = hmac.digest(key, message.encode(), "sha256")

    def pick[Option](self, options: Sequence[Option]) -> Option:
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's surrogate for the given attempt, in canonical form and with valid check digits."""
    rng = _KeyedRandom(key, f"{kind}\n{attempt}\n{value}")
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    match kind:
        case "female_name" | "male_name" | "given_name" | "family_name":
            return "-".join(
                _generate_name(rng, kind, part, extra_length)
                for part in value.split("-")
            )
        case "email":
            address, _, tld = value.rpartition(".")
            return f"{_randomize_characters(rng, 'x' * extra_length + address)}.{tld}"
        case "card":
            payload = value[0] + _randomize_characters(
                rng, value[1:-1] + "0" * extra_length
            )
            return payload + str(-luhn_remainder(payload + "0") % 10)
        case "iban":
            country = value[:2]
            account = _randomize_characters(rng, value[4:] + "0" * extra_length)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4":
            return _generate_ipv4(rng, value, extra_length)
        case "ipv6":
            return value[0] + _randomize_characters(
                rng, value[1:] + "0" * extra_length, hexadecimal=True
            )
        case "phone" | "ssn":
            return rng.pick("2345678") + _randomize_characters(
                rng, value[1:] + "0" * extra_length
            )
    # Preserve escaped newlines in secret keys embedded in JSON strings.
    lines = (value + "0" * extra_length).split(r"\n")
    hexadecimal = set(value) <= set(string.hexdigits)
    return r"\n".join(_randomize_characters(rng, line, hexadecimal) for line in lines)


def render(written: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the separators and capitalization of the original mention, `written`."""
    if kind.endswith("_name"):
        return surrogate.upper() if written.isupper() else surrogate.title()
    if kind == "ipv4":
        return surrogate
    surrogate_chars = filter(str.isalnum, surrogate)
    formatted_chars = [
        _match_case(char, next(surrogate_chars, "")) if char.isalnum() else char
        for char in written
    ]
    return surrogate if next(surrogate_chars, None) else "".join(formatted_chars)


def _match_case(original: str, replacement: str) -> str:
    return replacement.upper() if original.isupper() else replacement


def _get_unicode_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _randomize_characters(
    rng: _KeyedRandom, text: str, hexadecimal: bool = False
) -> str:
    """Replace each letter and digit with a random one of the same script, character class and case."""
    return "".join(
        (
            _match_case(char, rng.pick(_get_replacement_characters(char, hexadecimal)))
            if char.isalnum()
            else char
        )
        for char in text
    )


def _get_replacement_characters(char: str, hexadecimal: bool) -> Sequence[str]:
    if char in string.digits:
        return string.digits
    if hexadecimal:
        return "abcdef"
    if letters := _LETTERS_BY_SCRIPT.get(_get_unicode_script(char)):
        return letters[unicodedata.normalize("NFD", char.lower())[0] not in letters[0]]
    candidates = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    char_class = (_get_unicode_script(char), unicodedata.category(char))
    return [
        candidate
        for candidate in candidates
        if (_get_unicode_script(candidate), unicodedata.category(candidate))
        == char_class
    ]


def _generate_name(rng: _KeyedRandom, kind: str, value: str, extra_length: int) -> str:
    script = (
        _get_unicode_script(value[0])
        if _get_unicode_script(value[0]) in _LETTERS_BY_SCRIPT
        else "LATIN"
    )
    vowels, consonants = _LETTERS_BY_SCRIPT[script]
    stem = "".join(
        rng.pick(consonants) + rng.pick(vowels)
        for _ in range(1 + len(value) // 6 + extra_length)
    )
    name = stem + rng.pick(consonants) + rng.pick(NAME_ENDINGS[script][kind])
    # Cyrillic and Greek family names are also inflected for gender.
    if kind == "family_name" and script == "CYRILLIC" and value.endswith(("а", "я")):
        return name + "а"
    if kind == "family_name" and script == "GREEK" and not value.endswith("ς"):
        return name.removesuffix("ς")
    return name


def _generate_ipv4(rng: _KeyedRandom, value: str, extra_length: int) -> str:
    """Generate an IPv4 address with the same number of digits in each octet.

    After repeated collisions, fall back to octets with any number of digits, and then to values above 255.
    """
    ranges_by_length = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
    octets = (
        rng.pick(
            range(1, 25 * 10**extra_length)
            if extra_length
            else ranges_by_length[len(octet)]
        )
        for octet in value.split(".")
    )
    return ".".join(map(str, octets))
