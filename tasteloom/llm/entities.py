"""Regex-based detection of PII and secrets in a single text."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

# Common given names in the Latin, Cyrillic and Greek scripts.
FEMALE_NAMES = """
    Aisha Alice Ana Anna Barbara Camille Carmen Catherine Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel
    Isabelle Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika Nathalie Olivia
    Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula
    Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Αικατερίνη Ελένη Μαρία
""".split()
MALE_NAMES = """
    Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier Jean John
    José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Pablo Paul Peter Philippe
    Pierre Richard Robert Stefan Thomas William Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей Γιώργος Δημήτρης Νίκος
""".split()

# Honorifics. Capitalised words that follow one are treated as a name.
FEMALE_TITLES = "Frau Madame Miss Mme Mrs Ms Señora Sra г-жа госпожа κυρία".split()
MALE_TITLES = "Herr Herrn Monsieur Mr Señor г-н господин κύριος".split()
NEUTRAL_TITLES = "Dr Prof".split()

# Self-introduction phrases, and particles that may precede a family name.
NAME_INTRO_PHRASES = [
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "меня зовут",
]
NAME_PARTICLES = "al bin da de del den der di dos du el la le van von zu".split()

# Words that label a phone number.
PHONE_LABELS = "fax mobile phone tel tél telefon teléfono".split()

# Words that label a credential, and well-known access key prefixes.
SECRET_LABELS = "password passwd pwd secret token api[_-]?key access[_-]?key".split()
KEY_PREFIXES = "gh[pousr]_ sk_live_ sk_test_ sk- xox[bap]- AIza".split()

# The Unicode blocks of the Latin, Greek and Cyrillic alphabets.
_ALPHABETS = "".join(
    map(chr, [*range(0x250), *range(0x370, 0x500), *range(0x1E00, 0x1F00)])
)
_UPPER, _LOWER = (
    f"[{''.join(filter(in_case, _ALPHABETS))}]"
    for in_case in (str.isupper, str.islower)
)

_TITLE = "|".join(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
_ACADEMIC_TITLES = rf"(?:(?:{'|'.join(NEUTRAL_TITLES)})\.? ){{1,3}}"
_GIVEN_NAME = "|".join(FEMALE_NAMES + MALE_NAMES)
_NAME = rf"(?!(?:{_TITLE})\b)(?:Mc|Mac|O')?{_UPPER}{_LOWER}+(?:-{_UPPER}{_LOWER}+)?\b"
_NAME_IN_CAPITALS = rf"{_UPPER}+(?:['-]{_UPPER}{{2,}})?\b"
_INITIALS_AND_PARTICLES = (
    rf"(?:{_UPPER}\. ){{0,2}}(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}"
)
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


class Mention(NamedTuple):
    """An entity mention, as a span of code points. All surface forms of an entity share the same canonical `value`.

    They also share a `kind`, except that a `given_name` becomes `female_name` or `male_name` when the gender is known.
    """

    start: int
    end: int
    kind: str
    value: str


class Detector(NamedTuple):
    """A regex `pattern` whose named groups capture mentions, with the group name as the mention kind.

    `hint` is a simpler prefilter that matches whenever `pattern` does, and runs on a whole batch without backtracking.
    `value_of` returns the canonical form of a mention, or None if it fails validation.
    """

    hint: str
    pattern: str
    value_of: Callable[[str], str | None]


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _parse_password(text: str) -> str | None:
    return text if _strip_non_alphanumeric(text) else None


def _parse_card_number(text: str) -> str | None:
    return (
        None
        if luhn_remainder(_strip_non_alphanumeric(text))
        else _strip_non_alphanumeric(text)
    )


def _parse_iban(text: str) -> str | None:
    return (
        _strip_non_alphanumeric(text)
        if iban_remainder(_strip_non_alphanumeric(text)) == 1
        else None
    )


# Earlier detectors take precedence when mentions overlap. Dialling and key prefixes are excluded from the mention.
DETECTORS = (
    Detector(
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s|\\n)+(?P<secret>[A-Za-z0-9][A-Za-z0-9+/=\s\\]+)-----END",
        str,
    ),
    Detector(r"://[^/@]+@", r"://[^\s:/@]*:(?P<secret>[^\s/@]+)@", _parse_password),
    Detector(
        "@",
        r"(?<![\w.%+-])(?P<email>[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})",
        str.lower,
    ),
    Detector(
        rf"""(?i)({"|".join(SECRET_LABELS)})["']? ?[=:]""",
        rf"""(?i:{"|".join(SECRET_LABELS)})["']? ?[=:] ?["']?(?P<secret>[^\s"',;]{{5,}}[^\W_])""",
        str,
    ),
    Detector("A[KS]IA[A-Z0-9]{16}", r"A[KS]IA(?P<secret>[A-Z0-9]{16})\b", str),
    Detector(
        "|".join(KEY_PREFIXES),
        rf"\b(?:{'|'.join(KEY_PREFIXES)})(?P<secret>[A-Za-z0-9][\w-]{{19,}})",
        str,
    ),
    Detector(
        "eyJ",
        r"(?<![\w-])eyJ(?P<secret>[A-Za-z0-9][\w-]{7,}\.[\w-]{8,}\.[\w-]{8,})",
        str,
    ),
    Detector("Bearer ", r"\bBearer (?P<secret>[\w.~+/-]{19,}[A-Za-z0-9])", str),
    Detector(
        "[A-Z]{2}[0-9]{2}",
        r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    Detector(
        "([0-9][ -]?){13}",
        r"\b(?=(?P<card>[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})\b)",
        _parse_card_number,
    ),
    Detector(
        "[0-9]-[0-9]{2}-[0-9]{4}",
        r"(?<![\w-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        _strip_non_alphanumeric,
    ),
    Detector(
        r"[0-9](\.[0-9]+){3}",
        rf"\b(?<![0-9]\.)(?P<ipv4>(?:{_OCTET}\.){{3}}{_OCTET})\b(?!\.[0-9])",
        str,
    ),
    Detector(
        "(?i)[0-9a-f]{4}:[0-9a-f]*:",
        r"(?i)(?<![\w:])(?P<ipv6>[23f][0-9a-f]{3}(?:(?::[0-9a-f]{1,4}){7}"
        r"|(?::[0-9a-f]{1,4}){0,5}:(?::[0-9a-f]{1,4}){1,6}))(?![\w:])",
        str.lower,
    ),
    Detector(
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<!\w)(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w)",
        _strip_non_alphanumeric,
    ),
    Detector(
        r"\+[0-9]",
        r"(?<![\w+])\+(?:[17]|[0-9]{3}(?=[ .-])|[0-9]{2})[ .-]?(?P<phone>(?:[0-9][ .-]?){6,11}[0-9])(?!\w)",
        _strip_non_alphanumeric,
    ),
    Detector(
        f"(?i)({'|'.join(PHONE_LABELS)})[.: ]+[0-9]",
        rf"\b(?i:{'|'.join(PHONE_LABELS)})[.: ]{{1,4}}0?(?P<phone>[1-9](?:[ ./-]?[0-9]){{8,11}})(?!\w)",
        _strip_non_alphanumeric,
    ),
    Detector(
        _GIVEN_NAME,
        rf"\b(?:(?P<female_name>{'|'.join(FEMALE_NAMES)})|(?P<male_name>{'|'.join(MALE_NAMES)}))\b"
        rf"(?: {_INITIALS_AND_PARTICLES}(?!(?:{_GIVEN_NAME})\b)(?P<family_name>{_NAME}))?",
        str.lower,
    ),
    Detector(
        rf"({_TITLE})\.? ",
        rf"\b(?:(?:{'|'.join(FEMALE_TITLES)})\.? (?:{_ACADEMIC_TITLES})?(?:(?P<female_name>{_NAME}) )?"
        rf"|(?:{'|'.join(MALE_TITLES)})\.? (?:{_ACADEMIC_TITLES})?(?:(?P<male_name>{_NAME}) )?"
        rf"|{_ACADEMIC_TITLES}(?:(?P<given_name>{_NAME}) )?){_INITIALS_AND_PARTICLES}(?P<family_name>{_NAME})",
        str.lower,
    ),
    Detector(
        f"(?i){'|'.join(NAME_INTRO_PHRASES)}",
        rf"\b(?i:{'|'.join(NAME_INTRO_PHRASES)}) (?P<given_name>{_NAME})"
        rf"(?: {_INITIALS_AND_PARTICLES}(?P<family_name>{_NAME}))?",
        str.lower,
    ),
)


def find_mentions(
    text: str, detectors: Iterable[Detector] = DETECTORS
) -> list[Mention]:
    """Return sorted, non-overlapping mentions, including standalone and uppercase occurrences of detected names."""
    mentions = _resolve_overlaps(
        text,
        (
            mention
            for detector in detectors
            for mention in _run_detector(text, detector)
        ),
    )
    if names := {
        text[start:end]: (kind, value)
        for start, end, kind, value in mentions
        if kind.endswith("_name")
    }:
        names |= {
            surface_form.upper(): entity for surface_form, entity in names.items()
        }
        name_matches = (
            match
            for match in re.finditer(rf"\b(?:{_NAME}|{_NAME_IN_CAPITALS})", text)
            if match[0] in names
        )
        return _resolve_overlaps(
            text,
            [
                *mentions,
                *(Mention(*match.span(), *names[match[0]]) for match in name_matches),
            ],
        )
    return mentions


def _resolve_overlaps(text: str, candidates: Iterable[Mention]) -> list[Mention]:
    mentions, covered = [], bytearray(len(text))
    for mention in candidates:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\x01" * (
                mention.end - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def _run_detector(text: str, detector: Detector) -> Iterator[Mention]:
    for match in re.finditer(detector.pattern, text):
        for kind, surface_form in match.groupdict().items():
            if surface_form and (value := detector.value_of(surface_form)):
                yield Mention(*match.span(kind), kind, value)
