"""Generate realistic surrogate values and format them to match the original mention."""

from __future__ import annotations

import hmac
import string
import unicodedata
from random import Random

from paysieve.llm.entities import GIVEN_NAMES

# After this many collisions, treat the format's value space as exhausted and allow longer surrogates.
_FORMAT_PRESERVING_ATTEMPTS = 6

# The consonants and vowels of each script.
_LETTERS_BY_SCRIPT = {
    "LATIN": ("bcdfghjklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδζκλμνπρστ", "αειο"),
}
# Suffixes for synthetic names, by script and kind.
_NAME_SUFFIXES = {
    "LATIN": {
        "female_name": "ina ette",
        "male_name": "ert io",
        "given_name": "in ey",
        "surname": "erson ier ez ing",
    },
    "CYRILLIC": {
        "female_name": "ина ия",
        "male_name": "ий ан",
        "given_name": "я",
        "surname": "енко ич",
    },
    "GREEK": {
        "female_name": "ία ίνα",
        "male_name": "ος ης",
        "given_name": "ι",
        "surname": "όγλου",
    },
}
# Surname suffixes that indicate gender. Surrogates preserve them.
_GENDERED_SUFFIXES = (
    "ов ова ев ева ин ина ский ская ος ου ης η ας α ski ska ová".split()
)


def generate_surrogate(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate matching the value's kind, gender, script and format. Reproducing it requires the secret."""
    rng = Random(hmac.digest(secret, f"{kind}\0{value}\0{attempt}".encode(), "sha256"))
    padding = "0" * max(0, attempt - _FORMAT_PRESERVING_ATTEMPTS + 1)
    if kind.endswith("name"):
        return _generate_name(rng, kind, value, attempt)
    if kind == "email":
        local_part, _, host = value.rpartition("@")
        domain, _, tld = host.rpartition(".")
        return f"{_randomize_characters(rng, local_part + padding)}@{_randomize_characters(rng, domain)}.{tld}"
    if kind == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            str(rng.choice(range(1, 255) if padding else octet_ranges[len(octet)]))
            for octet in value.split(".")
        )
    if kind == "card":
        digits = value[0] + _randomize_characters(rng, value[2:] + padding)
        luhn_terms = (
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        return f"{digits}{-sum(luhn_terms) % 10}"
    if kind == "iban":
        country = value[:2]
        account = _randomize_characters(rng, value[4:] + padding)
        remainder = (
            int(
                "".join(
                    str(int(character, 36)) for character in f"{account}{country}00"
                )
            )
            % 97
        )
        return f"{country}{98 - remainder:02d}{account}"
    return _randomize_characters(
        rng, value + padding, is_hex=set(value) <= set(string.hexdigits + ":")
    )


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Apply the mention's casing and separators to the surrogate."""
    if kind in ("card", "iban", "phone", "ssn"):
        characters = iter(surrogate)
        return "".join(
            [next(characters) if old.isalnum() else old for old in mention]
        ) + "".join(characters)
    if kind == "secret":
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind.endswith("name"):
        return surrogate.title()
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(surrogate, mention.ljust(len(surrogate)))
    )


def _generate_name(rng: Random, kind: str, value: str, attempt: int) -> str:
    """Pick a common given name on early attempts; otherwise synthesize a name that gets longer with retries."""
    script = _get_script(value[0])
    if script not in _LETTERS_BY_SCRIPT:
        return _randomize_characters(rng, value + value[-1] * (attempt // 2))
    if kind in GIVEN_NAMES and attempt < 2:
        return rng.choice(
            [name for name in GIVEN_NAMES[kind] if _get_script(name[0]) == script]
        )
    consonants, vowels = _LETTERS_BY_SCRIPT[script]

    def generate_part(part: str) -> str:
        gendered_suffixes = [
            suffix
            for suffix in _GENDERED_SUFFIXES
            if kind == "surname" and part.endswith(suffix)
        ]
        stem_pattern = [consonants, *[vowels, consonants] * (1 + attempt // 2)]
        return "".join(
            map(
                rng.choice,
                [
                    *stem_pattern,
                    gendered_suffixes or _NAME_SUFFIXES[script][kind].split(),
                ],
            )
        )

    return "-".join(map(generate_part, value.split("-")))


def _randomize_characters(rng: Random, value: str, is_hex: bool = False) -> str:
    return "".join(
        rng.choice(_get_replacement_characters(character, is_hex))
        for character in value
    )


def _get_replacement_characters(character: str, is_hex: bool) -> str:
    """Return the valid replacements for a character: digits, or letters of the same script and case."""
    if not character.isalpha():
        return string.digits if character.isdigit() else character
    if _get_script(character) in _LETTERS_BY_SCRIPT:
        consonants, vowels = _LETTERS_BY_SCRIPT[_get_script(character)]
        letters = (
            "abcdef"
            if is_hex
            else vowels if character.lower() in vowels else consonants
        )
        return letters.upper() if character.isupper() else letters
    block = map(chr, range(ord(character) & ~0x7F, (ord(character) | 0x7F) + 1))
    script_and_category = _get_script(character), unicodedata.category(character)
    candidates = (
        other
        for other in block
        if (_get_script(other), unicodedata.category(other)) == script_and_category
    )
    # Exclude ligatures, which expand to multiple letters when uppercased.
    return (
        "".join(candidate for candidate in candidates if len(candidate.upper()) == 1)
        or character
    )


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
