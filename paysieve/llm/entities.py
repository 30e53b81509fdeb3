"""Detect person names, contact details, account identifiers and secrets in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import regex

# Common given names in Latin, Cyrillic and Greek script.
GIVEN_NAMES = {
    "female_name": (
        "alice amelia ana anna barbara camille carmen charlotte claire elena elizabeth emily emma hannah isabel jane "
        "jennifer jessica julia laura linda lucía maria maría marie mary olivia patricia priya sabine sarah sophie "
        "susan ursula анна елена ирина мария наталья ольга ελένη μαρία σοφία"
    ).split(),
    "male_name": (
        "ahmed antonio bob carlos charles daniel david françois george hans james javier jean john josé joseph juan "
        "jürgen klaus louis lukas matthew michael miguel paul peter pierre richard robert stefan thomas william "
        "александр андрей дмитрий иван михаил сергей γιώργος νίκος πέτρος"
    ).split(),
}
# Honorifics, keyed by the kind of given name that follows them.
_TITLES = {
    "female_name": "doña frau madame miss mme mrs ms señora sra госпожа".split(),
    "male_name": "herr monsieur mr señor sr господин".split(),
    "given_name": "dr prof".split(),
}
# Self-introduction phrases that precede a name.
_INTRODUCTION_PHRASES = (
    "ich heiße",
    "je m'appelle",
    "je m’appelle",
    "me llamo",
    "mein name ist",
    "mi nombre es",
    "mon nom est",
    "my name is",
    "меня зовут",
)
_KIND_BY_NAME = {name: kind for kind, names in GIVEN_NAMES.items() for name in names}
_KIND_BY_TITLE = {title: kind for kind, titles in _TITLES.items() for title in titles}
_NAME_CUES = frozenset(map(str.capitalize, [*_KIND_BY_NAME, *_KIND_BY_TITLE]))

_INTRODUCTION_PATTERN = regex.compile(rf"(?i)\b(?:{'|'.join(_INTRODUCTION_PHRASES)})")
_CAPITALISED_WORD_PATTERN = regex.compile(
    r"\p{Lu}(?<!\w.)\p{L}*+(?:['’-]\p{Lu}\p{L}*+)*+"
)
_TRAILING_NAMES_PATTERN = regex.compile(
    r"(?:\ \p{Lu}\.)?(?:\ ((?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{L}*+)*+)){1,3}"
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IDENTIFIER_PATTERN = regex.compile(
    rf"""(?x) (?<![\w.%+-]) [.%+-]*+ (?P<email> \w[\w.%+-]*+ @ (?:[\w-]++\.)+ \p{{L}}{{2,}} )
      | (?i: api[_-]?key | passw(?:or)?d | secret | token ) ["']? \ *[=:]\ * ["']?
        (?P<secret> (?=[\w+/-]*\d) [\w+/-]{{8,}} )
      | (?<!\w|\d[.,-]) (?:
            (?: AKIA | gh[opsu]_ | sk- ) (?P<secret> [A-Za-z0-9]{{16,}} )
          | (?P<ipv4> {_OCTET_PATTERN} (?:\.{_OCTET_PATTERN}){{3}} )
          | (?P<ipv6> (?:[0-9A-Fa-f]{{1,4}}:){{7}} [0-9A-Fa-f]{{1,4}}
                    | (?:[0-9A-Fa-f]{{1,4}}:){{2,6}} (?::[0-9A-Fa-f]{{1,4}}){{1,5}} )
          | (?P<iban> [A-Z]{{2}}\d\d (?:\ ?[A-Z0-9]{{4}}) (?:\ ?\d[A-Z0-9]{{3}}){{2,6}} (?:\ ?\d{{1,3}})? )
          | (?P<card> \d{{4}} (?:[ -]?\d{{4}}){{3}} | \d{{4}} [ -]?\d{{6}} [ -]?\d{{5}} )
          | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
          | \+ (?: \d{{1,3}}[ .-] | [17] | \d\d ) (?=(?:[ ().-]*\d){{7}})
            (?P<phone> (?:\(\d{{1,4}}\)\ ?)? \d{{1,12}} (?:[ .-]\d{{2,8}}){{0,4}} )
          | (?:1-)? (?P<phone> (?:\(\d{{3}}\)\ ?|\d{{3}}[.-]) \d{{3}}[.-]\d{{4}} )
        ) (?!\w|[.,-]\d)""".replace(
        r"\d", "[0-9]"
    )
)
_IDENTIFIER_PREFILTER_PATTERN = re.compile(r"[0-9@]")


def find_mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Return ``(start, end, kind, value)`` per mention, in order. Variants of an entity share a normalized value."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_identifiers(text), *_find_names(text)],
        key=lambda mention: (mention[0], -mention[1]),
    ):
        if mention[0] >= last_end:
            mentions.append(mention)
            last_end = mention[1]
    return mentions


def _find_identifiers(text: str) -> Iterator[tuple[int, int, str, str]]:
    for match in (
        _IDENTIFIER_PATTERN.finditer(text)
        if _IDENTIFIER_PREFILTER_PATTERN.search(text)
        else ()
    ):
        kind = match.lastgroup
        value = match[match.lastgroup]
        if kind in ("card", "iban", "phone", "ssn"):
            value = "".join(filter(str.isalnum, value))
        yield *match.span(kind), kind, (
            value.lower() if kind in ("email", "ipv6") else value
        )


def _find_names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield every capitalised occurrence of the names identified by a cue or introduction anywhere in the text."""
    kinds = {}
    for name, kind in chain(
        _find_names_after_cues(text), _find_names_after_introductions(text)
    ):
        kinds.setdefault(name, kind)
    for match in _CAPITALISED_WORD_PATTERN.finditer(text) if kinds else ():
        if (word := match[0].lower()) in kinds:
            yield *match.span(), kinds[word], word


def _find_names_after_cues(text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(name, kind)`` for each part of a full name that starts with a title or a known given name."""
    if _NAME_CUES.isdisjoint(_CAPITALISED_WORD_PATTERN.findall(text)):
        return
    for cue in _CAPITALISED_WORD_PATTERN.finditer(text):
        word = cue[0].lower()
        is_title = word in _KIND_BY_TITLE
        cue_end = cue.end() + (is_title and text.startswith(".", cue.end()))
        if cue[0] in _NAME_CUES and (
            name_match := _TRAILING_NAMES_PATTERN.match(text, cue_end)
        ):
            default_kind = _KIND_BY_TITLE[word] if is_title else _KIND_BY_NAME[word]
            yield from _parse_full_name([word, *name_match.captures(1)], default_kind)


def _find_names_after_introductions(text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(name, kind)`` for names after an introduction phrase. A single name is treated as a given name."""
    lowered = text.lower()
    if not any(phrase in lowered for phrase in _INTRODUCTION_PHRASES):
        return
    for phrase in _INTRODUCTION_PATTERN.finditer(text):
        name_match = _TRAILING_NAMES_PATTERN.match(text, phrase.end())
        words = [word.lower() for word in name_match.captures(1)] if name_match else []
        if len(words) == 1 and words[0] not in _KIND_BY_TITLE:
            yield words[0], _KIND_BY_NAME.get(words[0], "given_name")
        else:
            yield from _parse_full_name(words, "given_name")


def _parse_full_name(words: list[str], default_kind: str) -> Iterator[tuple[str, str]]:
    """Label the words as given names followed by a surname. Unknown given names get ``default_kind``."""
    names = [name for name in map(str.lower, words) if name not in _KIND_BY_TITLE]
    for name in names:
        yield name, (
            "surname" if name == names[-1] else _KIND_BY_NAME.get(name, default_kind)
        )
