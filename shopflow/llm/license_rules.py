"""Signatures of software and content licences.

A signature is a phrase of lower-case words without punctuation.  ``a|b`` is
either word and ``a?`` an optional one.  Of ``a ... b`` only b is the match: an
identifier that ``identifier_chain`` finds in a line which starts with a.  Each has
a keyword, a word that stands in every match, so that a text without it need not
be searched.
"""

from __future__ import annotations

from dataclasses import dataclass

# Label, phrase and keyword of the four places that are always reported.
NAMED = (
    ("gpl", "gnu general public license", "general"),
    ("apache", "apache license", "apache"),
    ("cc-by", "cc by", "cc"),
    ("mit", "mit license", "mit"),
)

# Label, name, keyword and versions of licences that are known by their names.
FAMILIES = (
    ("gpl", "gnu? general public license|licence", "general", "1 2 3"),
    ("lgpl", "gnu? lesser|library general public license|licence", "general", "2 2.1 3"),
    ("agpl", "gnu? affero general public license|licence", "affero", "1 3"),
    ("gfdl", "gnu? free documentation license|licence", "documentation", "1.1 1.2 1.3"),
    ("apache", "apache software? license|licence", "apache", "1.0 1.1 2.0"),
    ("mpl", "mozilla public license|licence", "mozilla", "1.0 1.1 2.0"),
    ("epl", "eclipse public license|licence", "eclipse", "1.0 2.0"),
    ("cddl", "common development and distribution license", "development", "1.0 1.1"),
    ("cpl", "common public license", "common", "1.0"),
    ("eupl", "european union public license|licence", "european", "1.0 1.1 1.2"),
    ("artistic", "artistic license", "artistic", "1.0 2.0"),
    ("bsl", "boost software license", "boost", "1.0"),
    ("afl", "academic free license", "academic", "1.1 2.0 2.1 3.0"),
    ("osl", "open software license", "open", "1.0 2.0 2.1 3.0"),
    ("ofl", "open font license", "font", "1.0 1.1"),
    ("odbl", "open database license", "database", "1.0"),
    ("odc-by", "open data commons attribution license", "commons", "1.0"),
    ("zpl", "zope public license", "zope", "1.1 2.0 2.1"),
    ("psf", "python software foundation license", "python", "2"),
    ("php", "php license", "php", "3.0 3.01"),
    ("ecl", "educational community license", "educational", "1.0 2.0"),
    ("upl", "universal permissive license", "permissive", "1.0"),
    ("qpl", "q public license", "q", "1.0"),
    ("lppl", "latex project public license", "latex", "1.0 1.1 1.2 1.3"),
    ("cecill", "cecill free? software? license", "cecill", "1.0 1.1 2.0 2.1"),
    ("busl", "business source license", "business", "1.1"),
    ("sspl", "server side public license", "server", "1"),
    ("elastic", "elastic license", "elastic", "1.0 2.0"),
    ("ms-pl", "microsoft public license", "microsoft", ""),
    ("ms-rl", "microsoft reciprocal license", "microsoft", ""),
    ("ncsa", "university of illinois ncsa open source license", "ncsa", ""),
    ("postgresql", "postgresql license", "postgresql", ""),
    ("mit", "mit|expat license", "license", ""),
    ("mit", "mit|expat licence", "licence", ""),
    ("x11", "x11 license", "x11", ""),
    ("isc", "isc license", "isc", ""),
    ("zlib", "zlib license", "zlib", ""),
    ("bsd", "bsd license|licence", "bsd", ""),
    ("bsd-2-clause", "2|two clause bsd license?", "bsd", ""),
    ("bsd-2-clause", "bsd 2|two clause license?", "bsd", ""),
    ("bsd-3-clause", "3|three clause bsd license?", "bsd", ""),
    ("bsd-3-clause", "bsd 3|three clause license?", "bsd", ""),
    ("bsd-4-clause", "4|four clause bsd license?", "bsd", ""),
    ("bsd-4-clause", "bsd 4|four clause license?", "bsd", ""),
)

# Families whose abbreviation with a version names nothing else, and those for which it does without one too.
ABBREVIATED = ("gpl", "lgpl", "agpl", "gfdl", "mpl", "epl", "cddl", "eupl")
ABBREVIATED_ALONE = ("gpl", "lgpl", "agpl")

# Identifiers of licences that have no family above, as they stand after "SPDX-License-Identifier:".
OTHER_IDENTIFIERS = (("unlicense", "unlicense"), ("cc0-1.0", "cc0 1 0"), ("0bsd", "0bsd"))

# Creative Commons conditions with their abbreviations and their full names.
CREATIVE_COMMONS = (
    ("by", "attribution"),
    ("by sa", "attribution sharealike"),
    ("by nd", "attribution noderivatives|noderivs"),
    ("by nc", "attribution noncommercial"),
    ("by nc sa", "attribution noncommercial sharealike"),
    ("by nc nd", "attribution noncommercial noderivatives|noderivs"),
)
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Sentences from licence texts and file headers, with their keywords.
SENTENCES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution"),
    ("bsd-3-clause", "may be used to endorse or promote products derived from this software", "endorse"),
    ("isc", "permission to use copy modify and or? distribute this software for any purpose", "permission"),
    ("apache-2.0", "you may not use this file except in compliance with the license", "compliance"),
    ("gpl", "this program is free software you can redistribute it and or modify it", "redistribute"),
    ("lgpl", "this library is free software you can redistribute it and or modify it", "redistribute"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("cc0-1.0", "cc0 1? 0? universal?", "cc0"),
    ("public-domain", "dedicated|released to|into the public domain", "domain"),
    ("zlib", "this software is provided as is without any express or implied warranty", "warranty"),
    ("proprietary", "all rights reserved", "reserved"),
)

# Every signature has one of these words; a text with none of them is done after one search.
COMMON_GROUND = (
    "licen[cs]e|cc0?|commons|bsd|hereby|redistribut(?:e|ion)|endorse|permission|unencumbered|domain|warranty|reserved"
    "|apache|mit|(?:[al]?g|[em]|eu)pl(?:v?[1-3])?|(?:gfdl|cddl)(?:v?1)?"
)

GRANT = "licensed|released|distributed|available|published|provided under the? terms? of? the?"


@dataclass(frozen=True)
class Signature:
    """``priority``: a lower number wins where two detections overlap.  ``strength``: how sure a match is, 0 to 1."""

    label: str
    phrase: str
    keyword: str
    priority: int
    strength: float


def _number(version: str, before: str = "") -> str:
    """The words of a version, with or without a v; ``before`` is joined to the first."""
    major, *minor = version.split(".")
    first = f"{major}|v{major}" if not before else f"{before}{major}"
    return " ".join([first, *("0?" if part == "0" else part for part in minor or ["0"])])


def _abbreviations(label: str, versions: str) -> list[tuple[str, str, str, bool]]:
    """GPL, GPL-3.0, GPL version 3, GPLv3 and GPL3."""
    found = [(label, f"gnu? {label}", label, False)] if label in ABBREVIATED_ALONE else []
    for version in versions.split():
        found.append((f"{label}-{version}", f"gnu? {label} version|v? {_number(version)}", label, True))
        for joined in (label, f"{label}v"):
            phrase = _number(version, joined)
            found.append((f"{label}-{version}", f"gnu? {phrase}", phrase.split()[0], True))
    return found


def _identifiers() -> list[tuple[str, str]]:
    """Labels and words of the identifiers in SPDX lines."""
    found = list(OTHER_IDENTIFIERS)
    for label, versions in dict.fromkeys((label, versions) for label, _, _, versions in FAMILIES):
        words = label.replace("-", " ")
        found += [(f"{label}-{version}", f"{words} {_number(version)}") for version in versions.split()] or [(label, words)]
    for short, _ in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS.split():
            found.append((f"cc-{short.replace(' ', '-')}-{version}", f"cc {short} {_number(version)}"))
    return found


def signatures() -> list[Signature]:
    """Every signature: sentences first, then identifiers, grants, versions and plain names."""
    named = []  # label, phrase, keyword, whether it has a version
    for label, name, keyword, versions in FAMILIES:
        named.append((label, name, keyword, False))
        for version in versions.split():
            named.append((f"{label}-{version}", f"{name} version|v? {_number(version)}", keyword, True))
        if label in ABBREVIATED:
            named += _abbreviations(label, versions)
    for version in ("1.0", "1.1", "2.0"):
        # Apache is a web server too, so its number counts beside the word licence only.
        named.append((f"apache-{version}", f"apache {_number(version)} license|licence", "apache", True))
        named.append((f"apache-{version}", f"license|licence apache {_number(version)}", "apache", True))
    for short, full in CREATIVE_COMMONS:
        label = "cc-" + short.replace(" ", "-")
        for phrase, keyword in ((f"cc {short}", "cc"), (f"creative commons {full}", "commons")):
            named.append((label, phrase, keyword, False))
            for version in CREATIVE_COMMONS_VERSIONS.split():
                major, minor = version.split(".")
                named.append((f"{label}-{version}", f"{phrase} {major}|v{major} {minor}", keyword, True))
    found = [Signature(label, phrase, keyword, 0, 1.0) for label, phrase, keyword in SENTENCES]
    found += [Signature(label, f"spdx license identifier ... {words}", "spdx", 0, 1.0) for label, words in _identifiers()]
    found.append(Signature("apache-2.0", f"{GRANT} apache {_number('2.0')}", "apache", 1, 0.95))
    found.append(Signature("mit", f"{GRANT} mit", "mit", 2, 0.9))
    for label, phrase, keyword, exact in named:
        found.append(Signature(label, f"{GRANT} {phrase}", keyword, 1 if exact else 2, 0.95 if exact else 0.9))
        found.append(Signature(label, phrase, keyword, 3 if exact else 4, 0.8 if exact else 0.6))
    return found


# Stands before the first word of an identifier in an SPDX line.
IDENTIFIED = "\x01"


def identifier_chain() -> str:
    """The regular expression of one more identifier in an SPDX line, as groups of what joins it and its own words.

    It follows the line's label, or the identifier before it and "or" or "and".
    Only known identifiers count, so prose after the last one adds nothing.
    """
    longest_first = sorted({words for _, words in _identifiers()}, key=lambda words: (-len(words.split()), words))
    known = "|".join(phrase_pattern(words)[1:] for words in longest_first)
    later = "(?: only | or  later )?"
    exception = r"(?: with (?: \w+ ){1,3} exception (?: \d+ ){0,2})?"
    return rf"((?<= spdx  license  identifier )|(?<!^)\G (?:or|and) ) ((?:{known}){later}{exception})"


def phrase_pattern(phrase: str) -> str:
    """The regular expression of a phrase over a text in which every word has a blank of its own on either side."""
    _, identified, phrase = phrase.rpartition(" ... ")
    if identified:
        return f" {IDENTIFIED}{phrase_pattern(phrase)[1:]}"
    out = []
    for word in phrase.split():
        optional = word.endswith("?")
        choice = word.rstrip("?")
        spaced = f" (?:{choice}) " if "|" in choice else f" {choice} "
        out.append(f"(?:{spaced})?" if optional else spaced)
    return "".join(out)
