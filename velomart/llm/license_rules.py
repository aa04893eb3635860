"""Signature rules for licence texts, built from families of phrases.

A rule is a label, a priority and a regular expression over lower-cased text. Where two
findings overlap, the one of higher priority stands if it contains the other; so the notice of
"gnu lesser general public license version 2.1" isn't also reported as a plain GPL mention.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: What may stand between two words of a phrase: anything but letters, digits and non-ASCII.
GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
#: A word character, in UTF-8.
WORD = rb"0-9a-z\x80-\xff"


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keyword: bytes
    pattern: re.Pattern


def phrase(words: str) -> bytes:
    """A pattern for words that stand consecutively; `a|b` in a word means either, `?` that it may lack."""
    out, begun = b"", False
    for word in words.split():
        optional, word = word.endswith("?"), word.rstrip("?").encode()
        choice = b"(?:" + b"|".join(map(re.escape, word.split(b"|"))) + b")"
        # A word that may lack takes its gap along, so that what follows can open the phrase.
        choice = GAP + choice if begun else choice + GAP if optional else choice
        out += b"(?:" + choice + b")?" if optional else choice
        begun = begun or not optional
    return b"(?<![" + WORD + b"])" + out + b"(?![" + WORD + b"])"


#: Licence families: label, the word that any mention holds, the names, and their versions.
FAMILIES = (
    ("apache", "apache", ("apache software? license", "apache software foundation license", "apache public license"), ("1.0", "1.1", "2.0", "2")),
    ("agpl", "affero", ("gnu? affero general public license", "affero gpl"), ("1.0", "3.0", "3")),
    ("lgpl", "general", ("gnu? lesser general public license", "gnu? library general public license"), ("2.0", "2", "2.1", "3.0", "3")),
    ("gpl", "general", ("gnu? general public license",), ("1", "2.0", "2", "3.0", "3")),
    ("fdl", "documentation", ("gnu? free documentation license",), ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", ("mozilla public license", "mozilla foundation license"), ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", ("eclipse public license", "eclipse distribution license"), ("1.0", "2.0")),
    ("cddl", "development", ("common development and distribution license",), ("1.0", "1.1")),
    ("cpl", "common", ("common public license",), ("0.5", "1.0")),
    ("eupl", "european", ("european union public license",), ("1.0", "1.1", "1.2")),
    ("osl", "open", ("open software license",), ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic", ("academic free license",), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic", ("artistic license", "perl artistic license"), ("1.0", "2.0")),
    ("bsl", "boost", ("boost software license",), ("1.0",)),
    ("ofl", "font", ("sil? open font license",), ("1.0", "1.1")),
    ("psf", "python", ("python software foundation license", "python license"), ("2", "2.0")),
    ("zpl", "zope", ("zope public license",), ("1.1", "2.0", "2.1")),
    ("ms-pl", "microsoft", ("microsoft public license", "microsoft reciprocal license"), ("1.0",)),
    ("odbl", "database", ("open database license", "open data commons open database license"), ("1.0",)),
    ("cc0", "cc0", ("creative? commons? cc0", "cc0 universal? public domain dedication"), ("1.0",)),
    *((label, "commons", tuple(f"creative commons attribution {n}".strip() for n in names), ("1.0", "2.0", "2.5", "3.0", "4.0")) for label, names in (
        ("cc-by", ("",)),
        ("cc-by-sa", ("sharealike", "share alike")),
        ("cc-by-nc", ("noncommercial",)),
        ("cc-by-nd", ("noderivatives", "noderivs")),
        ("cc-by-nc-sa", ("noncommercial sharealike", "noncommercial share alike")),
        ("cc-by-nc-nd", ("noncommercial noderivatives", "noncommercial noderivs")),
    )),
)

#: Phrases of licences without versions, and sentences from well-known licence texts.
PHRASES = (
    ("mit", 1, "license", "mit license"),
    ("mit", 1, "license", "mit expat license"),
    ("mit", 2, "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", 2, "notice", "the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", 1, "license", "isc license"),
    ("isc", 2, "permission", "permission to use copy modify and|and/or distribute this software for any purpose with or without fee"),
    ("bsd", 1, "bsd", "new|simplified|modified|revised? bsd license"),
    ("bsd", 1, "bsd", "bsd 2|3|4 clause license?"),
    ("bsd", 2, "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", 2, "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", 2, "endorse", "may be used to endorse or promote products derived from this software"),
    ("zlib", 1, "zlib", "zlib libpng? license"),
    ("zlib", 2, "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", 1, "unlicen", "the unlicense"),
    ("unlicense", 2, "unencumbered", "free and unencumbered software released into the public domain"),
    ("wtfpl", 1, "public", "do what the fuck you want to public license"),
    ("apache", 2, "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", 2, "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", 3, "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser|library general public license"),
    ("agpl", 3, "redistribute", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("no-warranty", 0, "warranty", "without warranty of any kind express or implied"),
    ("no-warranty", 0, "warranty", "without even the implied warranty of merchantability"),
    ("reserved", 0, "reserved", "all rights reserved"),
    ("public-domain", 0, "domain", "released|placed|dedicated into|in|to the public domain"),
    ("proprietary", 0, "confidential", "proprietary and confidential"),
    ("spdx", 1, "spdx", "spdx license identifier"),
)

#: Further licences by name: label, the word that any mention holds, and the name.
NAMES = (
    ("0bsd", "zero", "bsd zero clause license"), ("aladdin", "aladdin", "aladdin free public license"), ("apsl", "apple", "apple public source license"),
    ("beerware", "beer", "beer ware license"), ("blueoak", "oak", "blue oak model license"), ("busl", "business", "business source license"),
    ("bzip2", "bzip2", "bzip2 license"), ("cdla", "community", "community data license agreement"), ("cecill", "cecill", "cecill free? software? license"),
    ("cern-ohl", "cern", "cern open hardware license"), ("commons-clause", "clause", "commons clause license"), ("cpal", "attribution", "common public attribution license"),
    ("curl", "curl", "curl license"), ("dsl", "science", "design science license"), ("ecl", "educational", "educational community license"),
    ("efl", "eiffel", "eiffel forum license"), ("elastic", "elastic", "elastic license"), ("entessa", "entessa", "entessa public license"),
    ("fair", "fair", "fair source? license"), ("fal", "art", "free art license"), ("frameworx", "frameworx", "frameworx open license"),
    ("ftl", "freetype", "freetype project? license"), ("hippocratic", "hippocratic", "hippocratic license"), ("hpnd", "historical", "historical permission notice and disclaimer"),
    ("icu", "icu", "icu license"), ("ijg", "jpeg", "independent jpeg group license"), ("imagemagick", "imagemagick", "imagemagick license"),
    ("info-zip", "zip", "info zip license"), ("intel", "intel", "intel open source license"), ("ipa", "font", "ipa font license"),
    ("ipl", "ibm", "ibm public license"), ("json", "json", "json license"), ("libpng", "libpng", "libpng license"), ("libtiff", "libtiff", "libtiff license"),
    ("llama", "llama", "llama 2|3? community license"), ("lpl", "lucent", "lucent public license"), ("lppl", "latex", "latex project public license"),
    ("miros", "miros", "miros license"), ("motosoto", "motosoto", "motosoto license"), ("mulan", "mulan", "mulan permissive software license"),
    ("nasa", "nasa", "nasa open source agreement"), ("naumen", "naumen", "naumen public license"), ("ncsa", "ncsa", "illinois ncsa open source license"),
    ("nethack", "nethack", "nethack general public license"), ("nokia", "nokia", "nokia open source license"), ("npl", "netscape", "netscape public license"),
    ("ntp", "ntp", "ntp license"), ("oclc", "oclc", "oclc research public license"), ("odc-by", "attribution", "open data commons attribution license"),
    ("ogl", "government", "open government license"), ("ogtsl", "group", "open group test suite license"), ("oldap", "openldap", "openldap public license"),
    ("openrail", "rail", "open|openrail rail? m? license"), ("openssl", "openssl", "openssl license"), ("opl", "publication", "open publication license"),
    ("pddl", "dedication", "open data commons public domain dedication and license"), ("php", "php", "php license"), ("polyform", "polyform", "polyform noncommercial|perimeter|shield license"),
    ("postgresql", "postgresql", "postgresql license"), ("qpl", "public", "q|qt public license"), ("rpl", "reciprocal", "reciprocal public license"),
    ("rpsl", "realnetworks", "realnetworks public source license"), ("rscpl", "ricoh", "ricoh source code public license"), ("ruby", "ruby", "ruby license"),
    ("simpl", "simple", "simple public license"), ("sissl", "industry", "sun industry standards source license"), ("sleepycat", "sleepycat", "sleepycat license"),
    ("solderpad", "solderpad", "solderpad hardware license"), ("spl", "sun", "sun public license"), ("sspl", "server", "server side public license"),
    ("tapr-ohl", "tapr", "tapr open hardware license"), ("tcl", "tcl", "tcl tk? license"), ("unicode", "unicode", "unicode license"),
    ("upl", "permissive", "universal permissive license"), ("vim", "vim", "vim license"), ("vsl", "vovida", "vovida software license"),
    ("w3c", "w3c", "w3c software? notice? and? license"), ("watcom", "watcom", "sybase open watcom public license"), ("x11", "x11", "x11 license"), ("xnet", "net", "x net license"),
)
#: Sentences of their texts and notices: label, the word looked for first, and the words.
SENTENCES = (
    ("mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit-0", "attribution", "mit no attribution"),
    ("apache", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache", "as is", "distributed under the license is distributed on an as is basis"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("bsd", "binary", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsl", "machine", "solely in the form of machine executable object code generated by a source language processor"),
    ("cc", "commons", "licensed under a|the creative commons"),
    ("cc0", "waive", "waived all copyright and related or neighboring rights"),
    ("fdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    ("gpl", "recipients", "you must give any other recipients of the program a copy of this license along with the program"),
    ("gpl", "received", "you should have received a copy of the gnu general public license"),
    ("lgpl", "received", "you should have received a copy of the gnu lesser|library general public license"),
    ("agpl", "received", "you should have received a copy of the gnu affero general public license"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("mpl", "mozilla", "this source code form is subject to the terms of the mozilla public license"),
    ("ofl", "font", "the font software may be sold as part of a larger software package"),
    ("unlicense", "dedicate", "dedicate any and all copyright interest in the software to the public domain"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("no-warranty", "merchantability", "the implied warranties of merchantability"),
    ("no-warranty", "liable", "in no event shall the authors|author or copyright holders be liable"),
    ("proprietary", "prohibited", "unauthorized copying of this file via any medium is strictly prohibited"),
)


#: Abbreviated names, with a version or without; the second group says enough only with one.
SHORT = re.compile(
    rb"(?<![" + WORD + rb"])(?:(cc0|cc[\s_-]+by(?:[\s_-]+(?:nc|nd|sa)(?![" + WORD + rb"]))*|[al]?gpl)|(apache|mpl|epl|cddl|cpl|eupl|osl|afl|artistic|bsl|ofl|psf|zpl|odbl))"
    rb"(?:[\s,_-]*(?:version|v)?[\s._-]*([0-9](?:\.[0-9])?)(?![.]?[" + WORD + rb"]))?(?![" + WORD + rb"])"
)
#: An SPDX identifier, and the expression of identifiers that follows its tag.
SPDX_NAME = rb"[0-9a-z]+(?:[.-][0-9a-z]+)*"
SPDX = re.compile(rb"spdx-license-identifier:[ \t]*([(]*" + SPDX_NAME + rb"[+]?(?:[ \t()]+(?:and|or|with)[ \t()]+" + SPDX_NAME + rb"[+]?)*)")
SPDX_PART = re.compile(rb"(with[ \t(]+)?([0-9a-z]+(?:[.-][0-9a-z]+)*?)(?:-only|-or-later)?(?![.-]?[0-9a-z])")
VERSIONS = {label: versions for label, _, _, versions in FAMILIES}


def short_names(raw: bytes) -> list[tuple[int, int, int, str]]:
    """Abbreviations and SPDX identifiers in lower-cased text, as findings: priority, start, end, label."""
    out = []
    for m in SHORT.finditer(raw):
        label, version = "-".join(re.split(r"[\s_-]+", (m[1] or m[2]).decode())), (m[3] or b"").decode()
        if version in VERSIONS.get(label, ()):
            out.append((0, *m.span(), f"{label}-{version}"))
        elif m[1]:
            out.append((0, *m.span(1), label))
    for m in SPDX.finditer(raw) if b"spdx" in raw else ():
        for part in SPDX_PART.finditer(raw, *m.span(1)):
            if not part[1] and part[2] not in (b"and", b"or"):
                out.append((-1, *part.span(2), part[2].decode()))
    return out


def _rule(label: str, priority: int, keyword: str, words: str) -> Rule:
    """A rule for a phrase in either spelling of its main word."""
    words = re.sub(r"(\w*)license\b", r"\1license|\1licence", words)
    return Rule(label, priority, keyword.replace("license", "licen").encode(), re.compile(phrase(words)))


def build_rules() -> list[Rule]:
    """All rules: phrases and sentences, and each name alone and with each version."""
    rules = [_rule(*own) for own in PHRASES]
    rules += [_rule(label, len(name.split()), keyword, name) for label, keyword, name in NAMES]
    rules += [_rule(label, 2, keyword, words) for label, keyword, words in SENTENCES]
    for label, keyword, names, versions in FAMILIES:
        for name in names:
            length = len(name.split())
            rules.append(_rule(label, length, keyword, name))
            for version in versions:
                number = f"{version[0]}|v{' '.join(version.split('.'))}"
                rules.append(_rule(f"{label}-{version}", length + 2, keyword, f"{name} version|v? {number}"))
    return sorted(rules, key=lambda r: (r.keyword, -r.priority))
