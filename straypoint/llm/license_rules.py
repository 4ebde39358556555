"""Licence detection rules: titles, abbreviations, URLs and distinctive licence text.

Patterns match whole words in normalized text (lowercase, single spaces, no punctuation), so
"Apache-2.0" is matched as ``apache 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A regex-based licence detection rule.

    Attributes:
        keywords: space-separated words that every match of ``pattern`` must contain.
        priority: resolves overlapping matches; the higher value takes precedence.
        confidence: how strongly a match indicates that the text is under this licence, from 0 to 1.
    """

    name: str
    label: str
    keywords: str
    pattern: str
    priority: int
    confidence: float


def _build_rules(
    category: str, priority: int, confidence: float, *specs: tuple[str, str, str]
) -> list[Rule]:
    return [
        Rule(f"{category}:{spec[0]}", *spec, priority, confidence) for spec in specs
    ]


LIC = "licen[cs]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
ANY_VERSION = rf"(?: {VERSION_PREFIX}\d(?: \d)?)?"
GPL = f"general public {LIC}"
PL = f"public {LIC}"
FSF = "(?: as published by the free software foundation)?(?: either)?"
OR_LATER = (
    f"(?: 0)?(?: of the {LIC})? or (?:at your option )?(?:any )?later(?: version)?"
)
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
CC_ORG = "creativecommons org licenses"
OSI = "opensource org licenses?"
# Matches up to ten words, such as an author's name.
GAP = r"(?: \S+){0,10}?"
HOLDERS = f"{GAP}(?: nor{GAP})?"

# Phrases from licence texts and their standard header notices.
LICENSE_TEXT_RULES = _build_rules(
    "wording",
    60,
    0.98,
    (
        "0bsd",
        "fee granted",
        "any purpose with or without fee is hereby granted the software",
    ),
    (
        "agpl-3.0-or-later",
        "affero later",
        f"(?:gnu )?affero {GPL}{FSF} {VERSION_PREFIX}3{OR_LATER}",
    ),
    (
        "apache-2.0",
        "apache asf",
        "licensed to the apache software foundation asf under one",
    ),
    ("artistic", "perl terms itself", r"under the same terms as perl(?: \d)? itself"),
    ("beerware", "beer return", "you can buy me a beer in return"),
    ("blessing", "blessing notice", "in place of a legal notice here is a blessing"),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "neither endorse",
        f"neither the names? of{HOLDERS} may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features",
    ),
    (
        "bsl-1.0",
        "organization obtaining",
        "to any person or organization obtaining a copy",
    ),
    ("fsfap", "royalty medium", "are permitted in any medium without royalty provided"),
    (
        "gfdl",
        "invariant sections",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    ("gpl-2.0-or-later", "gnu later", f"gnu {GPL}{FSF} {VERSION_PREFIX}2{OR_LATER}"),
    ("gpl-3.0-or-later", "gnu later", f"gnu {GPL}{FSF} {VERSION_PREFIX}3{OR_LATER}"),
    (
        "hpnd",
        "sell documentation",
        "distribute and sell this software and its documentation",
    ),
    (
        "isc",
        "purpose fee granted",
        "any purpose with or without fee is hereby granted provided",
    ),
    ("json", "good evil software", "the software shall be used for good not evil"),
    (
        "lgpl-2.1-or-later",
        "lesser later",
        f"(?:gnu )?lesser {GPL}{FSF} {VERSION_PREFIX}2 1{OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser later",
        f"(?:gnu )?lesser {GPL}{FSF} {VERSION_PREFIX}3{OR_LATER}",
    ),
    (
        "mit",
        "hereby obtaining",
        "is hereby granted free of charge to any person obtaining",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    (
        "openssl",
        "openssl developed",
        "includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "agreement fee",
        "without fee and without a written agreement is hereby",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("x11", "consortium name", "the name of the x consortium shall not be used"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

URL_RULES = _build_rules(
    "address",
    50,
    0.95,
    ("agpl", "gnu agpl", r"gnu org licenses agpl(?: \d \d)?"),
    ("apache-2.0", "apache licenses", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource bsd", f"{OSI} bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", f"{OSI} bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("cc-by", "creativecommons", rf"{CC_ORG} by \d \d"),
    ("cc-by-nc", "creativecommons", rf"{CC_ORG} by nc \d \d"),
    ("cc-by-nc-nd", "creativecommons", rf"{CC_ORG} by (?:nc nd|nd nc) \d \d"),
    ("cc-by-nc-sa", "creativecommons", rf"{CC_ORG} by nc sa \d \d"),
    ("cc-by-nd", "creativecommons", rf"{CC_ORG} by nd \d \d"),
    ("cc-by-sa", "creativecommons", rf"{CC_ORG} by sa \d \d"),
    ("cc-pdm", "publicdomain mark", "creativecommons org publicdomain mark"),
    ("cc0", "publicdomain zero", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse v10", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gnu gpl", "gnu org (?:licenses|copyleft)(?: old licenses)? gpl"),
    ("lgpl", "gnu lgpl", "gnu org (?:licenses|copyleft)(?: old licenses)? lgpl"),
    ("lppl", "latex lppl", "latex project org lppl"),
    ("mit", "opensource mit", f"{OSI} mit(?: license)?"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil ofl", "scripts sil org ofl"),
    ("pddl", "opendatacommons pddl", "opendatacommons org licenses pddl"),
    ("unlicense", "unlicense org", "unlicense org"),
)

# Titles that specify a licence version or variant.
VERSIONED_TITLE_RULES = _build_rules(
    "edition",
    40,
    0.9,
    ("afl-3.0", "academic free", f"academic free {LIC} (?:afl )?{VERSION_PREFIX}3 0"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero {GPL}{FSF} {VERSION_PREFIX}3(?: 0)?"),
    ("apache-1.1", "apache", f"apache (?:software )?(?:{LIC} )?{VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:(?:software )?{LIC} {VERSION_PREFIX}2(?: 0)?|{VERSION_PREFIX}2 0(?: {LIC})?)",
    ),
    ("apsl-2.0", "apple source", f"apple public source {LIC} {VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{LIC} )?{VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{LIC} )?{VERSION_PREFIX}2 0"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd"),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:(?:3|three) clause|new|revised) bsd",
    ),
    ("bsd-3-clause-clear", "bsd clear", f"bsd 3 clause clear|clear bsd {LIC}"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd"),
    ("cc-by-nc", "commons attribution", f"{CC} {NC}{ANY_VERSION}"),
    ("cc-by-nc-nd", "commons attribution", f"{CC} {NC} {ND}{ANY_VERSION}"),
    ("cc-by-nc-sa", "commons attribution", f"{CC} {NC} {SA}{ANY_VERSION}"),
    ("cc-by-nd", "commons attribution", f"{CC} {ND}{ANY_VERSION}"),
    ("cc-by-sa", "commons attribution", f"{CC} {SA}{ANY_VERSION}"),
    (
        "cddl-1.0",
        "development distribution",
        f"common development and distribution {LIC} {VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "development distribution",
        f"common development and distribution {LIC} {VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LIC} agreement) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:cdla|community data {LIC} agreement) sharing"),
    ("cecill-b", "cecill b", "cecill b"),
    ("cecill-c", "cecill c", "cecill c"),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {LIC} {VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {LIC} {VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse {PL} {VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse {PL} {VERSION_PREFIX}2 0"),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX}1 2"),
    (
        "gfdl-1.2",
        "gnu documentation",
        f"gnu free documentation {LIC} {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "gnu documentation",
        f"gnu free documentation {LIC} {VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "gnu general", f"gnu {GPL}{FSF} {VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "gnu general", f"gnu {GPL}{FSF} {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gnu general", f"gnu {GPL}{FSF} {VERSION_PREFIX}3(?: 0)?"),
    (
        "lgpl-2.0",
        "library general",
        f"(?:gnu )?library {GPL}{FSF} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("lgpl-2.1", "lesser general", f"(?:gnu )?lesser {GPL}{FSF} {VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser general",
        f"(?:gnu )?lesser {GPL}{FSF} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla {PL} {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {PL} {VERSION_PREFIX}2 0"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LIC}) {VERSION_PREFIX}2",
    ),
    ("ofl-1.1", "font open", f"(?:sil )?open font {LIC} {VERSION_PREFIX}1 1"),
    (
        "ogl-uk-3.0",
        "government licence",
        f"open government licence {VERSION_PREFIX}3 0",
    ),
    ("osl-3.0", "open software", f"open software {LIC} (?:osl )?{VERSION_PREFIX}3 0"),
    (
        "php-3.01",
        "php 01",
        f"php {LIC} {VERSION_PREFIX}3 01|{VERSION_PREFIX}3 01 of the php {LIC}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-shield", "polyform shield", "polyform shield"),
    ("polyform-small-business", "polyform business", "polyform small business"),
    ("zpl-2.1", "zope", f"zope {PL} (?:zpl )?{VERSION_PREFIX}2 1"),
)

# Short identifiers with a version or variant, as used in package metadata and image captions.
TAG_RULES = _build_rules(
    "tag",
    30,
    0.85,
    ("afl-3.0", "afl", f"afl {VERSION_PREFIX}3 0"),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)?(?: only)?"),
    ("agpl-3.0-or-later", "agpl later", f"agpl {VERSION_PREFIX}3{OR_LATER}"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by-nc", "cc nc", f"cc by nc{ANY_VERSION}"),
    ("cc-by-nc-nd", "cc nc nd", f"cc by nc nd{ANY_VERSION}"),
    ("cc-by-nc-sa", "cc nc sa", f"cc by nc sa{ANY_VERSION}"),
    ("cc-by-nd", "cc nd", f"cc by nd{ANY_VERSION}"),
    ("cc-by-sa", "cc sa", f"cc by sa{ANY_VERSION}"),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    ("epl-1.0", "epl", f"epl {VERSION_PREFIX}1 0"),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0"),
    ("gpl-2.0", "gpl", f"gpl {VERSION_PREFIX}2(?: 0)?(?: only)?"),
    ("gpl-2.0-or-later", "gpl later", f"gpl {VERSION_PREFIX}2{OR_LATER}"),
    ("gpl-3.0", "gpl", f"gpl {VERSION_PREFIX}3(?: 0)?(?: only)?"),
    ("gpl-3.0-or-later", "gpl later", f"gpl {VERSION_PREFIX}3{OR_LATER}"),
    ("isc", "isc license", "license (?:identifier )?isc"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1(?: only)?"),
    ("lgpl-2.1-or-later", "lgpl later", f"lgpl {VERSION_PREFIX}2 1{OR_LATER}"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)?(?: only)?"),
    ("lgpl-3.0-or-later", "lgpl later", f"lgpl {VERSION_PREFIX}3{OR_LATER}"),
    ("mit", "spdx mit", "spdx license identifier mit"),
    ("mit-0", "spdx mit", "spdx license identifier mit 0"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2 0"),
    ("ms-pl", "spdx ms", "spdx license identifier ms pl"),
    ("ofl-1.1", "ofl", f"ofl {VERSION_PREFIX}1 1"),
    ("osl-3.0", "osl", f"osl {VERSION_PREFIX}3 0"),
    ("psf", "spdx identifier", "spdx license identifier (?:psf|python) 2 0"),
    ("upl-1.0", "upl", f"upl {VERSION_PREFIX}1 0"),
    ("zlib", "spdx zlib", "spdx license identifier zlib"),
)

# The four most common licence titles.
COMMON_TITLE_RULES = _build_rules(
    "common",
    20,
    0.8,
    ("apache", "apache license", "apache license"),
    ("cc-by", "cc by", "cc by"),
    ("gpl", "gnu license", "gnu general public license"),
    ("mit", "mit license", "mit license"),
)

TITLE_RULES = _build_rules(
    "title",
    20,
    0.8,
    ("0bsd", "bsd zero", "bsd zero clause|zero clause bsd"),
    ("afl", "academic free", f"academic free {LIC}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{GPL}|gpl)"),
    ("apache", "apache", f"apache (?:licence|software {LIC})"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {LIC}"),
    ("beerware", "beer ware", f"beer ware {LIC}"),
    ("blueoak", "blue oak", f"blue oak model {LIC}"),
    ("bsd", "bsd", f"bsd (?:style )?{LIC}d?"),
    ("bsl-1.0", "boost software", f"boost software {LIC}"),
    ("busl", "business source", f"business source {LIC}"),
    ("cal", "cryptographic autonomy", f"cryptographic autonomy {LIC}"),
    ("cc-by", "commons attribution", f"{CC}{ANY_VERSION}"),
    ("cc-pdm", "domain mark", "public domain mark"),
    ("cc0", "commons zero", "creative commons zero"),
    ("cddl", "development distribution", f"common development and distribution {LIC}"),
    ("classpath-exception", "classpath exception", "classpath exception"),
    ("commons-clause", "commons clause", f"commons clause {LIC} condition"),
    ("cpal", "common attribution", f"common public attribution {LIC}"),
    ("cpl", "common public", f"common {PL}"),
    ("cpol", "code project open", f"code project open {LIC}"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("edl", "eclipse distribution", f"eclipse distribution {LIC}"),
    ("efl", "eiffel forum", f"eiffel forum {LIC}"),
    ("epl", "eclipse public", f"eclipse {PL}"),
    ("erlpl", "erlang public", f"erlang {PL}"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("eupl", "european union public", f"european union {PL}"),
    ("fal", "free art", f"free art {LIC}"),
    ("fsl", "functional source", f"functional source {LIC}"),
    ("ftl", "freetype", f"freetype (?:project )?{LIC}"),
    ("gcc-exception", "gcc exception", "gcc runtime library exception"),
    ("gfdl", "gnu documentation", f"gnu free documentation {LIC}"),
    ("gpl", "gnu public", f"gnu (?:general public licence|{PL})"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{LIC}"),
    ("hippocratic", "hippocratic", f"hippocratic {LIC}"),
    ("ipl", "ibm public", f"ibm {PL}"),
    ("isc", "isc", f"isc {LIC}d?"),
    ("lgpl", "general public", f"(?:gnu )?(?:lesser|library) {GPL}"),
    ("llvm-exception", "llvm with", "with llvm exceptions?"),
    ("lpl", "lucent", f"lucent {PL}"),
    ("lppl", "latex project", f"latex project {PL}"),
    ("mit", "mit licence", "mit licence"),
    ("mpl", "mozilla public", f"mozilla {PL}"),
    ("ms-pl", "microsoft public", f"microsoft {PL}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {LIC}"),
    ("nasa", "nasa agreement", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa open source {LIC}"),
    ("nlod", "norwegian government", f"norwegian {LIC} for open government data"),
    ("npl", "netscape public", f"netscape {PL}"),
    ("odbl", "open database", f"open database {LIC}"),
    ("odc-by", "data commons attribution", "open data commons attribution"),
    ("ofl", "open font", f"(?:sil )?open font {LIC}"),
    ("ogl", "open government", f"open government {LIC}"),
    ("oldap", "openldap", f"openldap {PL}"),
    ("open-game", "open game", f"open game {LIC}"),
    ("opl", "open publication", f"open publication {LIC}"),
    ("osl", "open software", f"open software {LIC}"),
    ("pddl", "domain dedication", f"public domain dedication (?:and )?{LIC}"),
    ("postgresql", "postgresql", f"postgresql {LIC}"),
    ("psf", "python foundation", f"python software foundation {LIC}"),
    ("qpl", "q public", f"q {PL}"),
    ("rpl", "reciprocal public", f"reciprocal {PL}"),
    ("ruby", "ruby", f"ruby (?:s )?{LIC}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LIC}"),
    ("spl", "sun public", f"sun {PL}"),
    ("sspl", "server side public", f"server side {PL}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LIC}"),
    ("upl", "universal permissive", f"universal permissive {LIC}"),
    ("vim", "vim", f"vim {LIC}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{LIC}",
    ),
    ("x11", "x11", f"x11 {LIC}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LIC}"),
)

ABBREVIATION_RULES = _build_rules(
    "short",
    15,
    0.6,
    ("0bsd", "0bsd", "0bsd"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cecill", "cecill", f"cecill{ANY_VERSION}"),
    ("gfdl", "gfdl", f"gfdl{ANY_VERSION}"),
    ("gpl", "gpl", f"gnu gpl|under (?:the )?gpl|gpl {LIC}d?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-2.0-or-later", "gplv2 later", f"(?:gnu )?gplv2{OR_LATER}"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-3.0-or-later", "gplv3 later", f"(?:gnu )?gplv3{OR_LATER}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("mit", "mit licensed", "mit licensed|licensed under (?:the )?mit"),
    ("odbl", "odbl", f"odbl{ANY_VERSION}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("sspl", "sspl", f"sspl{ANY_VERSION}"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtfpl", f"wtfpl{ANY_VERSION}"),
)

# Rights notices that do not name a licence.
NOTICE_RULES = [
    *_build_rules(
        "notice",
        10,
        0.5,
        ("all-rights-reserved", "rights reserved", "all rights reserved"),
        ("confidential", "confidential proprietary", "confidential and proprietary"),
        ("crown-copyright", "crown copyright", "crown copyright"),
        ("eula", "end user agreement", f"end user {LIC} agreement"),
        (
            "no-reproduction",
            "part reproduced",
            f"no part of this{GAP} may be reproduced",
        ),
        (
            "no-text-mining",
            "mining text",
            f"text and data mining{GAP} (?:prohibited|reserved)",
        ),
        (
            "non-commercial",
            "for only",
            f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
        ),
        (
            "public-domain",
            "public domain",
            "(?:released|placed|is) in(?:to)? the public domain",
        ),
        (
            "research-only",
            "research only",
            "for (?:academic )?research (?:use|purposes) only",
        ),
        ("some-rights-reserved", "rights reserved", "some rights reserved"),
        (
            "us-government",
            "work government",
            "a work of the (?:united states|u ?s) government",
        ),
    ),
    *_build_rules(
        "de", 10, 0.5, ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten")
    ),
    *_build_rules(
        "es",
        10,
        0.5,
        ("all-rights-reserved", "reservados", "todos los derechos reservados"),
    ),
    *_build_rules(
        "fr", 10, 0.5, ("all-rights-reserved", "droits", r"tous droits r\S+serv\S+s")
    ),
    *_build_rules(
        "it", 10, 0.5, ("all-rights-reserved", "riservati", "tutti i diritti riservati")
    ),
    *_build_rules(
        "nl",
        10,
        0.5,
        ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ),
    *_build_rules(
        "pt",
        10,
        0.5,
        ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ),
    *_build_rules(
        "year",
        5,
        0.3,
        ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ),
]

RULES = (
    *LICENSE_TEXT_RULES,
    *URL_RULES,
    *VERSIONED_TITLE_RULES,
    *TAG_RULES,
    *COMMON_TITLE_RULES,
    *TITLE_RULES,
    *ABBREVIATION_RULES,
    *NOTICE_RULES,
)
