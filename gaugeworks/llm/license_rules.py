"""Signatures of software, content and data licences.

Every rule reads a text as lower-case words with one space between them, so
``CC BY-NC 4.0`` is ``cc by nc 4 0``. Each licence below has hand-written
patterns for its name, for its machine-readable tag and for its address or a
sentence that only its text has. The forms in ``FORMS`` turn them into rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

# Label, keyword that every match of the name and the tag holds, name, tag, and address or telling sentence.
# "#2.0" stands for a version: "2", "2 0", "v2 0", "version 2".
LICENSES = [
    ("0bsd", "bsd", r"(?:zero clause bsd|0 clause bsd|0bsd)", r"0bsd", r"opensource org licenses?(?: license php)? 0bsd"),
    ("afl-3", "academic free", r"academic free license #3.0", None, r"licensed under the academic free license version 3 0"),
    ("agpl-1", "affero", r"affero general public license #1.0", None, r"affero org oagpl(?: html)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license #3.0", None, r"gnu affero general public license as published by the free software foundation"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl #3.0", r"agpl 3 0(?: only| or later)?", r"gnu org licenses agpl(?: 3 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license", None, None),
    ("apache-1", "apache", r"apache (?:software )?license #1.0", r"apache 1 0", None),
    ("apache-1.1", "apache", r"apache (?:software )?license #1.1", r"apache 1 1", r"apache org licenses license 1 1"),
    ("apache-2", "asl", r"asl #2.0", None, None),
    ("apache-2", "apache", r"apache(?: software)?(?: license)? #2.0", r"apache 2 0", r"apache org licenses license 2 0"),
    ("apache", "apache", r"apache (?:software )?license", None, None),
    ("artistic-1", "artistic", r"artistic license #1.0", r"artistic 1 0(?: perl| cl8)?", None),
    ("artistic-2", "artistic", r"artistic license #2.0", r"artistic 2 0", r"perlfoundation org artistic license 2 0"),
    ("blueoak-1", "blue", r"blue oak model license #1.0", r"blueoak 1 0 0", r"blueoakcouncil org license 1 0 0"),
    ("bsd-2", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd|bsd (?:2|two) clause", r"bsd 2 clause(?: patent| views)?", r"opensource org licenses?(?: license php)? bsd 2 clause"),
    ("bsd-3", "bsd", r"(?:modified|new|revised|3 clause|three clause) bsd|bsd (?:3|three) clause", r"bsd 3 clause(?: clear| lbnl)?", r"opensource org licenses?(?: license php)? bsd 3 clause"),
    ("bsd-4", "bsd", r"(?:original|old|4 clause|four clause) bsd|bsd (?:4|four) clause", r"bsd 4 clause(?: uc)?", None),
    ("bsd", "redistribution", None, None, r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd", r"bsd(?: style)? license", None, None),
    ("bsl-1", "boost", r"boost software license #1.0", None, r"boost org license 1 0(?: txt)?"),
    ("bsl-1", "bsl", None, r"bsl 1 0", None),
    ("busl-1.1", "business source", r"business source license #1.1", None, r"mariadb com bsl11"),
    ("busl-1.1", "busl", r"busl #1.1", r"busl 1 1", None),
    ("cc-by", "creative commons", r"creative commons attribution(?: #\d.\d)?(?: international| unported| generic)?", None, None),
    ("cc-by", "cc by", r"cc by(?: \d \d)?", r"cc by \d \d", None),
    ("cc-by", "creativecommons", None, None, r"creativecommons org licenses by(?: \d \d)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial", None, None),
    ("cc-by-nc", "cc by", r"cc by nc(?: \d \d)?", r"cc by nc \d \d", None),
    ("cc-by-nc", "creativecommons", None, None, r"creativecommons org licenses by nc(?: \d \d)?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?", None, None),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: \d \d)?", r"cc by nc nd \d \d", None),
    ("cc-by-nc-nd", "creativecommons", None, None, r"creativecommons org licenses by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike", None, None),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: \d \d)?", r"cc by nc sa \d \d", None),
    ("cc-by-nc-sa", "creativecommons", None, None, r"creativecommons org licenses by nc sa(?: \d \d)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?", None, None),
    ("cc-by-nd", "cc by", r"cc by nd(?: \d \d)?", r"cc by nd \d \d", None),
    ("cc-by-nd", "creativecommons", None, None, r"creativecommons org licenses by nd(?: \d \d)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike", None, None),
    ("cc-by-sa", "cc by", r"cc by sa(?: \d \d)?", r"cc by sa \d \d", None),
    ("cc-by-sa", "creativecommons", None, None, r"creativecommons org licenses by sa(?: \d \d)?"),
    ("cc0-1", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0", None),
    ("cc0-1", "creative commons", r"creative commons (?:zero|public domain dedication)", None, None),
    ("cc0-1", "creativecommons", None, None, r"creativecommons org publicdomain zero 1 0"),
    ("cddl-1", "common development", r"common development and distribution license(?: #1.0)?", None, None),
    ("cddl-1", "cddl", r"cddl(?: #1.0)?", r"cddl 1 0", r"opensource org licenses cddl(?: 1 0| 1 0 php)?"),
    ("cddl-1.1", "cddl", r"cddl #1.1", r"cddl 1 1", None),
    ("cdla-permissive-2", "community data", r"community data license agreement permissive #2.0", None, r"cdla dev permissive 2 0"),
    ("cdla-sharing-1", "community data", r"community data license agreement sharing #1.0", None, r"cdla dev sharing 1 0"),
    ("cecill-2.1", "cecill", r"cecill(?: license)? #2.1", r"cecill 2 1", r"cecill info licences licence cecill v2 1(?: en| fr)?"),
    ("cecill-b", "cecill", r"cecill b", r"cecill b", None),
    ("cecill-c", "cecill", r"cecill c", r"cecill c", None),
    ("cpl-1", "common public", r"common public license(?: #1.0)?", None, None),
    ("ecl-2", "educational", r"educational community license #2.0", None, r"opensource org licenses ecl 2 0"),
    ("epl-1", "eclipse", r"eclipse public license #1.0", None, r"eclipse org legal epl v10(?: html)?"),
    ("epl-2", "eclipse", r"eclipse public license #2.0", None, r"eclipse org legal epl 2 0"),
    ("epl-1", "epl", r"epl #1.0", r"epl 1 0", None),
    ("epl-2", "epl", r"epl #2.0", r"epl 2 0", None),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: #1.2)?", None, None),
    ("eupl-1.2", "eupl", r"eupl(?: #1.2)?", r"eupl 1 2", r"joinup ec europa eu (?:\w+ )*eupl"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation license(?: #1.[23])?", None, r"gnu free documentation license version 1 [23] or any later version"),
    ("gfdl-1.3", "gfdl", r"gfdl(?: #1.[23])?", r"gfdl 1 [23](?: only| or later)?", None),
    ("gpl-1", "gpl", r"(?:gnu )?gpl #1.0", r"gpl 1 0(?: only| or later)?", None),
    ("gpl-2", "gpl", r"(?:gnu )?gpl #2.0", r"gpl 2 0(?: only| or later)?", r"gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl #3.0", r"gpl 3 0(?: only| or later)?", r"gnu org licenses gpl 3 0"),
    ("gpl-2", "general public", r"(?:gnu )?general public license #2.0", None, r"free software foundation either version 2 of the license"),
    ("gpl-3", "general public", r"(?:gnu )?general public license #3.0", None, r"free software foundation either version 3 of the license"),
    ("gpl", "general public", r"(?:gnu )?general public license", None, None),
    ("gpl", "gpl", r"gnu gpl", None, r"gnu org licenses gpl"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", None, None),
    ("isc", "isc", r"isc license", r"isc", r"opensource org licenses?(?: license php)? isc"),
    ("isc", "permission to use", None, None, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl-2", "lesser", r"(?:gnu )?lesser general public license #2.0", None, None),
    ("lgpl-2", "library general", r"(?:gnu )?library general public license(?: #2.0)?", None, None),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license #2.1", None, None),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license #3.0", None, None),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license", None, None),
    ("lgpl-2", "lgpl", r"(?:gnu )?lgpl #2.0", r"lgpl 2 0(?: only| or later)?", None),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl #2.1", r"lgpl 2 1(?: only| or later)?", r"gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl #3.0", r"lgpl 3 0(?: only| or later)?", r"gnu org licenses lgpl 3 0"),
    ("lppl-1.3", "latex project", r"latex project public license(?: #1.3)?c?", None, r"latex project org lppl"),
    ("mit", "expat", r"expat licen[cs]e", None, None),
    ("mit", "mit", r"mit(?: x11)? licen[cs]e", r"mit", r"opensource org licenses?(?: license php)? mit"),
    ("mit", "permission is hereby", None, None, r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit-0", "mit", r"mit no attribution", r"mit 0", None),
    ("mpl-1.1", "mozilla", r"mozilla public license #1.1", None, r"mozilla org mpl 1 1"),
    ("mpl-2", "mozilla", r"mozilla public license #2.0", None, r"mozilla org mpl 2 0"),
    ("mpl-2", "mpl", r"mpl #2.0", r"mpl 2 0(?: no copyleft exception)?", None),
    ("ms-pl", "microsoft public", r"microsoft public license", None, None),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license", None, None),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source license)?", r"ncsa", None),
    ("odbl-1", "open database", r"open (?:data commons open )?database license(?: #1.0)?", None, None),
    ("odbl-1", "odbl", r"odbl(?: #1.0)?", r"odbl 1 0", r"opendatacommons org licenses odbl(?: 1 0)?"),
    ("odc-by-1", "open data commons", r"open data commons attribution license(?: #1.0)?", None, None),
    ("odc-by-1", "opendatacommons", None, None, r"opendatacommons org licenses by(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: #1.1)?", None, r"scripts sil org ofl"),
    ("ofl-1.1", "ofl", r"ofl #1.1", r"ofl 1 1", None),
    ("ogl-uk-3", "open government", r"open government licen[cs]e(?: #3.0)?", None, r"nationalarchives gov uk doc open government licence version 3"),
    ("openrail", "rail", r"(?:creativeml |bigscience |bigcode )?open ?rail(?: m)?", None, None),
    ("osl-3", "open software", r"open software license #3.0", None, r"opensource org licenses osl 3 0"),
    ("php-3", "php", r"php license #3.0[01]?", r"php 3 0[01]?", r"php net license 3 01(?: txt)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql", r"postgresql org about licence"),
    ("proprietary", "all rights", r"all rights reserved", None, None),
    ("psf-2", "python software", r"python software foundation license(?: #2.0)?", None, r"python org psf license"),
    ("public-domain", "public domain", None, None, r"(?:released|dedicated|placed|is) (?:in|in to|into|to) the public domain"),
    ("ruby", "ruby", r"ruby license", r"ruby", None),
    ("sspl-1", "server side", r"server side public license(?: #1.0)?", None, r"mongodb com licensing server side public license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense", r"unlicense org"),
    ("upl-1", "universal permissive", r"universal permissive license(?: #1.0)?", None, None),
    ("vim", "vim", r"vim license", r"vim", None),
    ("w3c", "w3c", r"w3c software(?: notice and)?(?: and document)? license", r"w3c(?: 20150513)?", r"w3 org consortium legal"),
    ("wtfpl", "wtfpl", r"wtfpl(?: #2.0)?", r"wtfpl", r"wtfpl net"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib", r"opensource org licenses?(?: license php)? zlib"),
    ("zpl-2.1", "zope", r"zope public license(?: #2.1)?", None, None),
]

# How a licence shows itself, strongest first: form, words before the pattern, place of the pattern, confidence.
GRANT = r"(?:licen[cs]ed|released|distributed|published|provided|available|shared|used|copied|redistributed) (?:\w+ )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
FORMS = [("tag", r"spdx license identifier ", 3, 1.0), ("text", r"", 4, 0.95), ("grant", GRANT, 2, 0.9), ("name", r"", 2, 0.6)]


@dataclass(frozen=True)
class Rule:
    label: str
    form: str
    priority: int
    confidence: float
    keyword: bytes
    pattern: re.Pattern


def _version(m: re.Match) -> str:
    major, minor = m[1], m[2]
    return rf"(?: licen[cs]e)?(?: version| v)? v?{major}" + (r"(?: 0)?" if minor == "0" else f" {minor}")


@cache
def rules() -> list[Rule]:
    """All rules in order of priority; within one form, in the order of the table."""
    made = []
    for priority, (form, before, place, confidence) in enumerate(FORMS, 1):
        for row in LICENSES:
            if row[place]:
                body = re.sub(r" #(\\d|\d)\.(\\d|\d\[\d+\]|\[\d+\]|\d)", _version, row[place])
                # An address or sentence is its own keyword, as far as it is plain text.
                keyword = place == 4 and re.match(r"(?:[a-z0-9 ](?!\?))*", body)[0] or row[1]
                made.append(Rule(row[0], form, priority, confidence, keyword.encode(), re.compile(f" {before}(?:{body})(?= )".encode())))
    return made
