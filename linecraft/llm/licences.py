"""Licences named or quoted in documents, recognised sentence by sentence.

A text is read as words and sentence ends, so that line breaks, comment marks and the punctuation inside a sentence play
no part. Known sentences of licence texts are looked up; permission notices of the GNU licences and notices that name a
licence ("licensed under", "License:") are read with their version. The identifiers found in a document, in order, are
then matched against licence rules, the most specific first: a rule is an ordered list of identifiers, and what one rule
has used no later rule sees. A notice left over stands for the licence it names, any other sentence for an unknown one.

Licences are named as in the SPDX list; one named without its version is given by its family, such as ``GPL``.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linecraft.llm.columns import field, text_chunks

#: Comment words that start a line, words, ends of sentences, a plus after a version, and the sign after a label.
TOKEN = re.compile(r"""(?P<comment>^[ \t]*(?:dnl|rem)\b)|(?P<word>[^\W_]+)|(?P<later>(?<=\d)\+)
    |(?P<end>(?<!\bv)(?<!\bver)[.!?](?=\s|$)|\n[^\S\n]*\n)|(?P<label>(?:(?<=\w)|(?<=\w["'*]))[ ]?[:=])""",
                   re.IGNORECASE | re.MULTILINE | re.VERBOSE)
AS_WORDS = {"later": "or later", "end": ".", "label": ":"}

#: Identifier of each known sentence, by its words in lower case.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-condition",
    "apache license version 2 0 january 2004": "Apache-2.0",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this program is free software": "gnu-free",
    "this library is free software": "gnu-free",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd-advertising",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted .": "0BSD",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "Zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "BSL-1.0",
    "this is free and unencumbered software released into the public domain": "Unlicense",
    "waived all copyright and related or neighboring rights to": "CC0-1.0",
    "affirmer hereby overtly fully permanently irrevocably and unconditionally waives": "CC0-1.0",
}
#: The one known sentence that holds a name.
ENDORSE = re.compile(r"(?<= )(?:neither )?the names? of [^.]{1,300}? be used to endorse or promote products derived from "
                     r"this software without (?:specific )?prior written permission ")

#: Words that name each family of licences.
FAMILIES = {
    "AGPL": "(?:gnu )?(?:agpl|affero (?:general public licen[sc]e|gpl))",
    "LGPL": "(?:gnu )?(?:lgpl|(?:lesser|library) (?:general public licen[sc]e|gpl))",
    "GPL": "(?:gnu )?(?:gpl|general public licen[sc]e)",
    "Apache": r"apache(?: software| public)? licen[sc]e|apache(?= ?(?:v|version )?[12]\b)",
    "MPL": "mpl|mozilla public licen[sc]e",
    "EPL": "epl|eclipse public licen[sc]e",
    "BSL": "boost(?: software)? licen[sc]e|bsl(?= 1 0)",
    "OFL": "ofl|(?:sil )?open font licen[sc]e",
    "CC0": "cc0|creative commons (?:zero|cc0)",
    "CC": "(?:cc|creative commons) (?:by|attribution)(?: (?:nc|non ?commercial|sa|share ?alike|nd|no ?deriv(?:ative)?s))*",
    "BSD": "(?:(?:(?:[234]|two|three|four) clause|new|modified|revised|simplified|original) )?bsd(?: licen[sc]e)?"
           "(?: (?:[234]|two|three|four) clause)?",
    "MIT": "(?:mit|expat)(?: x11| expat)?",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
}
WITHOUT_VERSION = {"MIT": "MIT", "ISC": "ISC", "Zlib": "Zlib", "Unlicense": "Unlicense", "CC0": "CC0-1.0"}
BSD_CLAUSES = {"2": "2 two simplified", "3": "3 three new modified revised", "4": "4 four original"}
LATER = "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
NAME = re.compile(
    rf"(?:version (?P<before>\d(?: \d)?)(?P<later_before> {LATER})? of the )?"
    rf"(?:{'|'.join(f'(?P<{name}>{words})' for name, words in FAMILIES.items())})"
    r"(?: licen[sc]e)?(?: (?:[al]?gpl|mpl|epl|ofl))?(?: ?(?:v|version |ver |v )?(?P<after>\d(?: \d)?)(?= ))?"
    rf"(?: (?:international|universal|unported))?(?: licen[sc]e)?(?:(?P<later> {LATER})|(?P<only> only))?(?= )")
#: What stands before the name of a licence: a label, or a verb that is not denied.
NOTICE = re.compile(
    r"(?<= )(?:licen[sc]es?(?: identifier| expression)? :(?: osi approved :)?"
    r"|(?:(?:this|the) (?:\w+ ){1,4}?(?:is|are) (?:\w+ )?)?(?<! not )(?<! never )(?<! t )(?<! not be )(?<!cannot be )"
    r"(?<! no longer )(?<! with a work )(?:(?:licen[sc]ed|released|distributed|redistributed|available|published|provided"
    r"|offered|shared|usable|licen[sc]es(?= this| the| it))(?: \w+){0,5}? under|(?:covered|governed|bound) by|subject to))"
    r"(?: (?:the|a|an|terms|conditions|and|of|this|either|both|any|one|your|choice|following|licen[sc]es?|:)(?= )){0,12} ")
ANOTHER = re.compile(r"(?: (?:and|or|the|either|terms|of|also|under)(?= )){1,6} ")
#: The notice and the title of the GNU licences' own texts.
GNU = re.compile(
    r"(?<= )(?:you can redistribute it and or modify it under the terms of the )?gnu (?P<kind>affero |lesser |library |)"
    r"general public license(?: version (?P<first>\d(?: \d)?)(?P<only> only)?)?"
    r"(?: \d{1,2} [a-z]+ \d{4}| as published by the free software foundation)"
    rf"(?: either)?(?: version (?P<second>\d(?: \d)?)(?: of the license)?)?(?P<later> {LATER})?(?= )")
GNU_KINDS = {"": "GPL", "lesser ": "LGPL", "library ": "LGPL", "affero ": "AGPL"}

#: Licence and the sentences that state it, in order.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("Apache-2.0", "apache-compliance", "apache-copy")),
    *((name, ("gnu-free", name)) for name in (
        f"{family}-{version}{which}" for family in ("GPL", "LGPL", "AGPL") for version in ("1.0", "2.0", "2.1", "3.0")
        for which in ("-or-later", "-only", ""))),
)
#: Sentences that name no licence by themselves.
PARTS = {part for _, rule in RULES for part in rule} - {licence for licence, _ in RULES}
#: A text without any of these has no known sentence and names no licence.
HINTS = ("licen", "permission", "redistribut", "free software", "copyright", "unencumbered", "gpl", "bsd", "apache", "mpl",
         "mozilla", "creative", "cc by", "cc-by", "cc0", "under mit", "under the mit", "under isc", "zlib", "expat")


def _versioned(family: str, version: str | None, later: str | None, only: str | None) -> str:
    if not version:
        return family
    number = version.replace(" ", ".") if " " in version else f"{version}.0"
    return f"{family}-{number}" + ("-or-later" if later else "-only" if only else "")


def licence_name(found: re.Match) -> str:
    """The licence that a match of ``NAME`` names."""
    family = next(f for f in FAMILIES if found[f])
    words = found[family].split()
    if family in WITHOUT_VERSION:
        return WITHOUT_VERSION[family]
    if family == "BSD":
        return next((f"BSD-{n}-Clause" for n, said in BSD_CLAUSES.items() if set(said.split()) & set(words)), "BSD")
    if family == "CC":
        rest = "".join(words[2 if words[0] == "cc" else 3:])
        family = "CC-BY" + "".join(f"-{short}" for short, long in (("NC", "nc|non"), ("SA", "sa|share"), ("ND", "nd|noder"))
                                   if re.search(long, rest))
    gnu = family.endswith("GPL")
    return _versioned(family, found["before"] or found["after"], gnu and (found["later_before"] or found["later"]),
                      gnu and found["only"])


def sentence_ids(text: str) -> list[tuple[str, int]]:
    """(identifier, start) of each known sentence and notice, in order."""
    lower = text.lower()
    if not any(hint in lower for hint in HINTS):
        return []
    starts, places, words, at = [], [], [], 1
    for m in TOKEN.finditer(text):
        if m.lastgroup != "comment":
            word = AS_WORDS.get(m.lastgroup) or m[0].lower()
            starts.append(m.start())
            places.append(at)
            words.append(word)
            at += len(word) + 1
    line = f" {' '.join(words)} "
    found = {}
    for sentence, name in SENTENCES.items():
        at = line.find(f" {sentence} ")
        while at >= 0:
            found[at + 1] = name
            at = line.find(f" {sentence} ", at + 1)
    found |= {m.start(): "bsd-endorse" for m in ENDORSE.finditer(line)}
    taken = []
    for m in GNU.finditer(line):
        found[m.start()] = _versioned(GNU_KINDS[m["kind"]], m["second"] or m["first"], m["later"], m["only"])
        taken.append(m.span())
    for m in NOTICE.finditer(line):
        start, name = m.start(), NAME.match(line, m.end())
        while name:
            if not any(a <= name.start() < b for a, b in taken):
                found[start] = licence_name(name)
            more = ANOTHER.match(line, name.end())
            name = more and NAME.match(line, more.end())
            start = name and name.start()
    return [(name, starts[bisect_right(places, at) - 1]) for at, name in sorted(found.items())]


def match_rules(ids: list[tuple[str, int]]) -> list[tuple[str, int, int]]:
    """(licence, start of its first sentence, sentences) for each rule matched, each sentence used once."""
    left, found = list(ids), []
    for licence, rule in RULES:
        while len(left) >= len(rule):
            places, at = [], 0
            for part in rule:
                at = next((i for i in range(at, len(left)) if left[i][0] == part), None)
                if at is None:
                    break
                places.append(at)
                at += 1
            if len(places) < len(rule):
                break
            found.append((licence, left[places[0]][1], len(rule)))
            taken = set(places)
            left = [x for i, x in enumerate(left) if i not in taken]
    alone = (("unknown" if name in PARTS else name, start, 1) for name, start in left)
    return sorted([*found, *alone], key=lambda r: r[1])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence statement: the id, ``licence``, ``start`` (character of the text) and ``sentences``.

    Documents without one have no row, null and empty texts included. Repeated rows repeat their findings; an empty
    table gives an empty result; other columns are not read.
    """
    names = [id_col, "licence", "start", "sentences"]
    schema = T.StructType([field(docs, id_col), T.StructField("licence", T.StringType()),
                           T.StructField("start", T.LongType()), T.StructField("sentences", T.LongType())])

    def run(batches):
        for part, texts in text_chunks(batches):
            rows = [(key, *r) for key, text in zip(part.column(0).to_pylist(), texts) for r in match_rules(sentence_ids(text))]
            columns = list(zip(*rows)) or [[]] * 4
            types = [part.column(0).type, pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
