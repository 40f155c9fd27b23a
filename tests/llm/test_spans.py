"""Personal data and licences in texts. All persons, numbers and addresses are made up."""
import random
import re
import textwrap

from linecraft.llm import licences
from linecraft.llm import personal_data as pd
from tests.llm.rows import ODD_TEXTS, documents

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += sum(divmod(2 * d, 10)) if i % 2 else d
    return total % 10 == 0


def plain_entities(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.findall("[0-9]", m[0])]
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_entities_match_the_plain_patterns():
    rng = random.Random(1)
    parts = ["ann@mail.example", "a@b.c_d@e.f", "@", ".", "1.2.3.4.5.6.7.8", "256.1.1.1", "4111 1111 1111 1111", "4111111111111111",
             "+1 (555) 010-0000", "+4", "-", " ", "é", "x", "007.0.0.1", "12", "@x.y", "+1-2", "a.b@c", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert pd.find_entities(text) == plain_entities(text), text


def test_words_that_disclose_a_person(spark):
    common = "please write to the office about the plan and the next meeting"
    texts = [f"{common} Zanthia ann@mail.example {common} number {i}" for i in range(6)]
    texts += [f"{common} bob{i}@mail.example {common}" for i in range(6)] + [common] * 30 + ["Zanthia is not here"] + ODD_TEXTS
    docs = documents(spark, texts, "spans")
    rows = {r.doc_id: r.spans for r in pd.personal_spans(docs).collect()}
    named = [[texts[i][s.start:s.end] for s in rows[i]] for i in range(len(texts)) if rows[i]]
    # "number", too, stands in all documents with this address and in no other
    assert named == [["Zanthia", "ann@mail.example", "number"]] * 6 + [[f"bob{i}@mail.example"] for i in range(6)]
    clean = {r.doc_id: r.text for r in pd.sanitise(docs).collect()}
    assert "ann@" not in clean[0] and "bob1@" not in clean[7] and clean[7].startswith(common + " <email>")
    assert {i: t for i, t in clean.items() if i >= 12} == {i: t for i, t in enumerate(texts) if i >= 12}


def test_disclosure_threshold(spark):
    # the name stands only with this address; the common words stand everywhere
    texts = [f"the Zanthia ann@mail.example and the rest {'of ' * i}" for i in range(4)] + ["the rest of it and the"] * 60
    rows = {r.doc_id: r.spans for r in pd.personal_spans(documents(spark, texts)).collect()}
    assert all([(texts[i][s.start:s.end], pd.KINDS[s.kind]) for s in rows[i]] ==
               [("Zanthia", "remove"), ("ann@mail.example", "email")] for i in range(4))
    assert not any(rows[i] for i in range(4, 64))


def test_disclosing_words_are_masked_in_the_whole_document(spark):
    common = "please write to the office about the plan and the next meeting"
    far = f"{common}\n\n" * 20
    texts = [f"Zanthia was here.\n\n{far}Zanthia ann@mail.example\n\n{far}Regards, Zanthia",
             f"Write to bob@mail.example\n\n{far}Quorvin", f"bob@mail.example\n\n{far}Quorvin, Melbrith"]
    texts += [f"{common} was here regards"] * 40 + ["Ostrevan is away"]
    clean = {r.doc_id: r.text for r in pd.sanitise(documents(spark, texts)).collect()}
    assert len(clean) == len(texts) and not re.search("Zanthia|Quorvin|Melbrith|@", " ".join(clean[i] for i in range(3)))
    assert all(clean[i].count(common) == texts[i].count(common) for i in range(3))
    assert all(clean[i] == texts[i] for i in range(3, len(texts)))


def test_a_common_address_is_not_disclosed_by_chance(spark):
    texts = [f"the office@mail.example and word{i}" for i in range(20)] + ["the rest and more"] * 20
    assert all(len(r.spans) == bool(r.doc_id < 20) for r in pd.personal_spans(documents(spark, texts)).collect())


def test_masks():
    text = "Call 42 Ann now"
    assert pd.mask(text, [(5, 4, 7), (8, 4, 11), (12, 5, 15)]) == "Call <number> <name> "


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
           "is furnished to do so, subject to the following conditions:\nThe above copyright notice and this permission notice shall be "
           "included in all copies or substantial portions of the Software.")
    texts = [*ODD_TEXTS, "Text. Licensed under the Apache License, Version 2.0. More text.", mit, "A licence is a permission.",
             "Released under the MIT License.\nLicensed under CC BY-NC 4.0.", "You may obtain a copy of the License at"]
    n = len(ODD_TEXTS)
    got = sorted((r.doc_id - n, r.licence, r.sentences) for r in licences.scan_licences(documents(spark, texts, "licence")).collect())
    assert got == [(0, "Apache-2.0", 1), (1, "MIT", 2), (3, "CC-BY-NC-4.0", 1), (3, "MIT", 1), (4, "unknown", 1)]


def named(text):
    return [licence for licence, _, _ in licences.match_rules(licences.sentence_ids(text))]


def test_wrapped_licence_texts():
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
           "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
           "is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be "
           "included in all copies or substantial portions of the Software.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
           "and the following disclaimer in the documentation and/or other materials provided with the distribution.")
    endorse = ("\n\n3. Neither the name of the Example Society nor the names of its contributors may be used to endorse or promote products "
               "derived from this software without specific prior written permission.")
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
              "License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
           "that the above copyright notice and this permission notice appear in all copies.")
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed, ask."
    for text, licence in [(mit, "MIT"), (bsd, "BSD-2-Clause"), (bsd + endorse, "BSD-3-Clause"), (apache, "Apache-2.0"), (isc, "ISC"),
                          (gnu.format("General", 3), "GPL-3.0-or-later"), (gnu.format("General", 2), "GPL-2.0-or-later"),
                          (gnu.format("Lesser General", 2.1), "LGPL-2.1-or-later"),
                          (gnu.format("Affero General", 3), "AGPL-3.0-or-later"), (mpl, "MPL-2.0")]:
        for width in (40, 72, 10_000):
            for mark in ("", "# ", " * ", "// ", "dnl "):
                lines = [line for part in text.split("\n\n") for line in [*textwrap.wrap(part, width), ""]]
                assert named("\n".join(mark + line for line in lines)) == [licence], (licence, width, mark)


def test_notices_that_name_a_licence():
    for text, expected in {
        "This project is licensed under the MIT License": ["MIT"],
        "My tool\nReleased under the MIT License\nCopyright 2020 Example": ["MIT"],
        "This work is licensed under the GNU General\nPublic License, version 3.": ["GPL-3.0"],
        "Distributed under version 2 of the GNU General Public License.": ["GPL-2.0"],
        "Released under the GPLv2+. 3 files": ["GPL-2.0-or-later"],
        "It is available under the terms of the GPL. 3 files": ["GPL"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "This page is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
        "Data are released under CC0.": ["CC0-1.0"],
        "# SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
        '{"license": "BSD-3-Clause"}': ["BSD-3-Clause"],
        "This file is not licensed under the MIT License.": [],
        "The MIT campus is open. We discussed the Apache licence.": [],
    }.items():
        assert named(text) == expected, text
