from reelyard.llm.licence_rules import LICENCE_RULES, SENTENCE_PATTERNS
from reelyard.llm.licences import scan_licences
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n *    notice, and so on.",
    "3. Neither name may be used to endorse or promote products derived from this software without specific prior "
    "written permission.",
]
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software, to deal in it."
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = (
    "This program is free software; you can redistribute it and/or modify\n// it under the terms of the GNU General "
    "Public License as published by\n// the Free Software Foundation; either version 2 of the License, or\n// (at your "
    "option) any later version."
)

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "junk### here|\nLICENSED!! UNDER!! THE!! APACHE LICENSE, VERSION 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 Licence",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (
        "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: MIT\nint main;", ["MIT"], "permissive"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "reserved"),
    (
        "\n * ".join(["All rights reserved.", *BSD]),
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        "permissive",
    ),
    ("\n\n".join(BSD[:3]), ["BSD-2-Clause"], "permissive"),
    ("\n\n".join(reversed(BSD)), [], "unstated"),
    (
        f"{MIT_GRANT} Have fun. {MIT_NOTICE} {WARRANTY_DISCLAIMER}",
        ["MIT"],
        "permissive",
    ),
    (f"{MIT_GRANT} {WARRANTY_DISCLAIMER}", ["MIT-0"], "permissive"),
    (f"{MIT_GRANT} No right to sell it is given. {MIT_NOTICE}", [], "unstated"),
    ("This file is not licensed under the MIT License.", [], "unstated"),
    ("They studied at MIT and have a driving license.", [], "unstated"),
    (
        f"Released under the MIT License. {generate_text(0, 30_000)}. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


def test_detects_licences_from_ordered_sentences(spark):
    scanned = (
        scan_licences(make_corpus_df(spark, enumerate(text for text, *_ in CASES)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licences, row.terms) for row in scanned] == [
        (licences, terms) for _, licences, terms in CASES
    ]
    assert scanned[15].licence_sentences == ["mit-grant", "?", "mit-keep-notice"]


def scan_and_collect_column(spark, texts, column):
    return [
        row[column]
        for row in scan_licences(make_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_matches_phrases_across_line_breaks_or_without_legal_keywords(spark):
    # The notices are synthetic.
    cases = {
        "Released\nunder CC BY-NC 4.0.": ["notice:CC-BY-NC-4.0"],
        "It is dedicated to the public\n * domain.": ["public-domain"],
        "This work is subject to CC BY-NC 4.0.": ["notice:CC-BY-NC-4.0"],
        "Use is governed by the MPL 2.0.": ["notice:MPL-2.0"],
        "You may use it under CC0.": ["notice:CC0-1.0"],
        "The software is provided as-is.": ["as-is"],
        "Or, at your option, any later version.": ["or-later"],
        "All advertising materials mentioning features or use of this software must display it.": [
            "bsd-advertising"
        ],
        BSD[3].replace("permission", "consent"): ["bsd-endorsement"],
        "Released\nunder terms of our own.": ["?"],
    }
    assert scan_and_collect_column(spark, cases, "licence_sentences") == list(
        cases.values()
    )


def test_unrelated_sentences_do_not_change_detected_licence(spark):
    # The notices are synthetic.
    cases = {
        f"{MIT_GRANT} Plans are subject to change. It has\nissues. {MIT_NOTICE}": [
            "MIT"
        ],
        "Released under the GPL v2. Needs Python 3 or later.": ["GPL-2.0-only"],
    }
    assert scan_and_collect_column(spark, cases, "licences") == list(cases.values())


def test_detects_no_licence_in_edge_case_rows(spark):
    scanned = scan_licences(make_corpus_df(spark, EDGE_CASE_ROWS)).collect()
    assert [row[2:] for row in scanned] == [([], [], "unstated")] * len(EDGE_CASE_ROWS)


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        sentence for _, sentences in LICENCE_RULES for sentence in sentences
    } == set(SENTENCE_PATTERNS)
