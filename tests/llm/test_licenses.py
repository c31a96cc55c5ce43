import random
import textwrap

from tallydock.llm.license_catalog import (
    LICENSE_NAME_PATTERNS,
    RULES,
    SENTENCE_PATTERNS,
)
from tallydock.llm.licenses import scan_licenses
from tallydock.llm.queries import document_licenses, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir

# Abridged excerpts from public licenses.
BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\n\n"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice. "
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice. "
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of the holder nor those of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it. "
    "The above copyright notice and this permission notice shall be included in all copies of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications. "
    "1. The origin of this software must not be misrepresented. An acknowledgment would be appreciated. "
    "2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original. "
    "3. This notice may not be removed or altered from any source distribution."
)
BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software. "
    "The copyright notices in the Software and this entire statement, including the above license grant, must be "
    'included. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    'granted{}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.'
)
CASES = {
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    f"Copyright (c) 2020 Someone. All rights reserved.\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}{WARRANTY_DISCLAIMER}": [
        "BSD-3-Clause"
    ],
    BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + WARRANTY_DISCLAIMER: [],
    f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}This licence forbids use on Mondays. {WARRANTY_DISCLAIMER}": [],
    textwrap.indent(textwrap.fill(MIT, 50), " * "): ["MIT"],
    f"{MIT} Some prose. Licenced under the Apache Licence, v. 2.0. {MIT}": [
        "Apache-2.0",
        "MIT",
    ],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "Released under GPLv2.": ["GPL-2.0-only"],
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation, either version 3 of the License, or (at your option) any later version.": [
        "GPL-3.0-or-later"
    ],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
        "CC-BY-NC-SA-4.0"
    ],
    ZLIB: ["Zlib"],
    BOOST: ["BSL-1.0"],
    ISC.format(""): ["0BSD"],
    ISC.format(", provided that this notice appears in all copies"): ["ISC"],
    "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib": [
        "Apache-2.0",
        "MIT",
        "Zlib",
    ],
    "Licensed under either the GPLv3 or later, or the Eclipse Public License v2.0.": [
        "EPL-2.0",
        "GPL-3.0-or-later",
    ],
    "Released under LGPLv2.": ["LGPL-2.0-only"],
    "The foundation licenses this file to You under the Apache License, Version 2.0.": [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": [
        "CC-BY-SA-4.0"
    ],
    "It is no longer licensed under the MIT License or the Apache License 2.0.": [],
    "Harvard and MIT share a patent that is licensed under a private contract.": [],
    "All rights reserved.": ["LicenseRef-all-rights-reserved"],
    "This is not licensed under the MIT License.": [],
    "They studied at MIT and lost a driving licence.": [],
}


def collect_licenses(docs_df):
    return [
        row[-2]
        for row in sorted(scan_licenses(docs_df).collect(), key=lambda row: row[0])
    ]


def test_detects_licenses_from_sentence_sequences(spark):
    assert collect_licenses(create_documents_df(spark, enumerate(CASES))) == list(
        CASES.values()
    )


def test_detects_every_license_name_after_every_grant_phrase(spark):
    phrases = [
        *(
            f"{verb} under"
            for verb in (
                "Licensed",
                "Released",
                "Distributed",
                "Published",
                "Available",
                "Provided",
            )
        ),
        "Subject to the terms of the",
        "You may modify it under",
        "You may modify this document under",
        " * RELEASED\n * UNDER THE",
    ]
    notices = [
        (f"{phrase} {name}.", [name])
        for phrase in phrases
        for name in LICENSE_NAME_PATTERNS
    ]
    actual = collect_licenses(
        create_documents_df(spark, enumerate(text for text, _ in notices))
    )
    assert [
        text
        for (text, expected), licenses in zip(notices, actual, strict=True)
        if licenses != expected
    ] == []


def test_detects_long_licenses_from_opening_sentences(spark):
    # Abridged opening sections of public licenses.
    verbatim_clause = (
        "\n\nCopyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>\nEveryone is permitted to copy and "
        "distribute verbatim copies\nof this license document, but changing it is not allowed.\n\n"
    )
    appendix = (
        'Each file should have at least the "copyright" line and a pointer to where the full notice is found.\n\n'
        "Copyright (C) <year>  <name of author>\n\n"
    )
    notice = "You can modify it under the terms of the GNU General Public License version 3 or any later version. "
    gpl = f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007{verbatim_clause}{appendix}{notice}"
    expected = {
        gpl: ["GPL-3.0-only"],
        notice + gpl: ["GPL-3.0-only", "GPL-3.0-or-later"],
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007{verbatim_clause}": [
            "LGPL-3.0-only"
        ],
        f"GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 {verbatim_clause.strip()}": [
            "AGPL-3.0-only"
        ],
        'Apache License\nVersion 2.0, January 2004\n\n1. Definitions.\n\n"License" shall mean the terms and '
        "conditions for use, reproduction,\nand distribution as defined by Sections 1 through 9.": [
            "Apache-2.0"
        ],
        'Mozilla Public License Version 2.0\n===\n\n1.5. "Incompatible With Secondary Licenses"\n means': [
            "MPL-2.0"
        ],
        "Attribution-ShareAlike 3.0 Unported\n\nCREATIVE COMMONS CORPORATION IS NOT A LAW FIRM.": [
            "CC-BY-SA-3.0"
        ],
        "You agree to the terms and conditions of this Creative Commons Attribution 4.0 International Public License. "
        "To the extent this Public License may be interpreted as a contract, You are granted rights.": [
            "CC-BY-4.0"
        ],
        "A talk on the GNU General Public License, version 3, 29 June 2007. Ask for permission to film it.": [],
    }
    actual = collect_licenses(create_documents_df(spark, enumerate(expected)))
    assert [
        text
        for text, licenses in zip(expected, actual, strict=True)
        if licenses != expected[text]
    ] == []


def test_reports_legal_sentences_with_positions(spark):
    (row,) = scan_licenses(
        create_documents_df(
            spark, [(1, "Hello. Copyright 2020 X! More. Ask for permission. ")]
        )
    ).collect()
    assert list(map(tuple, row.legal_sentences)) == [(1, "copyright"), (3, "unknown")]


def test_handles_edge_case_long_and_duplicate_texts_with_conflicting_columns(spark):
    long_text = f"{generate_text(random.Random(9), 200_000)}. {'Released under the MIT License. ' * 500}"
    rows = [*enumerate(EDGE_CASE_TEXTS), (50, long_text), (50, long_text)]
    assert (
        collect_licenses(with_conflicting_columns(create_documents_df(spark, rows)))
        == [[]] * len(EDGE_CASE_TEXTS) + [["MIT"]] * 2
    )


def test_empty_input(spark):
    assert collect_licenses(create_documents_df(spark, [])) == []


def test_rules_reference_only_defined_sentence_patterns():
    assert {sentence for _, sequence in RULES for sentence in sequence} <= set(
        SENTENCE_PATTERNS
    )


def test_query_detects_sample_notices_without_false_positives(spark):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    docs = collect_sorted_rows(
        read_corpus_table(spark, sample_dir("sf0.01"), "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, [name for name, phrase in notices.items() if phrase in text])
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            document_licenses(spark, sample_dir("sf0.01")).drop("legal_sentences")
        )
        == expected
    )
