"""Sentence patterns for well-known licenses and notices, and the sentence sequences that identify each license."""

# Synonyms of "licensed under", as regexes over lowercase words.
_GRANT_PHRASES = (
    "spdx license identifier",
    "(?:released|distributed|published|available|provided) under",
    "(?:licenses this file to you|modify it|modify this document) under",
    "subject to the terms of",
)

# Keyword prefilter: sentences without any of these stems are unrelated to licensing and are skipped.
LEGAL_STEMS = (
    "licen[cs]",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "advertising",
    "domain",
    "creative",
    "attribution",
    "misrepresent",
    "altered from",
    "[al]?gpl",
    "cc[ -]?(?:by|0)",
    # Stems are matched against the raw sentence, where line breaks and comment markers may separate the words.
    *(phrase.replace(" ", r"[^\p{L}\p{N}]+") for phrase in _GRANT_PHRASES),
)

# Maps equivalent spellings (regexes over lowercase words) to the canonical form used by the patterns below.
NORMALIZATION_RULES = {
    r"\blicenc": "licens",
    r"\b(?:version|ver|v) ?(?=[0-9])": "",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?general public license": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"gplv?(?=[0-9])": "gpl ",
    r" as published by the free software foundation(?: either)?": "",
    r"\bmozilla public license": "mpl",
    r"\beclipse public license": "epl",
    r"\beuropean union public license": "eupl",
    r"\bcommon development and distribution license": "cddl",
    r"\bgnu free documentation license": "gfdl",
    r"\bcreative commons zero": "cc0",
    r"\bcreative commons attribution": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
    **{rf"\b{phrase}\b": "licensed under" for phrase in _GRANT_PHRASES},
    r"\bunder (?:the terms (?:and conditions )?of )?(?:(?:either|both) (?:of )?)?(?:the |an? )?": "under ",
}

# Matches sentences that negate a grant, regardless of which license they name.
NEGATED_GRANT_PATTERN = (
    "(?:not|never|no longer|isn t|cannot)(?: be| been)? licensed under"
)

# The GNU license families and their versions.
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("2.1", "2.0", "3.0"),
    "GPL": ("2.0", "3.0"),
    "GFDL": ("1.2", "1.3"),
}

_CC_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Maps SPDX identifiers to regexes for the license name in a one-sentence notice. The first match wins.
LICENSE_NAME_PATTERNS = {
    "Apache-2.0": "apache(?: software)?(?: license)? 2",
    "MIT-0": "mit 0|mit no attribution",
    "MIT": "mit",
    "ISC": "isc",
    "0BSD": "0bsd|bsd zero clause|zero clause bsd",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|new bsd",
    "BSL-1.0": "bsl 1 0|boost software license",
    "Zlib": "zlib",
    "Artistic-2.0": "artistic(?: license)? 2",
    "MPL-1.1": "mpl 1 1",
    "MPL-2.0": "mpl 2",
    "EPL-1.0": "epl 1",
    "EPL-2.0": "epl 2",
    "CDDL-1.0": "cddl 1 0",
    "EUPL-1.2": "eupl 1 2",
    "OFL-1.1": "(?:ofl|(?:sil )?open font license) 1 1",
    "ODbL-1.0": "odbl|(?:open data commons )?open database license",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0",
    **{
        f"{family}-{version}-{scope}": f"{family.lower()} {version.replace('.0', '').replace('.', ' ')}{suffix}"
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for scope, suffix in (
            ("or-later", "(?: 0)?(?: of the license)? or (?:\\w+ ){0,4}later"),
            ("only", ""),
        )
    },
    **{
        f"CC-{terms}-{version}": f"cc {terms.lower().replace('-', ' ')}(?: license)? {version_pattern}"
        for terms in _CC_TERMS
        for version, version_pattern in (
            ("2.5", "2 5"),
            ("2.0", "2"),
            ("3.0", "3"),
            ("4.0", "4"),
        )
    },
}

# The phrase that starts a notice, and the conjunction that introduces each additional license in it.
GRANT_PREFIX = "licensed under "
ADDITIONAL_LICENSE_PATTERN = rf" (?:or|and)(?<={GRANT_PREFIX}.{{1,200}}) (?:at your option )?(?:under )?(?:the )?(?=(?:{'|'.join(LICENSE_NAME_PATTERNS.values())})\b)"

# Title patterns for the full texts of long licenses. A GNU license text alone does not grant "or later" versions.
_GNU_TITLES = {
    "AGPL-3.0-only": "agpl 3 19 november 2007",
    "LGPL-2.0-only": "lgpl 2 june 1991",
    "LGPL-2.1-only": "lgpl 2 1 february 1999",
    "LGPL-3.0-only": "lgpl 3 29 june 2007",
    "GPL-2.0-only": "gpl 2 june 1991",
    "GPL-3.0-only": "gpl 3 29 june 2007",
    "GFDL-1.2-only": "gfdl 1 2 november 2002",
    "GFDL-1.3-only": "gfdl 1 3 3 november 2008",
}
_CC_TITLES = {
    f"CC-{terms}-{version}": title.format(
        terms.removeprefix("BY").lower().replace("-", " ")
    )
    for terms in _CC_TERMS
    for version, title in (
        ("2.0", "attribution{} 2 0"),
        ("2.5", "attribution{} 2 5"),
        ("3.0", "attribution{} 3 0"),
        ("4.0", "conditions of this cc by{} 4 0 international public license"),
    )
}
_TITLES = {
    "Apache-2.0": "apache license 2 0 january 2004",
    "MPL-1.1": "mpl 1 1",
    "MPL-2.0": "mpl 2 0",
    **_GNU_TITLES,
    **_CC_TITLES,
}

# Maps sentence IDs to regexes searched for in the normalized sentence. The first match wins.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "mit_liability": "in no event shall the authors (?:or copyright holders )?be liable for any claim",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "bsd_as_is": "this software is provided by (?:\\w+ ){1,12}as is and any express or implied warranties",
    "bsd_liability": "in no event shall (?:\\w+ ){1,12}be liable for any direct indirect incidental",
    "isc_grant": "distribute this software for any purpose with or without fee is hereby granted provided that",
    "isc_bare_grant": "distribute this software for any purpose with or without fee is hereby granted$",
    "isc_as_is": "the software is provided as is and the authors? disclaims? all warranties",
    "isc_liability": "in no event shall the authors? be liable for any special direct indirect",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_condition": "the copyright notices in the software and this entire statement including the above license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "unless required by applicable law or agreed to in writing software",
    "apache_see": "see the license for the specific language governing permissions",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": "see the [al]?gpl for more details",
    "gnu_copy": "you should have received a copy of the [al]?gpl",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    **{
        f"under_{license_id}": f"{GRANT_PREFIX}(?:{pattern})"
        for license_id, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "public_domain": "(?<!not )(?:released into|dedicated to|placed in|is in) the public domain",
    "rights_reserved": "all rights reserved",
    **{f"title_{license_id}": title for license_id, title in _TITLES.items()},
    "apache_terms": "license shall mean the terms and conditions for use reproduction and distribution",
    "mpl_terms": "larger work means a work which combines covered code|incompatible with secondary licenses means",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "gnu_sample": "a pointer to where the full notice is found|license notices just after the title page",
    "gnu_sample_holder": "copyright c (?:year|yyyy|19yy) (?:name of author|your name)",
    "cc_opening": (
        "creative commons corporation is not a law firm|license does not create an attorney client relationship"
        "|to the extent this public license may be interpreted as a contract"
    ),
    "cc0_purpose": "most jurisdictions throughout the world automatically confer exclusive copyright and related",
    "copyright": "copyright (?:c )?[0-9]{4}",
}

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_FULL_TEXT_RULES = [
    ("BSD-4-Clause", (*_BSD, "bsd_advertising", "bsd_endorsement", "bsd_as_is")),
    ("BSD-3-Clause", (*_BSD, "bsd_endorsement", "bsd_as_is")),
    ("BSD-2-Clause", (*_BSD, "bsd_as_is")),
    ("MIT", ("mit_grant", "mit_condition", "mit_as_is")),
    ("MIT-0", ("mit_grant", "mit_as_is")),
    ("ISC", ("isc_grant", "isc_as_is")),
    ("0BSD", ("isc_bare_grant", "isc_as_is")),
    ("Zlib", ("zlib_grant", "zlib_origin", "zlib_altered", "zlib_notice")),
    ("BSL-1.0", ("boost_grant", "boost_condition", "mit_as_is")),
    ("Unlicense", ("unlicense_grant",)),
    ("Apache-2.0", ("title_Apache-2.0", "apache_terms")),
    ("MPL-1.1", ("title_MPL-1.1", "mpl_terms")),
    ("MPL-2.0", ("title_MPL-2.0", "mpl_terms")),
    ("CC0-1.0", ("cc0_purpose",)),
    *((license_id, (f"title_{license_id}", "cc_opening")) for license_id in _CC_TITLES),
    *(
        (license_id, sentence_ids)
        for license_id in _GNU_TITLES
        for sentence_ids in (
            (f"title_{license_id}", "copyright", "gnu_verbatim"),
            # Without blank lines, the title and the copyright line are parsed as one sentence.
            (f"title_{license_id}", "gnu_verbatim"),
            # The sample notice in the appendix is part of the license text, not a separate grant.
            (
                "gnu_sample",
                "gnu_sample_holder",
                f"under_{license_id.replace('only', 'or-later')}",
            ),
            ("gnu_sample", f"under_{license_id.replace('only', 'or-later')}"),
        )
    ),
]
_GRANT_RULES = [
    *_FULL_TEXT_RULES,
    *((license_id, (f"under_{license_id}",)) for license_id in LICENSE_NAME_PATTERNS),
]

# Pairs of license ID and required consecutive sentence IDs. A rule consumes its sentences before later rules run,
# so "All rights reserved" directly before a grant is part of its header and is only reported when it appears alone.
RULES = [
    *(
        (license_id, ("rights_reserved", *sentence_ids))
        for license_id, sentence_ids in _GRANT_RULES
    ),
    *_GRANT_RULES,
    ("LicenseRef-public-domain", ("public_domain",)),
    ("LicenseRef-all-rights-reserved", ("rights_reserved",)),
]
