"""Sentence patterns for licence notices, and rules that identify licences from sequences of those sentences.

The patterns are key phrases from public licence texts and their standard notices, in normalized form: lowercase,
American spelling, and only letters and digits separated by single spaces. Licences use their SPDX identifiers.
"""

# A normalized sentence containing one of these stems is treated as legal text, even if it matches no pattern.
LEGAL_STEMS = (
    *(
        "licen",
        "right",
        "permi",
        "distribut",
        "warrant",
        "acknowledg",
        " as is ",
        "public domain",
    ),
    *(
        "gpl",
        "creative commons",
        "released under",
        "published under",
        "provided under",
        "available under",
    ),
)

# Generic terms from patterns with no legal stem. A sentence with only these is legal text only if it matches a pattern.
# A bare "or later" is excluded: "Needs Python 3 or later." must not extend the preceding licence to later versions.
GENERIC_STEMS = (
    *("subject to", "governed by", "it under", "any later version"),
    *("advertising materials", "endorse or promote", "software is provided"),
)

_LICENSED_UNDER_PATTERN = "(?:(?:licensed|released|distributed|available|published|provided|it) under|subject to|governed by)"
_NOTICE_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN} (?:the terms of )?(?:the |an? )?|spdx license identifier |^license )"
_VERSION_PATTERN = "(?: license)?(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?"
_GPL_PATTERN = "(?:gnu )?(?:general public license|gpl)"
_LGPL_PATTERN = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL_PATTERN = "(?:gnu )?(?:affero general public license|agpl)"

# Abbreviated and full spellings of each Creative Commons Attribution variant, longest variants first.
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_CC_VARIANTS = {
    "CC-BY-NC-SA": f" {_NC} {_SA}",
    "CC-BY-NC-ND": f" {_NC} {_ND}",
    "CC-BY-NC": f" {_NC}",
    "CC-BY-SA": f" {_SA}",
    "CC-BY-ND": f" {_ND}",
    "CC-BY": "",
}

# Pattern for each licence's name in a one-sentence notice. The notice's sentence id is "notice:<licence>".
_LICENCE_NAME_PATTERNS = {
    "MIT": "(?:mit|expat)(?= license| style|$)",
    "ISC": "isc(?= license|$)",
    "Apache-2.0": f"apache(?: software)?{_VERSION_PATTERN}2",
    "MPL-2.0": f"(?:mozilla public|mpl){_VERSION_PATTERN}2",
    "EPL-2.0": f"(?:eclipse public|epl){_VERSION_PATTERN}2",
    "BSL-1.0": f"(?:boost software|bsl){_VERSION_PATTERN}1 0",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "AGPL-3.0": f"{_AGPL_PATTERN}(?:{_VERSION_PATTERN}|v)3",
    "LGPL-3.0": f"{_LGPL_PATTERN}(?:{_VERSION_PATTERN}|v)3",
    "LGPL-2.1": f"{_LGPL_PATTERN}(?:{_VERSION_PATTERN}|v)2 1",
    "GPL-3.0": f"{_GPL_PATTERN}(?:{_VERSION_PATTERN}|v)3",
    "GPL-2.0": f"{_GPL_PATTERN}(?:{_VERSION_PATTERN}|v)2",
    "CC0-1.0": "(?:cc0|creative commons zero)",
    "Unlicense": "unlicense",
    **{
        f"{name}-{version}.0": f"(?:cc by|creative commons attribution){terms}{_VERSION_PATTERN}{version} 0"
        for name, terms in _CC_VARIANTS.items()
        for version in (3, 4)
    },
}

# Maps each sentence id to the pattern for its key phrase.
SENTENCE_PATTERNS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-keep-notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "as-is": "software is provided .{0,80}as is",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:this \\w+ is in|dedicated to|placed in|placed into|is released into) the public domain",
    "or-later": "(?:or at your option any later version|or any later version|(?<=\\d )or later)",
    "rights-reserved": "all rights reserved",
    **{
        f"notice:{licence}": _NOTICE_PATTERN + pattern
        for licence, pattern in _LICENCE_NAME_PATTERNS.items()
    },
}

# Each rule pairs a licence with the consecutive sentence ids that identify it. Rules consume the ids they match,
# so a licence must come before any whose sentences are a subset of its own.
LICENCE_RULES = (
    (
        "BSD-4-Clause",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("MIT-0", ("mit-grant", "as-is")),
    ("ISC", ("isc-grant", "as-is")),
    ("Unlicense", ("unencumbered",)),
    *(
        (f"{licence}-or-later", (f"notice:{licence}", "or-later"))
        for licence in _LICENCE_NAME_PATTERNS
        if "GPL" in licence
    ),
    *(
        (f"{licence}-only" if "GPL" in licence else licence, (f"notice:{licence}",))
        for licence in _LICENCE_NAME_PATTERNS
    ),
    ("LicenseRef-Public-Domain", ("public-domain",)),
    ("LicenseRef-All-Rights-Reserved", ("rights-reserved",)),
)

# Maps each licence category to a pattern over licence names. A document gets the first matching category, so
# "all rights reserved" applies only when no licence is granted.
LICENCE_CATEGORY_PATTERNS = {
    "restricted": "-N[CD]-",
    "copyleft": "GPL|MPL|EPL|-SA-",
    "permissive": "^(?!LicenseRef-All-Rights-Reserved)",
    "reserved": "^LicenseRef-All-Rights-Reserved",
}
