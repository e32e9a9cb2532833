"""Licence detection rules: sentence patterns for common licences, and the sequences that identify each licence.

Patterns are matched on word boundaries against normalised sentences: lower-case words and version numbers
separated by single spaces, with "license" for "licence" and "version 2" for "v2" or "v. 2".

A licence name alone is never a match. It must appear in a context that grants the licence: after a phrase
such as "licensed under", as a title, in the licence's URL, or at the end of a credit line.
"""

from typing import NamedTuple

# Phrases that grant the licence named after them.
GRANT_VERB = "(?:licensed|released|(?:re)?distributed|published|provided|available|(?:modify|(?:re)?distribute) it)"
GRANT_PHRASE = (
    rf"(?:{GRANT_VERB}(?: \S+){{0,3}} under|subject to|governed by|covered by)"
)
GRANT_PREFIX = rf"(?:{GRANT_PHRASE}|license identifier|^license)(?: \S+){{0,16}}? "
PUBLIC_DOMAIN_DEDICATION = (
    r"(?:dedicated?|released?|placed?)(?: \S+){0,8}? (?:to|into|in) the public domain"
)

# The scope of a grant: the whole work, or only a part such as an embedded image or a dependency.
WORK_NOUN = "(?:work|file|code|software|program|library|project|document|documentation|article|page|text|content|book|site)"
WHOLE_WORK_SUBJECT = rf"(?:this|all|^the|^our)(?: \S+){{0,2}}? {WORK_NOUN}s?(?: (?!is |are )\S+){{0,4}}? (?:is|are|has been|have been)"
PART_NOUN = (
    "(?:photo|photograph|image|picture|illustration|figure|icon|logo|font|map|video|music|artwork|screenshot"
    "|portion|part|excerpt|snippet|third party|dependenc(?:y|ie))s?"
)

# A sentence that matches an exclusion pattern gets only that pattern's identifier and grants nothing.
GRANT_PREDICATE = rf"(?: \S+){{0,6}}? (?:{GRANT_PHRASE}|{PUBLIC_DOMAIN_DEDICATION}|in the public domain)"
EXCLUSION_PATTERNS = {
    "denied": rf"(?:not|never|no (?:longer|{PART_NOUN}|{WORK_NOUN})|none of|nothing|neither|nor|cannot|\w+n t){GRANT_PREDICATE}",
    "conditional": f"(?:if|whether|would|might|should|will|formerly|previously|used to){GRANT_PREDICATE}",
}

# Matches the start of a title: a name and version, optionally followed by a date or URL.
TITLE_PREFIX = r"^(?=(?:[a-z]+ ){1,4}\d\.\d(?:$| [a-z]+ \d{4}| http))"

GPL = "(?<!lesser |library |affero )(?:general public license|gpl)"
LGPL = "(?:(?:lesser|library) general public license|lgpl)"
AGPL = "(?:affero general public license|agpl)"
VERSION = r"(?:(?: (?!version)\S+){0,10}? version)?"
NC = "(?:nc|non ?commercial)"
SA = "(?:sa|share ?alike)"
ND = "(?:nd|no ?deriv(?:ative)?s)"
CC_BY = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
CC_ZERO = "(?:cc0|creative commons zero|creativecommons org publicdomain zero)"


def _build_cc_grant_pattern(name_pattern: str) -> str:
    """Build a regex for a Creative Commons name after a grant phrase, or in a deed URL, title or credit line."""
    title_or_credit = rf"(?:^|^{PART_NOUN}(?: \S+){{0,12}}? ){name_pattern}(?: version)?(?: \d\.\d(?: \S+){{0,3}})?$"
    terminated_name = rf"{name_pattern}(?=$| \d| (?:version|license|international|universal|or|and|cc)\b)"
    return (
        f"(?:{GRANT_PREFIX}|(?=creativecommons org)){terminated_name}|{title_or_credit}"
    )


# Sentence patterns keyed by identifier. A sentence gets the identifier of every pattern it matches, in this order.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_credit": "this product includes software developed by",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": r"software is provided(?: \S+){0,8}? as is",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "part": rf"{PART_NOUN}(?: \S+){{0,12}}? (?:{GRANT_PHRASE}|in(?:to)? the public domain|{CC_BY}|{CC_ZERO})",
    "whole_work": (
        rf"^(?!(?:\S+ ){{0,30}}?{PART_NOUN} )(?:(?:\S+ ){{0,30}}?{WHOLE_WORK_SUBJECT}{GRANT_PREDICATE}|(?:dual )?{GRANT_PHRASE})"
        "|license identifier"
    ),
    "public_domain": f"(?:{WHOLE_WORK_SUBJECT}(?: hereby)? |^(?:(?:i|we)(?: hereby)? )?){PUBLIC_DOMAIN_DEDICATION}|{WHOLE_WORK_SUBJECT} in the public domain",
    "cc0": _build_cc_grant_pattern(CC_ZERO),
    "mit": GRANT_PREFIX
    + "mit(?= license| or | and |$)|^(?:the )?mit license(?= mit| copyright|$)",
    "isc": GRANT_PREFIX + "isc(?= license| or | and |$)",
    "bsd_3": GRANT_PREFIX + "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    "bsd_2": GRANT_PREFIX + "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "apache_2": f"(?:{GRANT_PREFIX}|{TITLE_PREFIX})apache(?: software)?(?: license)?(?: version)? 2",
    "mpl_2": f"(?:{GRANT_PREFIX}|{TITLE_PREFIX})(?:mozilla public license|mpl)(?: version)? 2",
    "agpl_3": f"(?:{GRANT_PREFIX}|^gnu ){AGPL}{VERSION} 3",
    "lgpl_3": f"(?:{GRANT_PREFIX}|^gnu ){LGPL}{VERSION} 3",
    "lgpl_2": rf"(?:{GRANT_PREFIX}|^gnu ){LGPL}{VERSION} 2\.1",
    "gpl": f"(?:{GRANT_PREFIX}|^gnu ){GPL}",
    "gpl_3": f"(?:{GRANT_PREFIX}|^gnu ){GPL}{VERSION} 3",
    "gpl_2": f"(?:{GRANT_PREFIX}|^gnu ){GPL}{VERSION} 2",
    "or_later": r"any later version|\d or later",
    "cc_by_nc_nd": _build_cc_grant_pattern(f"{CC_BY} {NC} {ND}"),
    "cc_by_nc_sa": _build_cc_grant_pattern(f"{CC_BY} {NC} {SA}"),
    "cc_by_nc": _build_cc_grant_pattern(f"{CC_BY} {NC}"),
    "cc_by_nd": _build_cc_grant_pattern(f"{CC_BY} {ND}"),
    "cc_by_sa": _build_cc_grant_pattern(f"{CC_BY} {SA}"),
    "cc_by": _build_cc_grant_pattern(CC_BY),
    "cc_version_4": rf"{CC_BY}(?: \S+){{0,4}}? 4\.0",
    "cc_version_3": rf"{CC_BY}(?: \S+){{0,4}}? 3\.0",
}

# These identifiers only qualify a grant. A sentence with no other identifier that matches
# `UNKNOWN_LICENSE_PATTERN` refers to an unrecognised licence.
QUALIFIERS = (
    "copyright",
    "rights_reserved",
    "part",
    "whole_work",
    "or_later",
    "cc_version_4",
    "cc_version_3",
)
UNKNOWN_LICENSE_PATTERN = f"licensed under|license identifier|{GRANT_PREFIX}license"

# Every pattern above requires one of these substrings, so a text or sentence without any can be skipped.
PREFILTER_PATTERN = (
    "licen|under|subject|governed|covered|copyright|reserved|permission|redistribution|software|domain|commons|cc"
    "|gpl|mpl|apache|later"
)

# Categories of licence terms, from least to most restrictive.
TERMS_BY_RESTRICTIVENESS = "none public_domain permissive share_alike unknown no_derivatives non_commercial reserved".split()


class LicenseRule(NamedTuple):
    """A licence name, its terms category and its ordered sentence identifiers. A `?` suffix means optional.

    `other` matches a sentence that has no identifier.
    """

    name: str
    terms: str
    sentences: str


CREATIVE_COMMONS_TERMS = {
    "CC-BY-NC-ND": "non_commercial",
    "CC-BY-NC-SA": "non_commercial",
    "CC-BY-NC": "non_commercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "share_alike",
    "CC-BY": "permissive",
}
GNU_SENTENCES = {
    "AGPL-3.0": "agpl_3",
    "LGPL-3.0": "lgpl_3",
    "LGPL-2.1": "lgpl_2",
    "GPL-3.0": "gpl gpl_3",
    "GPL-2.0": "gpl gpl_2",
}
BSD_CONDITIONS = "bsd_grant bsd_source bsd_binary"

# Applied in order. A rule consumes the sentences it matches, so longer sequences must precede their subsequences.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{BSD_CONDITIONS} bsd_advertising bsd_credit? other? bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", f"{BSD_CONDITIONS} other? bsd_endorsement as_is?"
    ),
    LicenseRule("BSD-2-Clause", "permissive", f"{BSD_CONDITIONS} as_is"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is?"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    *(
        LicenseRule(f"{name}-or-later", "share_alike", f"{sentences} or_later")
        for name, sentences in GNU_SENTENCES.items()
    ),
    *(
        LicenseRule(name, "share_alike", sentences)
        for name, sentences in GNU_SENTENCES.items()
    ),
    LicenseRule("GPL", "share_alike", "gpl"),
    LicenseRule("MPL-2.0", "share_alike", "mpl_2"),
    LicenseRule("Apache-2.0", "permissive", "apache_2"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    *(
        LicenseRule(name + suffix, terms, name.lower().replace("-", "_") + version)
        for name, terms in CREATIVE_COMMONS_TERMS.items()
        for suffix, version in (
            ("-4.0", " cc_version_4"),
            ("-3.0", " cc_version_3"),
            ("", ""),
        )
    ),
    LicenseRule("CC0-1.0", "public_domain", "public_domain? cc0"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    *(
        LicenseRule("Unknown", "unknown", identifier)
        for identifier in (
            "unknown",
            "mit_grant",
            "isc_grant",
            "zlib_grant",
            "bsd_grant",
        )
    ),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)

# Open licences often start with "Copyright ... All rights reserved". That header is ignored only when it is
# followed by the full text of a licence, or by a grant that covers the whole work.
FULL_TEXT_GRANTS = (
    "mit_grant",
    "isc_grant",
    "zlib_grant",
    "bsd_grant",
    "unlicense_grant",
)
COPYRIGHT_HEADER = "rights_reserved copyright?"
