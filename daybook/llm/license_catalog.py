"""Sentence patterns for the licence scanner, and the rules that map them to licences.

Patterns are matched against normalised sentences: lower-case words and version numbers, separated by single
spaces, with "licence" spelt "license". The wording comes from each licence's standard notice.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Maps a sequence of sentence identifiers to a licence, named by its SPDX identifier where available.

    In `sentences`, `name?` is optional, `a|b` matches either identifier, and `...` skips up to three sentences.
    """

    license: str
    category: str
    sentences: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "unrecognised",
    "permissive",
    "public_domain",
)
# "All rights reserved" often precedes an open licence, so this category applies only if no other matches.
RIGHTS_RESERVED = "rights_reserved"

_GRANT = (
    r"(?<!not )(?<!never )(?<!no longer )(?<!not be )(?<!n t )"
    r"\b(?:(?:re|dual )?licensed|released|distributed|available|published|provided|modify it|to you)"
    r" under (?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
)
# A grant names one licence, or several joined by "or" and "and".
_LICENSE_NAME_PREFIX = rf"{_GRANT}(?:(?:[^ ]+ ){{1,8}}(?:or|and) (?:the )?)?"
_VERSION = r"(?: license)? ?(?:version |v ?)?"
_CC_BY = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv(?:ative)?s?)"
_SA = r" (?:sa|share ?alike)"
_GPL = r"(?:gnu )?(?:general public license|gpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = r"(?:gnu )?(?:affero general public license|agpl)"
_FSF_CLAUSE = r"(?: as published by the free software foundation)?(?: either)?"

# Fallback identifier for a grant that matches no specific licence pattern.
UNNAMED_GRANT = "some_license"

SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?[12][0-9]{3}\b",
    "rights_reserved": r"\ball rights reserved\b",
    "any_later_version": r"\blicense or at your option any later version\b",
    "agpl": rf"{_LICENSE_NAME_PREFIX}{_AGPL}",
    "lgpl_2_1": rf"{_LICENSE_NAME_PREFIX}{_LGPL}{_FSF_CLAUSE}{_VERSION}2\.1\b",
    "lgpl_3": rf"{_LICENSE_NAME_PREFIX}{_LGPL}{_FSF_CLAUSE}{_VERSION}3\b",
    "lgpl": rf"{_LICENSE_NAME_PREFIX}{_LGPL}(?!{_FSF_CLAUSE}{_VERSION}(?:2\.1|3)\b)",
    "gpl_2": rf"{_LICENSE_NAME_PREFIX}{_GPL}{_FSF_CLAUSE}{_VERSION}2\b",
    "gpl_3": rf"{_LICENSE_NAME_PREFIX}{_GPL}{_FSF_CLAUSE}{_VERSION}3\b",
    "gpl": rf"{_LICENSE_NAME_PREFIX}{_GPL}(?!{_FSF_CLAUSE}{_VERSION}[23]\b)",
    "mpl_2": rf"(?:{_LICENSE_NAME_PREFIX}|\bsubject to the terms of the )(?:mozilla public license|mpl){_VERSION}2\b",
    "epl_2": rf"{_LICENSE_NAME_PREFIX}(?:eclipse public license|epl){_VERSION}2\b",
    "apache_2": rf"{_LICENSE_NAME_PREFIX}apache(?: software)?{_VERSION}2\b",
    "mit": rf"{_LICENSE_NAME_PREFIX}(?:mit|expat)(?: license\b| or\b| and\b|$)",
    "mit_permission": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit_notice": r"\bcopyright notice and this permission notice shall be included in all copies\b",
    "isc": rf"{_LICENSE_NAME_PREFIX}isc\b",
    "isc_permission": r"\bpermission to use copy modify and(?: or)? distribute this software for any purpose with or\b",
    "bsd_2": rf"{_LICENSE_NAME_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd_3": rf"{_LICENSE_NAME_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)\b",
    "bsd_permission": r"\bredistribution and use in source and binary forms with or without modification\b",
    "bsd_source": r"\bredistributions of source code must retain\b",
    "bsd_binary": r"\bredistributions in binary form must reproduce\b",
    "bsd_advertising": r"\ball advertising materials mentioning features\b",
    "bsd_endorsement": r"\bto endorse or promote products derived from this software\b",
    "cc_by_nc_nd": rf"{_LICENSE_NAME_PREFIX}{_CC_BY}{_NC}{_ND}\b",
    "cc_by_nc_sa": rf"{_LICENSE_NAME_PREFIX}{_CC_BY}{_NC}{_SA}\b",
    "cc_by_nc": rf"{_LICENSE_NAME_PREFIX}{_CC_BY}{_NC}\b(?!{_ND}\b|{_SA}\b)",
    "cc_by_nd": rf"{_LICENSE_NAME_PREFIX}{_CC_BY}{_ND}\b",
    "cc_by_sa": rf"{_LICENSE_NAME_PREFIX}{_CC_BY}{_SA}\b",
    "cc_by": rf"{_LICENSE_NAME_PREFIX}{_CC_BY}\b(?!{_NC}\b|{_ND}\b|{_SA}\b)",
    "cc_zero": rf"{_LICENSE_NAME_PREFIX}(?:cc0|creative commons (?:zero|cc0))\b",
    "unlicense": rf"{_LICENSE_NAME_PREFIX}unlicense\b|\bfree and unencumbered software released into the public domain\b",
    "public_domain": r"(?<!not )\b(?:dedicated to|placed in|released into) the public domain\b",
    UNNAMED_GRANT: rf"{_GRANT}(?:[^ ]+ ){{1,8}}(?<!under the )(?<!this )license\b",
}

# Every sentence above contains one of these keywords, so sentences without any can skip regex matching.
LICENSE_KEYWORDS = (
    "licen",
    "under",
    "copyright",
    "reserved",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "domain",
    "mpl",
)

# Earlier rules take precedence because each rule consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_permission ... bsd_source ... bsd_binary ... bsd_advertising ... bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_permission ... bsd_source ... bsd_binary ... bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_permission ... bsd_source ... bsd_binary"
    ),
    LicenseRule("MIT", "permissive", "mit_permission ... mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_permission"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl_2_1"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl_3"),
    LicenseRule("LGPL", "weak_copyleft", "lgpl"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl_2 any_later_version"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl_3 any_later_version"),
    LicenseRule("GPL-2.0", "copyleft", "gpl_2"),
    LicenseRule("GPL-3.0", "copyleft", "gpl_3"),
    LicenseRule("GPL", "copyleft", "gpl"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl_2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl_2"),
    LicenseRule("Apache-2.0", "permissive", "apache_2"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc|isc_permission"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenseRule("CC-BY-NC-ND", "non_commercial", "cc_by_nc_nd"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "cc_by_nc_sa"),
    LicenseRule("CC-BY-NC", "non_commercial", "cc_by_nc"),
    LicenseRule("CC-BY-ND", "no_derivatives", "cc_by_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenseRule("CC-BY", "permissive", "cc_by"),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain?"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("Unrecognised", "unrecognised", UNNAMED_GRANT),
    LicenseRule("All-Rights-Reserved", RIGHTS_RESERVED, "copyright? rights_reserved"),
)
