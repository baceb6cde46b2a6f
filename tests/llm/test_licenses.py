"""License detection tests. Notices use standard license wording with fictitious names."""

from daybook.llm import queries
from daybook.llm.license_catalog import RULES, SENTENCE_PATTERNS
from daybook.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

BSD = [
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.",
    " * 3. All advertising materials mentioning features of this software must name it.",
    " * 4. No name may be used to endorse or promote products\n *    derived from this software.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software:",
    "The above copyright notice and this permission notice shall be included in all copies.",
]
GPL = (
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General "
    "Public License as published by\n# the Free Software Foundation; either version 2 of the License, or\n"
    "# (at your option) any later version."
)
NOTICES = {
    "\n".join(BSD): (["BSD-4-Clause"], "permissive"),
    "\n".join([*BSD[:3], BSD[4]]): (["BSD-3-Clause"], "permissive"),
    "\n".join(["Copyright (c) 2020 Nobody. All rights reserved.", *BSD[:3]]): (
        ["BSD-2-Clause", "All-Rights-Reserved"],
        "permissive",
    ),
    "\n".join(reversed(BSD)): ([], None),
    " Far. Apart. By. Many. Sentences. ".join(BSD): ([], None),
    "\n\n".join(MIT): (["MIT"], "permissive"),
    MIT[0]: (["MIT-0"], "permissive"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the GPLv3": (["GPL-3.0"], "copyleft"),
    "Licenced under the GNU Lesser General Public Licence, version 2.1.": (
        ["LGPL-2.1"],
        "weak_copyleft",
    ),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "Dual-licensed under the MIT or the Apache 2.0 license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "RELEASED | UNDER | THE | MIT | LICENSE. Photos are available under CC BY-NC-SA 4.0": (
        ["MIT", "CC-BY-NC-SA"],
        "non_commercial",
    ),
    "It is licensed under a Creative Commons Attribution 4.0 International License.": (
        ["CC-BY"],
        "permissive",
    ),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "Licensed under the Made Up Community License.": (["Unrecognised"], "unrecognised"),
    "Published under CC BY 4.0. Code is released under the Odd License.": (
        ["CC-BY", "Unrecognised"],
        "unrecognised",
    ),
    "Available under the GPL.": (["GPL"], "copyleft"),
    "ALL RIGHTS\nRESERVED": (["All-Rights-Reserved"], "rights_reserved"),
    "This file is not licensed under the MIT License.": ([], None),
    "A talk at MIT compared the Apache License with a driving license.": ([], None),
    "Filler words. " * 100_000
    + "Released under the MIT License.": (["MIT"], "permissive"),
    "under licence without a stop " * 20_000: ([], None),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
}


def test_detects_license_notices_without_false_positives(spark):
    actual = collect_by_id(
        scan_licenses(make_documents(spark, NOTICES)), "licenses", "license_category"
    )
    assert actual == dict(enumerate(NOTICES.values()))


def test_rules_reference_exactly_the_defined_sentence_patterns():
    referenced = {
        name
        for rule in RULES
        for name in rule.sentences.replace("|", " ").replace("?", "").split()
    }
    assert referenced - {"..."} == set(SENTENCE_PATTERNS)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    input_df = with_conflicting_columns(
        make_documents(
            spark, ["Copyright 2020. All rights reserved."] * 2, [None, None]
        ),
        "licenses",
    )
    actual = collect_rows(
        scan_licenses(input_df), "`odd.name`", "license_sentences", "licenses"
    )
    assert (
        actual
        == [("extra", ["copyright", "rights_reserved"], ["All-Rights-Reserved"])] * 2
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_detects_sample_licenses_without_python_udfs_or_shuffle(
    spark, data_dir, capsys
):
    license_phrases = {
        "GPL-3.0": "under the gnu general public license, version 3",
        "Apache-2.0": "under the apache license, version 2.0",
        "MIT": "under the mit license",
        "CC-BY-NC": "under cc by-nc 4.0",
        "All-Rights-Reserved": "all rights reserved",
    }
    result_df = queries.document_licenses(spark, data_dir)
    assert collect_by_id(result_df, "licenses") == {
        row["doc_id"]: [
            name
            for name, phrase in license_phrases.items()
            if phrase in (row["text"] or "").lower()
        ]
        for row in read_sample_rows(data_dir, "documents")
    }
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
