"""Test license detection on notices as they appear in source files and web pages. All copyright holders are fictitious."""

import re

import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, document_rows, documents
from tests.support.compare import assert_rows_equal
from tidegraph.llm import license_rules, licenses, queries
from tidegraph.llm.license_rules import (
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    TERMS_BY_RESTRICTIVENESS,
)
from tidegraph.llm.licenses import filter_by_license_terms, scan_licenses

MIT = """/* Copyright (c) 2031 Example Org. All rights reserved.
 * Permission is hereby granted, free of charge, to any person obtaining
 * a copy of this software and associated documentation files, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies or substantial portions of the Software.
 * THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. */"""
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted if:\n"
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = """3. Neither the name of Example Inc. nor those of others may be used to
endorse or promote products derived from this software.\n"""
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
)
GNU = """# This program is free software; you can redistribute it and/or modify it under the terms of
# the GNU {} Public License as published by the Free Software Foundation; either version {}
# of the License, or (at your option) any later version."""

GPL_3 = "the GNU General Public License, version 3"
APACHE_HEADER = """Copyright 2031 Example Inc. All Rights Reserved.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
RESERVED = "All-Rights-Reserved"
PATTERNS = {
    name: regex.compile(rf"\b(?:{pattern})\b")
    for name, pattern in SENTENCE_PATTERNS.items()
}

NOTICES = [
    (MIT, ["MIT"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSEMENT + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE + BSD_DISCLAIMER, ["Unknown"], "unknown"),
    (
        BSD_GRANT
        + BSD_SOURCE
        + BSD_BINARY
        + "3. No use on weekends.\n"
        + BSD_DISCLAIMER,
        ["Unknown"],
        "unknown",
    ),
    (GNU.format("General", "2"), ["GPL-2.0-or-later"], "share_alike"),
    (GNU.format("Lesser General", "2.1"), ["LGPL-2.1-or-later"], "share_alike"),
    (GNU.format("Affero General", "3"), ["AGPL-3.0-or-later"], "share_alike"),
    (
        "no stop\nThis work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "share_alike",
    ),
    ("Distributed under the GPLv2.", ["GPL-2.0"], "share_alike"),
    (
        "This file is subject to the terms of the Mozilla Public Licence, v. 2.0.",
        ["MPL-2.0"],
        "share_alike",
    ),
    (
        "Licensed under the Apache License, Version 2.0.\nMore text.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT\nimport os",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License. Photos: licensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    ),
    ("Creative Commons Attribution-ShareAlike 3.0", ["CC-BY-SA-3.0"], "share_alike"),
    (
        "See https://creativecommons.org/licenses/by/4.0/ for more.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public_domain",
    ),
    (
        "Some text. " * 20_000 + "All rights reserved.",
        ["All-Rights-Reserved"],
        "reserved",
    ),
    ("Licensed under the Example Community License.", ["Unknown"], "unknown"),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("A student at MIT lost a driving licence near the Apache trail.", [], "none"),
    (
        "All rights reserved. This work is not licensed under CC BY 4.0.",
        [RESERVED],
        "reserved",
    ),
    ("All rights reserved. Please send me a cc by Friday.", [RESERVED], "reserved"),
    (
        "Copyright 2020 Acme. All rights reserved. Photo by Ann, CC BY 4.0.",
        [RESERVED, "CC-BY-4.0"],
        "reserved",
    ),
    (
        "All rights reserved. The icons on this page are licensed under the MIT License.",
        [RESERVED, "MIT"],
        "reserved",
    ),
    (
        "All rights reserved. Our parser is released under the MIT License.",
        [RESERVED, "MIT"],
        "reserved",
    ),
    (
        "Copyright 2031 Example. All rights reserved.\nLicensed under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "All rights reserved. This article is distributed under CC BY 4.0.",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("This file isn't licensed under the MIT License.", [], "none"),
    ("This work has not been released into the public domain.", [], "none"),
    ("No part of this book is in the public domain.", [], "none"),
    ("One day the code might be released under the Apache License 2.0.", [], "none"),
    (
        "The MIT License is a short licence. Apache 2 was a web server. CC by Friday, please.",
        [],
        "none",
    ),
    ("The secret was placed in the public domain by a reporter.", [], "none"),
    ("The colour is #cc0 in this theme.", [], "none"),
    (
        "This work is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    ("This text is available under CC0 1.0.", ["CC0-1.0"], "public_domain"),
    (
        f"This program is free software: you can redistribute it under the terms of {GPL_3}.",
        ["GPL-3.0"],
        "share_alike",
    ),
    (APACHE_HEADER, ["Apache-2.0"], "permissive"),
    ("licensed words without end " * 20_000, [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def reference_identifiers(text):
    """Yield the pattern identifiers of every sentence, without applying the keyword prefilter to texts or sentences."""
    normalized = regex.sub(
        licenses.SHORT_VERSION,
        " version ",
        (text or "").lower().replace("licenc", "licens"),
    )
    for raw_sentence in regex.split(licenses.SENTENCE_END, normalized):
        sentence = " ".join(regex.findall(licenses.TOKEN, raw_sentence))
        if regex.search(r"\p{L}\p{L}", sentence):
            matches = [
                name for name, pattern in PATTERNS.items() if pattern.search(sentence)
            ]
            if set(matches) <= set(license_rules.QUALIFIERS) and re.search(
                license_rules.UNKNOWN_LICENSE_PATTERN, sentence
            ):
                matches.append("unknown")
            exclusions = [
                name
                for name, pattern in license_rules.EXCLUSION_PATTERNS.items()
                if re.search(rf"\b{pattern}\b", sentence)
            ]
            yield from (exclusions[:1] or matches) if matches else ["other"]


def reference_license_scan(text):
    identifiers = list(reference_identifiers(text))
    matched_rules = []
    remaining = [*identifiers, None]
    for rule in LICENSE_RULES:
        steps = rule.sentences.split()
        for start in range(len(identifiers)):
            end = start
            for step in steps:
                if remaining[end] == step.rstrip("?"):
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                scope = (
                    [] if steps[0] in license_rules.FULL_TEXT_GRANTS else ["whole_work"]
                )
                headers = ["rights_reserved", "copyright", *scope], [
                    "rights_reserved",
                    *scope,
                ]
                first = min(
                    [
                        start,
                        *(
                            start - len(header)
                            for header in headers
                            if remaining[:start][-len(header) :] == header
                        ),
                    ]
                )
                remaining[first:end] = [None] * (end - first)
                matched_rules.append(rule)
    terms = max(
        ["none", *(rule.terms for rule in matched_rules)],
        key=TERMS_BY_RESTRICTIVENESS.index,
    )
    return (
        sorted({rule.name for rule in matched_rules}),
        terms,
        [name for name in identifiers if name != "other"],
    )


@pytest.fixture(scope="module")
def docs(spark):
    return support.with_clashing_columns(
        documents(spark, document_rows([text for text, *_ in NOTICES]) * 2)
    )


def test_detects_licenses_without_shuffle_or_python_udf(docs):
    scanned_df = scan_licenses(docs.selectExpr("*", "1 AS licenses"))
    assert [(row.licenses, row.license_terms) for row in scanned_df.collect()] == [
        notice[1:] for notice in NOTICES
    ] * 2
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_filters_by_license_terms(docs):
    filtered_rows = filter_by_license_terms(docs, ["permissive", "reserved"]).collect()
    expected_ids = {
        doc_id
        for doc_id, (*_, terms) in enumerate(NOTICES)
        if terms in ("permissive", "reserved")
    }
    assert {row.doc_id for row in filtered_rows} == expected_ids
    assert support.clashing_columns_survive(filtered_rows)


def test_rules_use_known_sentence_patterns_and_terms():
    assert {
        step.rstrip("?") for rule in LICENSE_RULES for step in rule.sentences.split()
    } <= {*SENTENCE_PATTERNS, "other", "unknown"}
    assert {rule.terms for rule in LICENSE_RULES} <= set(TERMS_BY_RESTRICTIVENESS)


@settings(deadline=None, max_examples=10, suppress_health_check=list(HealthCheck))
@given(st.data())
@pytest.mark.parametrize("name", [*SENTENCE_PATTERNS, "unknown"])
def test_prefilter_covers_every_sentence_pattern(name, data):
    pattern = SENTENCE_PATTERNS.get(name, license_rules.UNKNOWN_LICENSE_PATTERN)
    without_assertions = regex.sub(
        r"\(\?<?[=!]((?:[^()]|\((?1)\))*)\)|[$^]", "", pattern
    )
    assert re.search(
        license_rules.PREFILTER_PATTERN,
        data.draw(st.from_regex(without_assertions, fullmatch=True)),
    )


def test_report_matches_reference_in_every_column(spark, sample, tmp_path):
    texts = [text for text, *_ in NOTICES if len(text or "") < 5000] + [
        row.text for row in sample["documents"]
    ]
    report_df = queries.license_scan(
        spark, support.write_documents(tmp_path, documents=document_rows(texts))
    )
    assert_rows_equal(
        report_df,
        [(doc_id, *reference_license_scan(text)) for doc_id, text in enumerate(texts)],
    )


def test_report_flags_exactly_the_documents_with_a_notice(spark, sample):
    flagged_rows = (
        queries.license_scan(spark, sample.folder)
        .filter("license_terms NOT IN ('none', 'unknown')")
        .collect()
    )
    expected_ids = {
        row.doc_id
        for row in sample["documents"]
        if re.search("icense|rights reserved", row.text or "")
    }
    assert {row.doc_id for row in flagged_rows} == expected_ids
