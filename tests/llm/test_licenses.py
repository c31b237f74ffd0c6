"""Tests that license detection ignores formatting and distinguishes near matches by wording."""

import textwrap

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.comparing import assert_rows_equal
from tickdock.llm.licenses import LicenseScanner, Template, standard_templates
from tickdock.llm.reports import document_licenses

FULL_TEXTS = dict(standard_templates())


def scan_licenses(spark, texts, scanner=None):
    scanned_df = (scanner or LicenseScanner()).scan(documents(spark, enumerate(texts)))
    return [row.license_matches for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_every_template_inside_a_comment(spark):
    def embed_in_comment(text):
        return f"{random_text(200, 1)}\n{textwrap.indent(textwrap.fill(text, 50), '// ')}\n{random_text(9, 2)}"

    results = scan_licenses(
        spark, [embed_in_comment(template.text) for template in standard_templates()]
    )
    assert [[(m.license, m.similarity) for m in matches] for matches in results] == [
        [(template.license, 1.0)] for template in standard_templates()
    ]


def test_match_reports_wording_changes_and_code_point_offsets(spark):
    modified_license = (
        FULL_TEXTS["MIT"].replace("THE AUTHORS OR", "THE MAKERS OR").strip()
    )
    text = f"🙂 é {modified_license} Thanks."
    [[match]] = scan_licenses(spark, [text])
    assert (match.license, match.missing, match.added) == (
        "MIT",
        ["authors"],
        ["makers"],
    )
    assert text[match.start : match.end] == modified_license.rstrip(".")
    assert match.saved_bytes > len(modified_license) / 2


def test_rejects_license_like_text_with_different_meaning(spark):
    texts = [
        "Licensed under the Apache License, Version 1.1.",
        "Licensed under the GNU General Public License, version 1.",
        "Released under the ACME License.",
        "SPDX-License-Identifier: ACME-1.0",
        "This file is not licensed under the MIT License.",
        FULL_TEXTS["MIT"].replace("hereby granted", "hereby not granted"),
        "They renewed the driving license, with permission, and some rights reserved.",
    ]
    assert scan_licenses(spark, texts) == [[]] * len(texts)


def test_identifies_titles_spdx_tags_and_similar_licenses(spark):
    lgpl_text = FULL_TEXTS["GPL-2.0-or-later"].replace("General", "Library General")
    cases = {
        "      Apache License\n  Version 2.0, January 2004\n\nTERMS AND CONDITIONS": "Apache-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0-only",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */ int main;": "GPL-2.0-or-later",
        lgpl_text: "LGPL-2.0-or-later",
    }
    detected = [
        [match.license for match in matches] for matches in scan_licenses(spark, cases)
    ]
    assert detected == [[name] for name in cases.values()]


def test_detects_all_licenses_in_long_text_in_order(spark):
    names = ["BSD-3-Clause", "MIT", "BSD-2-Clause", "Apache-2.0", "ISC"] * 3
    text = f"{random_text(100_000, 1)} {' '.join(FULL_TEXTS[name] for name in names)} {random_text(999, 2)}"
    [matches] = scan_licenses(spark, [f"{text} All rights reserved"])
    assert [match.license for match in matches] == [
        *names,
        "LicenseRef-All-Rights-Reserved",
    ]


def test_identical_templates_resolve_to_first(spark):
    license_text = "You have permission to share this recipe."
    scanner = LicenseScanner(
        [Template("First", license_text), Template("Second", license_text)]
    )
    assert [
        match.license for match in scan_licenses(spark, [license_text], scanner)[0]
    ] == ["First"]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_have_no_licenses(spark, rows):
    scanned_df = LicenseScanner().scan(
        with_conflicting_columns(documents(spark, rows), "licenses")
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "text", "licenses"), [(*row, []) for row in rows]
    )


def test_license_report_matches_notices_in_corpus(spark, medium_data):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    assert_rows_equal(
        document_licenses(spark, medium_data).select("doc_id", "licenses"),
        [
            (doc_id, [name for name, notice in notices.items() if notice in text])
            for doc_id, text in read_stored_rows(
                medium_data, "documents", "doc_id", "text"
            )
        ],
    )
