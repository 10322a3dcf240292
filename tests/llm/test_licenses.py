"""Test license scanning on synthetic documents that quote, modify or only mention licenses."""

import textwrap

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text
from tillwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwatch.llm.licenses import scan_licenses

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan(spark, texts: list[str], **options) -> list:
    return (
        scan_licenses(documents(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("context", [0, 300])
def test_each_template_is_best_match_for_its_own_text(spark, context):
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        for template in TEMPLATES
    ]
    rows = scan(
        spark,
        [
            f"{random_text(context, 1)}\n{comment}\n{random_text(context, 2)}"
            for comment in comments
        ],
    )
    for row, template, comment in zip(rows, TEMPLATES, comments):
        [finding] = row.findings
        assert (finding.license, finding.similarity, finding.differences) == (
            template.license,
            1.0,
            [],
        )
        assert (
            row.text[finding.start : finding.end] == comment.strip(" *.")
            and finding.saved_bytes > 0
        )


def test_modified_text_reports_differences_or_does_not_match(spark):
    reworded_row, *unmatched_rows = scan(
        spark,
        [
            MIT.replace("any person", "any single user").replace(" merge,", ""),
            MIT.replace("is hereby granted", "is not granted"),
            MIT[: len(MIT) // 2],
            "Licensed under CC BY-NC 3.0.",
            "Licensed under the GNU General Public License, version 4.",
            "This file is not licensed under the MIT License.",
            "We compared the GNU Affero General Public License, version 3 with a driving licence.",
        ],
    )
    assert reworded_row.findings[0].differences == ["-person", "+single user", "-merge"]
    assert [row.licenses for row in unmatched_rows] == [[]] * len(unmatched_rows)


def test_finds_all_notices_in_long_text(spark):
    text = f"© 🙂 All rights reserved. Released under the MIT Licence. {random_text(200_000, 1)} All rights reserved"
    [row] = scan(spark, [text])
    assert row.licenses == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [(finding.start, finding.end) for finding in row.findings] == [
        (4, 23),
        (25, 55),
        (len(text) - 19, len(text)),
    ]


def test_custom_templates_require_matching_cue(spark):
    templates = [
        LicenseTemplate("House", "Staff may read this memo at their desks only")
    ]
    assert scan(
        spark,
        ["Note: staff may read this memo at their desks only."],
        templates=templates,
        cues="memo",
    )[0].licenses
    with pytest.raises(ValueError, match="House"):
        scan(spark, [""], templates=templates)


def test_edge_case_rows_and_empty_tables_have_no_findings(odd_docs, no_docs):
    assert [
        (row.licenses, row.findings) for row in scan_licenses(odd_docs).collect()
    ] == [([], [])] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_docs).collect() == []
