"""Tests for the license scanner on notices not seen in training. The names in them are fictional."""

import pytest

from staypower.llm import queries
from staypower.llm.license_texts import NOTICES
from staypower.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tests.llm.corpus import sort_rows, create_documents_df, make_edge_case_rows, prose
from tests.support import get_physical_plan, read_pandas, collect_sorted_rows

UNSEEN_LICENSE_CASES = {
    "This library is available under the MIT license": "MIT",
    "Copyright 2020 Acme Inc. All Rights Reserved": "proprietary",
    "Content is available under CC BY-SA 3.0 unless noted": "CC-BY-SA",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "you can redistribute it\nand/or modify it under the terms of the GNU Lesser General\nPublic License": "LGPL",
    "Photo: Creative Commons Attribution-NonCommercial 2.0 International": "CC-BY-NC",
    "I went to MIT to get a license.": UNKNOWN,
    "Licensed under the Frobnitz License, Version 2.0": UNKNOWN,
    "Licensed under the Quux Public License": UNKNOWN,
    "The Apache people have reserved their rights to the land.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_detects_embedded_notices_without_false_positives(spark, model):
    cases = UNSEEN_LICENSE_CASES | {
        notice: family for family, notices in NOTICES.items() for notice in notices
    }
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{prose(doc_id)}\n{text}\n\n{prose(-1)}")
            for doc_id, text in enumerate(cases)
        ],
    )
    scanned_df = scan_licenses(docs_df, model)
    assert (
        dict(
            zip(
                cases,
                (
                    family
                    for _, family in collect_sorted_rows(
                        scanned_df, "doc_id", "license"
                    )
                ),
                strict=True,
            )
        )
        == cases
    )
    assert not [
        node
        for node in ("Python", "Join", "hashpartitioning")
        if node in get_physical_plan(scanned_df)
    ]


def test_scans_every_paragraph_of_long_document(spark, model):
    text = f"Released under the MIT License.\r\n{prose(1, 40_000)}\nDistributed under the Apache 2.0 license."
    result = scan_licenses(create_documents_df(spark, [(1, text)]), model).first()
    assert (result.license, result.licenses) == ("MIT", ["Apache", "MIT"])
    assert [(finding.paragraph, finding.similarity) for finding in result.findings] == [
        (0, 1),
        (2, 1),
    ]
    assert all(finding.probability > 0.9 for finding in result.findings)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_rows_without_notice_have_unknown_license(spark, model, rows):
    assert sort_rows(
        scan_licenses(create_documents_df(spark, rows), model).collect()
    ) == sort_rows((row[0], UNKNOWN, [], []) for row in rows)


def test_detects_licenses_in_sample_corpus(spark, medium_dir):
    scanned_pdf = (
        queries.document_licenses(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "documents"))
    )
    markers = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General",
        "CC-BY-NC": "CC BY-NC",
    }
    for family, marker in (markers | {"proprietary": "All rights reserved"}).items():
        assert [family in licenses for licenses in scanned_pdf.licenses] == list(
            scanned_pdf.text.str.contains(marker)
        )
