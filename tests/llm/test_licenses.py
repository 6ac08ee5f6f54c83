import re
from collections import Counter

import pytest

from cardwatch.llm.licenses import BLANK_LINE, scan_licenses, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_ROW,
    create_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support.compare import rows_of

# Synthetic paragraphs with wording that is not in the model's training data.
PARAGRAPHS = {
    "Our library ships under the MIT licence, so enjoy it.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "You can redistribute it under the GNU Lesser General Public License.": "LGPL",
    "The server is covered by the GNU Affero General Public License v3.": "AGPL",
    "# spdx-license-identifier: BSD-3-Clause": "BSD",
    "Photo by a friend, CC BY 4.0": "CC-BY",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Shared under CC BY-NC-SA 4.0 unless noted.": "CC-BY-NC-SA",
    "Content: Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This Source Code Form is subject to the terms of the Mozilla Public License.": "MPL",
    "This work is licensed under the Frobnicate Public License, version 7.": "unknown",
    "Released under the Wombat License.": "unknown",
    "Wir fahren mit dem Zug und mit dem Rad.": "none",
    "The Apache helicopter landed near the general.": "none",
    "We reserved a table for all of us.": "none",
    "A professor at MIT released a report on public software.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (100 + i, f"{generate_text(i, 9)} work {generate_text(-i, 5)}\nMIT License")
        for i in range(50)
    ]
    return train_license_model(spark, create_documents_df(spark, rows + EDGE_CASE_ROWS))


def test_classifies_license_family_for_unseen_wording(spark, model):
    texts = list(PARAGRAPHS)
    rows = [
        (i, f"{generate_text(i, 30)}\n{text}\n{generate_text(-i, 30)}")
        for i, text in enumerate(texts)
    ]
    scanned = rows_of(scan_licenses(create_documents_df(spark, rows), model))
    assert {texts[row["doc_id"]]: row["license"] for row in scanned} == PARAGRAPHS


def test_reports_all_notices_in_very_long_text(spark, model):
    text = f"All rights reserved.\n\n{VERY_LONG_ROW[1]} Released under the MIT License."
    (row,) = rows_of(scan_licenses(create_documents_df(spark, [(1, text)]), model))
    notices = [(n["paragraph"], n["family"], n["similarity"]) for n in row["notices"]]
    assert notices == [(0, "proprietary", 1.0), (2, "MIT", 1.0)]
    assert row["families"] == ["MIT", "proprietary"]


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = create_documents_df(
        spark, [(1, "Redistribution and use in source and binary\nforms, with or")]
    )
    (row,) = rows_of(scan_licenses(docs, model, paragraph_break=BLANK_LINE))
    assert (row["license"], row["notices"][0]["predicted"]) == ("unknown", "BSD")


def test_edge_case_rows_have_no_license_and_plan_has_no_python_udfs_or_joins(
    spark, model
):
    scanned = scan_licenses(create_documents_df(spark, EDGE_CASE_ROWS), model)
    actual = Counter((row["doc_id"], row["license"]) for row in rows_of(scanned))
    assert actual == Counter((doc_id, "none") for doc_id, _ in EDGE_CASE_ROWS)
    assert not re.search("Python|InArrow|Pandas|Join", get_executed_plan(scanned))


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert rows_of(scan_licenses(empty_df, train_license_model(spark, empty_df))) == []
