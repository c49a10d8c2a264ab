import numpy as np
import pytest

from jobmart.llm.jobs import document_licences, read_corpus_table
from jobmart.llm.licences import fit_licence_model, scan_licences
from tests.compare import assert_same_rows, read_stored_rows
from tests.llm.corpora import edge_case_documents, table

# Examples excluded from the classifier's training data. The people and products are fictional.
HELD_OUT = [
    (
        "MIT",
        "Frobnicator is made available under the MIT licence, see the file COPYING.",
    ),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    (
        "Apache",
        " * Licensed under the Apache License,\n * Version 2.0 (the 'License');",
    ),
    ("Apache", "Our SDK is distributed under the Apache License 2.0."),
    (
        "GPL",
        "Widgets are distributed under the GNU General Public License version 2 or later.",
    ),
    (
        "GPL",
        "THIS!! WORK!! IS!! LICENSED!! UNDER!! THE!! GNU!! GENERAL!! PUBLIC!! LICENSE!!",
    ),
    (
        "LGPL",
        "The parser is released under the GNU Lesser General Public License, version 3.",
    ),
    ("AGPL", "The server is licensed under the GNU Affero General Public License v3."),
    (
        "BSD",
        "# Use of this source code is governed by a BSD-style\n# license found in LICENSE.",
    ),
    ("MPL", "These bindings are available under the Mozilla Public License 2.0."),
    ("CC-BY", "Photo by A. Person, licensed under CC BY 4.0"),
    (
        "CC-BY-SA",
        "Text is available under a Creative Commons Attribution-ShareAlike 4.0 License.",
    ),
    ("CC-BY-NC", "The slides are released under CC BY-NC-SA 3.0."),
    ("CC-BY-ND", "Report licensed under CC BY-ND 4.0 by its authors."),
    ("public-domain", "This dataset is dedicated to the public domain."),
    ("proprietary", "Copyright © 2024 Example Ltd. All Rights Reserved."),
    ("unknown", "She lost her fishing license and was released under caution."),
    ("unknown", "The general public has rights, and all of them matter."),
    ("unknown", "Licensed under the Frobnicator Community License."),
    ("unknown", "He moved from MIT to work on Apache helicopters."),
    ("unknown", "Should I pick the MIT License or the GNU GPL for my thesis?"),
    ("unknown", "Version 3 of this work is free of charge."),
]
# Maps a keyword unique to each notice in the sample corpus to its licence family.
SAMPLE_NOTICES = {
    "apache": "Apache",
    "by-nc": "CC-BY-NC",
    "gnu": "GPL",
    "released": "MIT",
    "reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_licence_model(read_corpus_table(spark, sample_dir))


def test_classifies_held_out_notices_without_assigning_wrong_family(spark, model):
    documents = table(spark, enumerate(text for _, text in HELD_OUT))
    predictions = [
        row.licence for row in sorted(scan_licences(documents, model).collect())
    ]
    errors = [
        (pred, *case) for pred, case in zip(predictions, HELD_OUT) if pred != case[0]
    ]
    assert len(errors) <= 2 and all(pred == "unknown" for pred, _, _ in errors), errors


def test_job_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in document_licences(spark, sample_dir).collect()
    }
    for row in read_stored_rows(sample_dir, "documents"):
        expected = sorted(
            f for word, f in SAMPLE_NOTICES.items() if word in row["text"].lower()
        )
        assert results_by_id[row["doc_id"]].families == expected
    assert (
        np.mean([row.probability for row in results_by_id.values() if row.families])
        > 0.95
    )


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    scrambled_df = table(spark, [(1, "reserved: rights reserved, vorbehalten Rechte")])
    (row,) = scan_licences(scrambled_df, model).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("proprietary", False)
    ]
    assert (row.licence, row.probability, row.families) == ("unknown", None, [])


def test_edge_case_rows_have_no_notices_and_long_text_is_fully_scanned(spark, model):
    rows = edge_case_documents()
    long_text = (
        "All rights reserved.\n" * 2
        + f"{rows[3][1]}.\n\nReleased under the MIT License."
    )
    result_df = scan_licences(table(spark, [*rows, (8, long_text)]), model)
    assert_same_rows(
        result_df.select("doc_id", "families", "notices.paragraph"),
        [
            *((doc_id, [], []) for doc_id, _ in rows),
            (8, ["MIT", "proprietary"], [0, 1, 3]),
        ],
    )
