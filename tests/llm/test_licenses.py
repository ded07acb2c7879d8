from __future__ import annotations

from textwrap import fill

import pytest

from liftline.llm import queries
from liftline.llm.licenses import (
    LicenseTrainingConfig,
    fit_license_model,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

# Synthetic notices, worded differently from the model's training examples.
NOTICES = {
    "The sample code may be reused subject to the Apache License Version 2.0": "apache",
    "Our little tool comes with an MIT license, have fun": "mit",
    "/* spdx-license-identifier: BSD-3-Clause */": "bsd",
    "Covered by the GNU GENERAL PUBLIC LICENSE, either edition": "gpl",
    "The plug-in falls under the GNU Lesser General Public License": "lgpl",
    "Server code: GNU Affero General Public License v3": "agpl",
    "Photo by Ana Ríos, CC BY-SA 3.0": "cc-by-sa",
    "Figures © the museum, CC BY-NC-ND 4.0": "cc-by-nc",
    "Open access article, Creative Commons Attribution 4.0": "cc-by",
    "The author has released into the public domain all of these notes": "public-domain",
    "© 2019 Exemple SARL. Tous droits réservés": "proprietary",
    "She showed her fishing license to the general manager": "unknown",
    "Tables are reserved for all members of the public": "unknown",
    "Er fährt mit dem Rad": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(
            spark, (f"{prose(seed)}\nAll rights reserved." for seed in range(200))
        )
    )


def test_classifies_unseen_notices_by_license_family(spark, model):
    texts = [
        f"{prose(seed + 500)}\n{notice}.\n{prose(seed + 600)}"
        for seed, notice in enumerate(NOTICES)
    ]
    assert collect_sorted_by_id(
        scan_licenses(documents(spark, texts), model), "license.family"
    ) == list(NOTICES.values())


@pytest.mark.parametrize("margin", ["", "# ", " * "])
def test_detects_notices_regardless_of_line_wrapping(spark, model, margin):
    cases = [
        (
            fill(
                f"{'kalo ' * shift}{notice}.",
                60,
                initial_indent=margin,
                subsequent_indent=margin,
            ),
            family,
        )
        for notice, family in NOTICES.items()
        for shift in range(12)
    ]
    texts, families = map(list, zip(*cases, strict=True))
    assert (
        collect_sorted_by_id(
            scan_licenses(documents(spark, texts), model), "license.family"
        )
        == families
    )


@pytest.mark.parametrize("gap", [" ", "\n", "\r\n\r\n"])
def test_license_grant_takes_precedence_over_all_rights_reserved(spark, model, gap):
    texts = [
        f"Copyright 2011 Kalo Ltd. All rights reserved.{gap}{notice}."
        for notice in NOTICES
    ]
    expected = [family.replace("unknown", "proprietary") for family in NOTICES.values()]
    assert (
        collect_sorted_by_id(
            scan_licenses(documents(spark, texts), model), "license.family"
        )
        == expected
    )


def test_locates_all_notices_in_long_document(spark, model):
    text = (
        f"Été 😀\n  Under the MIT License.\n{EDGE_CASE_TEXTS[-1]}\nAll rights reserved"
    )
    [result] = collect_sorted_by_id(
        scan_licenses(documents(spark, [text]), model), "license"
    )
    actual = [
        (notice["family"], text[notice["start"] : notice["end"]])
        for notice in result["notices"]
    ]
    assert actual == [
        ("mit", "Under the MIT License"),
        ("proprietary", "All rights reserved"),
    ]


def test_ignores_prediction_without_template_confirmation(spark, model):
    [result] = collect_sorted_by_id(
        scan_licenses(
            documents(spark, ["Redistribution and use in source and binary"]), model
        ),
        "license",
    )
    assert [
        (notice["family"], notice["confirmed"]) for notice in result["notices"]
    ] == [("bsd", False)]
    assert result["family"] == "unknown"


def test_prose_and_edge_case_texts_are_unknown_with_high_confidence(spark, model):
    results = collect_sorted_by_id(
        scan_licenses(
            documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(900, 950))]), model
        ),
        "license",
    )
    assert all(
        result["family"] == "unknown" and result["probability"] > 0.9
        for result in results
    )
    assert results[0] == {"family": "unknown", "probability": 1, "notices": []}


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        train_license_model([], {"mine": ["Mine"]}, LicenseTrainingConfig())


def test_document_licenses_detects_notices_in_sample_data(spark, corpus_dir):
    markers = {
        "MIT Lic": "mit",
        "Apache Lic": "apache",
        "GNU Gen": "gpl",
        "BY-NC": "cc-by-nc",
        "rights": "proprietary",
    }
    texts = collect_sorted_by_id(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "text"
    )
    families = collect_sorted_by_id(
        queries.document_licenses(spark, corpus_dir), "family"
    )
    assert set(families) == {*markers.values(), "unknown"}
    for text, family in zip(texts, families, strict=True):
        assert family in (
            [name for marker, name in markers.items() if marker in text] or ["unknown"]
        )
