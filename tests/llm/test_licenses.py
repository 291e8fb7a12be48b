"""Test detection of license notices embedded in synthetic text."""

import re
from random import Random

import pytest

from tests.llm.corpus import make_documents_df, apply_random_edits, generate_prose
from tests.records import tuples
from wardlake.llm.license_templates import TEMPLATES, LicenseTemplate
from wardlake.llm.licenses import Bands, scan_licenses


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def test_detects_each_template_at_correct_offset_without_false_positives(spark):
    rng = Random(1)
    texts = [
        f"{generate_prose(rng, offset)}\n{template.text.upper()}\n{generate_prose(rng, 30)}"
        for offset, template in enumerate(TEMPLATES)
    ]
    matches_df = scan_licenses(
        make_documents_df(
            spark, [*texts, *(generate_prose(rng, 300) for _ in range(30))]
        )
    )
    assert tuples(matches_df) == [
        (offset, license, terms, 1.0, offset, offset + len(tokenize(text)))
        for offset, (license, terms, text) in enumerate(TEMPLATES)
    ]


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_edited_notices_match_exactly_when_containment_meets_threshold(
    spread_spark, rows_per_band
):
    def get_shingles(text: str) -> set:
        return set(zip(words := tokenize(text), words[1:], words[2:]))

    rng = Random(2)
    templates = [
        LicenseTemplate(f"made-up {size}", "open", generate_prose(rng, size))
        for size in (12, 27, 52)
    ]
    embedded_templates = [templates[i % 3] for i in range(90)]
    texts = [
        f"{generate_prose(rng, i)} {apply_random_edits(rng, template.text, i % 5)} {generate_prose(rng, 20)}"
        for i, template in enumerate(embedded_templates)
    ]
    containment_scores = [
        (
            i,
            template.license,
            len(get_shingles(text) & (template_shingles := get_shingles(template.text)))
            / len(template_shingles),
        )
        for i, (text, template) in enumerate(zip(texts, embedded_templates))
    ]
    expected = [row for row in containment_scores if row[2] >= 0.8]
    assert 30 < len(expected) < 80
    matches_df = scan_licenses(
        make_documents_df(spread_spark, texts), templates, rows_per_band=rows_per_band
    )
    assert tuples(matches_df, "doc_id", "license", "containment") == expected


def test_handles_edge_case_rows(spark):
    filler = generate_prose(Random(3), 100_000)
    notice = "Released under the MIT License."
    fragmented_notice = (
        f"Apache License, Version {generate_prose(Random(4), 100)} License, Version 2.0"
    )
    texts = [None, "", f"{filler} {notice}", f"{notice} All rights reserved. {notice}"]
    docs = make_documents_df(
        spark,
        [*texts, texts[3], notice, fragmented_notice],
        ids=[0, 1, 2, 3, 3, None, 5],
    )
    assert tuples(scan_licenses(docs), "doc_id", "license", "first_word") == [
        (2, "MIT", 100_001),
        (3, "LicenseRef-All-Rights-Reserved", 5),
        (3, "MIT", 1),
    ]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("MIT", "open", "MIT License")],
        )


@pytest.mark.parametrize("rows", [1, 2, 3])
@pytest.mark.parametrize("similarity", [0.06, 0.2, 0.5])
def test_uses_minimum_band_count_for_target_recall(similarity, rows):
    bands = Bands.that_find(similarity, 0.9999, rows)
    fewer_bands = Bands(bands.count - 1, rows)
    assert fewer_bands.collision_probability(similarity) < 0.9999
    assert bands.collision_probability(similarity) >= 0.9999
