"""Test license detection against a brute-force search of every text for every template."""

import random
import re

import pytest

from fieldbrief.llm import licenses, queries
from fieldbrief.llm.license_templates import LicenseTemplate, build_standard_templates
from fieldbrief.llm.licenses import (
    WINDOW_SHINGLES,
    WINDOW_STRIDE,
    min_window_similarity,
    choose_bandings,
    find_licenses,
    scan_licenses,
)
from tests.llm.inputs import (
    collect_by_id,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
)


def plain(text: str) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def shingle_set(text: str) -> set:
    words = plain(text).split()
    return set(zip(words, words[1:], words[2:]))


def containment(template: str, text: str) -> float:
    return len(shingle_set(template) & shingle_set(text)) / len(shingle_set(template))


def test_corpus_licenses_match_substring_search(spark, corpus):
    result_df = queries.document_licenses(spark, corpus.folder)
    results = collect_by_id(result_df)
    license_by_text = {
        plain(template.text): template.license
        for template in build_standard_templates()
    }
    for doc in corpus.documents.collect():
        text = plain(doc.text)
        expected = {
            name
            for template_text, name in license_by_text.items()
            if template_text in text
        }
        assert results[doc.doc_id].licenses == sorted(expected)
    assert len({name for row in results.values() for name in row.licenses}) == 5
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(result_df))


def test_each_template_matches_only_its_own_license_at_any_offset(spark):
    rng = random.Random(1)
    cases = [
        (template, offset)
        for template in build_standard_templates()
        for offset in range(WINDOW_STRIDE + 1)
    ]
    texts = [
        f"{generate_text(rng, offset)} {template.text}. {generate_text(rng, offset % 3 * 9)}"
        for template, offset in cases
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [
        (results[doc_id].matches, results[doc_id].category)
        for doc_id in range(len(cases))
    ] == [([(template.license, 1.0)], template.category) for template, _ in cases]


def test_reports_exact_containment_for_edited_notices(spark):
    rng = random.Random(2)
    template_text = generate_text(rng, 70)
    texts = [
        f"{generate_text(rng, i)} {replace_random_words(rng, template_text, i % 9)} {generate_text(rng, 30)}"
        for i in range(200)
    ]
    matches_df = find_licenses(
        documents(spark, texts),
        [LicenseTemplate("Made-Up", "permissive", template_text)],
    )
    scores = {
        doc_id: containment(template_text, text) for doc_id, text in enumerate(texts)
    }
    expected = {doc_id: score for doc_id, score in scores.items() if score >= 0.8}
    assert {row.doc_id: row.containment for row in matches_df.collect()} == expected
    assert 80 < len(expected) < 180


@pytest.mark.parametrize("broadcast_keys", [licenses.MAX_BROADCAST_KEYS, 50_000])
def test_identifies_common_license_notices(spark, monkeypatch, broadcast_keys):
    gnu_notice = "It is under the terms of the GNU {} Public License as published by the Free Software "
    gnu_notice += "Foundation, version {}."
    expected = {
        "License: MIT": ["MIT"],
        "Released under the MIT License: enjoy.": ["MIT"],
        "Licensed under GPLv3.": ["GPL-3.0"],
        "Licenced under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.": ["CC-BY-NC-SA-4.0"],
        gnu_notice.format("General", 2): ["GPL-2.0"],
        gnu_notice.format("General", 3)
        + gnu_notice.format("Lesser General", 3): ["GPL-3.0", "LGPL-3.0"],
        "SPDX-License-Identifier: MIT OR GPL-3.0-only": ["GPL-3.0", "MIT"],
        "SPDX-License-Identifier: (ISC AND MIT) OR EPL-2.0": ["EPL-2.0", "ISC", "MIT"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "This is not released under the MIT License.": [],
        "It isn't licensed under the Apache License 2.0.": [],
        "She studied at MIT and holds a driving license.": [],
    }
    monkeypatch.setattr(licenses, "MAX_BROADCAST_KEYS", broadcast_keys)
    results = collect_by_id(scan_licenses(documents(spark, expected)))
    assert {
        text: results[doc_id].licenses for doc_id, text in enumerate(expected)
    } == expected


def test_edited_notices_match_license_with_highest_containment(spark):
    rng = random.Random(4)
    templates = build_standard_templates()
    notices = [
        template.text for template in templates if len(template.text.split()) > 25
    ]
    texts = [
        f"{generate_text(rng, 9)} {replace_random_words(rng, plain(notice), edits)} {generate_text(rng, 9)}"
        for notice in notices
        for edits in (1, 1, 2, 3, 8)
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        scores = {
            (template.license, containment(template.text, text))
            for template in templates
        }
        above_threshold = {match for match in scores if match[1] >= 0.8}
        best_matches = {
            match
            for match in above_threshold
            if match[1] == max(score for _, score in scores)
        }
        assert best_matches <= set(results[doc_id].matches) <= above_threshold
        assert best_matches or doc_id % 5 > 1


@pytest.mark.parametrize("shingles", [1, 2, 5, 9, 14, 60])
def test_lsh_banding_meets_recall_guarantee_at_any_offset(shingles):
    min_similarity = min_window_similarity(shingles, 1.0)
    for start in range(50, 50 + WINDOW_STRIDE):
        windows = (range(i, i + WINDOW_SHINGLES) for i in range(0, 200, WINDOW_STRIDE))
        max_overlap = max(
            sum(start <= i < start + shingles for i in window) for window in windows
        )
        assert (
            max_overlap
            / (WINDOW_SHINGLES + min(shingles, WINDOW_SHINGLES) - max_overlap)
            >= min_similarity
        )
    (banding,) = choose_bandings([shingles], 0.8, 1e-4)
    assert (
        banding.collision_probability(min_window_similarity(shingles, 0.8)) >= 1 - 1e-4
    )


def test_handles_edge_case_rows(spark):
    two_license_text = (
        generate_text(random.Random(3), 60_000)
        + " ALL\nrights  RESERVED; under the MIT-license"
    )
    rows = [
        *enumerate([None, "", "all rights", two_license_text], 1),
        (4, two_license_text),
        (None, "All rights reserved"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "license", "category"
    )
    results = scan_licenses(docs_df).collect()
    assert len(results) == 5
    assert {row.doc_id: (row.licenses, row.category) for row in results} == {
        **dict.fromkeys([1, 2, 3], ([], None)),
        4: (["All-Rights-Reserved", "MIT"], "proprietary"),
        None: (["All-Rights-Reserved"], "proprietary"),
    }
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Short", "permissive", "two words")]
        )
