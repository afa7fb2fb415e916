"""Tests for license scanning, using brute-force sliding-window template matching as the reference."""

import random
import re

from martwright.llm.license_templates import TEMPLATES
from martwright.llm.licenses import compute_num_bands, scan_licenses
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    generate_text,
)


def shingles(text: str) -> list[tuple]:
    words = text.split()
    return list(zip(words, words[1:], words[2:]))


def max_containment(text: str, template: str, window_factor: float) -> float:
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    window_size = int(window_factor * len(template_shingles))
    return max(
        len(set(template_shingles) & set(text_shingles[start : start + window_size]))
        for start in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_band_count_is_minimal_for_target_miss_rate():
    num_bands = compute_num_bands(0.2, band_rows=2, miss_rate=1e-3)
    assert (1 - 0.2**2) ** num_bands <= 1e-3 < (1 - 0.2**2) ** (num_bands - 1)


def test_each_template_matches_only_its_own_license(texts):
    documents = [
        f"{generate_text(n, n)}\n{template.upper()}\n{generate_text(30, -n)}"
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(texts(documents)).selectExpr(
        "doc_id", "licenses", "matches[0].first_word"
    )
    assert_same_rows(
        result_df, [(n, [name], n) for n, (name, _) in enumerate(TEMPLATES)]
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_edited_notice_detection_follows_windowed_containment_threshold(texts):
    rng = random.Random(4)
    templates = [
        (f"terms-{size}", generate_text(size, size)) for size in (15, 27, 60, 130)
    ]
    notices = [
        apply_random_edits(rng.choice(templates)[1], rng.randrange(7), n)
        for n in range(150)
    ]
    split_notice = f" {generate_text(900, 'gap')} ".join(
        [templates[2][1][:220], templates[2][1][220:]]
    )
    documents = [
        f"{generate_text(n + 1, f'a{n}')} {notice} {generate_text(9, f'b{n}')}"
        for n, notice in enumerate([*notices, split_notice])
    ]
    licenses_by_doc = dict(
        scan_licenses(texts(documents), templates)
        .select("doc_id", "licenses")
        .collect()
    )
    assert 50 < sum(map(len, licenses_by_doc.values())) < 140
    for doc_id, text in enumerate(documents):
        required = {
            name
            for name, template in templates
            if max_containment(text, template, 1.25) >= 0.8
        }
        allowed = {
            name
            for name, template in templates
            if max_containment(text, template, 3.75) >= 0.8
        }
        assert required <= set(licenses_by_doc[doc_id]) <= allowed


def test_detects_standalone_license_also_contained_in_longer_notice(texts):
    bsd2, bsd3 = (dict(TEMPLATES)[f"BSD-{clauses}-Clause"] for clauses in (2, 3))
    bsd_licenses = ["BSD-2-Clause", "BSD-3-Clause"]
    notices = [
        ([bsd3, bsd2], bsd_licenses),
        ([bsd2, bsd3], bsd_licenses),
        ([bsd3, bsd2, bsd3], bsd_licenses),
        ([bsd3] * 3, bsd_licenses[1:]),
    ]
    cases = [
        (
            f"{generate_text(prefix_words, 'lead')} "
            + f" {generate_text(gap_words, 'gap')} ".join(templates),
            licenses,
        )
        for templates, licenses in notices
        for prefix_words in range(0, 400, 23)
        for gap_words in (0, 7, 60, 1000)
    ]
    cases.append((" ".join([*[bsd3] * 200, bsd2]), bsd_licenses))
    result_rows = (
        scan_licenses(texts([text for text, _ in cases]))
        .select("doc_id", "licenses", "matches")
        .collect()
    )
    assert_same_rows(
        [row[:2] for row in result_rows], enumerate(licenses for _, licenses in cases)
    )
    assert [match.first_word for match in max(result_rows).matches] == [
        0,
        200 * len(re.findall(r"\w+", bsd3)),
    ]


def test_detects_both_licenses_in_adjacent_notices(texts):
    cases = [
        (f"{template_a} and {template_b}", {name_a, name_b})
        for name_a, template_a in TEMPLATES
        for name_b, template_b in TEMPLATES
    ]
    licenses_by_doc = dict(
        scan_licenses(texts([text for text, _ in cases]))
        .select("doc_id", "licenses")
        .collect()
    )
    assert [
        (text, licenses_by_doc[n])
        for n, (text, licenses) in enumerate(cases)
        if licenses - set(licenses_by_doc[n])
    ] == []


def test_detects_notice_with_swapped_halves(texts):
    first_half = generate_text(30, "first")
    second_half = generate_text(30, "second")
    result_df = scan_licenses(
        texts([f"{second_half} {first_half}"]),
        [("terms", f"{first_half} {second_half}")],
    )
    assert result_df.first().licenses == ["terms"]


def test_returns_one_result_per_edge_case_document(table, odd_docs):
    dual_license_text = "All rights reserved. Parts are under the MIT license."
    rows = [
        (None, dual_license_text),
        (5, dual_license_text),
        (5, dual_license_text),
        (10, f"{LONG_TEXT} CC BY-NC 4.0"),
        (11, "All rights"),
    ]
    docs_df = odd_docs.unionByName(
        table("doc_id LONG, text STRING", rows), allowMissingColumns=True
    )
    expected = [(doc_id, []) for doc_id, *_ in EDGE_CASE_DOCUMENTS] + [
        (10, ["CC-BY-NC-4.0"]),
        (11, []),
    ]
    expected += [(doc_id, ["All-Rights-Reserved", "MIT"]) for doc_id in (None, 5, 5)]
    assert_same_rows(scan_licenses(docs_df).select("doc_id", "licenses"), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).collect() == []
