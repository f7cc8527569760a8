"""Tests for license scanning, using injected notices and a brute-force containment reference."""

import math
import random

from runledger.llm.license_templates import standard_templates
from runledger.llm.licenses import LicenseSearchConfig, scan_licenses
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
)

TEMPLATE_SCHEMA = "license STRING, category STRING, text STRING"


def max_containment(text: str, template: str) -> float:
    text_shingles, template_shingles = (
        list(zip(words, words[1:], words[2:]))
        for words in (text.split(), template.split())
    )
    stride = 2 ** math.ceil(math.log2(len(template_shingles) * 1.25))
    windows = (
        set(text_shingles[start : start + 2 * stride])
        for start in range(0, len(text_shingles), stride)
    )
    return max(
        len(window & set(template_shingles)) / len(set(template_shingles))
        for window in windows
    )


def test_each_standard_notice_matches_only_its_license(spark, jvm_only):
    templates = standard_templates(spark).collect()
    rows = [
        (
            i,
            f"{generate_text(i, i * 7)}\n/* {template.text.upper()} */ {generate_text(-i, 20)}",
        )
        for i, template in enumerate(templates)
    ]
    result_df = scan_licenses(documents(spark, rows + edge_case_rows())).select(
        "doc_id", "licenses", "category"
    )
    expected = [
        (i, [template.license], template.category)
        for i, template in enumerate(templates)
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        expected + [(doc_id, [], None) for doc_id, _ in edge_case_rows()]
    )


def test_detects_titles_spdx_tags_other_versions_and_edited_notices(spark):
    cases = [
        ("# MIT License", ["MIT"]),
        ("SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("under the terms of the MIT License", ["MIT"]),
        ("under CC BY-SA 3.0", ["CC-BY-SA-3.0"]),
        ("GPLv2", ["GPL-2.0"]),
        ("a license from MIT for an Apache 2.0 server", []),
    ]
    notices = {
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    }
    # Simulate edits by replacing each word of a notice in turn.
    for name, notice in notices.items():
        words = notice.split()
        cases += [
            (" ".join([*words[:i], "changed", *words[i + 1 :]]), [name])
            for i in range(len(words))
        ]
    rows = [
        (i, f"{generate_text(i, i)}\n{text}\n{generate_text(-i, 9)}")
        for i, (text, _) in enumerate(cases)
    ]
    result = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [
        text
        for (text, expected), row in zip(cases, result, strict=True)
        if row.licenses != expected
    ] == []


def test_reports_match_spans_and_most_restrictive_category(spark):
    text = f"Released under the MIT License. {generate_text(1, 30_000)} All rights\nreserved. Under the MIT license."
    first, second = scan_licenses(
        documents(spark, [(None, text), (None, text)])
    ).collect()
    assert first == second and (first.licenses, first.category) == (
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    )
    assert [
        (match.start, match.stop, match.containment) for match in first.matches
    ] == [(1, 5, 1), (30_005, 30_008, 1)]


def test_lsh_search_matches_exact_containment(spark):
    rng = random.Random(4)
    templates = {
        f"L{size}": generate_text(f"template {size}", size)
        for size in (3, 9, 25, 40, 77, 300)
    }
    rows = []
    for i in range(120):
        notices = [
            replace_random_words(text, rng.randint(0, 3), i)
            for text in rng.sample(list(templates.values()), 2)
        ]
        rows.append((i, " ".join([generate_text(i, rng.randint(1, 90)), *notices])))
    edge_case_templates = [
        ("short", None, "two words"),
        ("none", None, None),
        (None, None, templates["L9"]),
    ]
    templates_df = spark.createDataFrame(
        [(name, None, text) for name, text in templates.items()] + edge_case_templates,
        TEMPLATE_SCHEMA,
    )
    result = scan_licenses(
        documents(spark, rows), templates_df.union(templates_df)
    ).collect()

    exact_scores = {
        (doc_id, name): max_containment(text, template)
        for doc_id, text in rows
        for name, template in templates.items()
    }
    actual = {
        (row.doc_id, match.license): match.containment
        for row in result
        for match in row.matches
    }
    assert actual == {
        pair: containment
        for pair, containment in exact_scores.items()
        if containment >= 0.85
    }
    assert min(actual.values()) < 0.9


def test_band_count_bounds_false_negative_probability():
    for config in (
        LicenseSearchConfig(),
        LicenseSearchConfig(rows_per_band=2, max_miss_chance=0.01),
    ):
        assert (
            1 - config.lowest_similarity**config.rows_per_band
        ) ** config.bands <= config.max_miss_chance


def test_empty_corpus_or_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    result_df = scan_licenses(
        documents(spark, [(1, "All rights reserved")]),
        spark.createDataFrame([], TEMPLATE_SCHEMA),
    )
    assert to_sorted_tuples(result_df) == [(1, [], None, [])]
