"""Tests for quality rules, using a pure Python reference and hand-computed expected values."""

import random
from collections import Counter

from pyspark.sql import functions as F

from runledger.llm.quality import QualityRules, apply_quality_rules
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    edge_case_rows,
    generate_text,
    words_of,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark, jvm_only):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "#*| ",
        "\r\n",
        "\t",
        "\U0001f600 ",
    ]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(150)
    ]
    result_df = apply_quality_rules(documents(spark, rows)).select(*COUNT_COLUMNS)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        reference_counts(*row) for row in rows
    )


def test_removes_boilerplate_per_host_and_rejects_depleted_documents(spark):
    footer = "Subscribe to our letter and read all {} stories of the week right here"
    variants = [
        footer.format(7),
        footer.format(123).upper(),
        "\t" + footer.format(0).replace(" ", "  ") + "\r",
    ]
    rows = [
        (i, f"{generate_text(i, 30)}\n\n{variant}")
        for i, variant in enumerate(variants)
    ]
    rows += [
        (3, f"{variants[0]}\n{generate_text(3, 12)}"),
        (4, generate_text(4, 30)),
        (100, f"{generate_text(5, 30)}\n{variants[0]}"),
    ]
    rows += [(i, generate_text("copied", 30)) for i in range(10, 20)] + [rows[0]]
    docs_df = documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") == 100, "elsewhere")
    )
    result = {row.doc_id: row for row in apply_quality_rules(docs_df).collect()}

    for doc_id in range(3):
        assert result[doc_id].text == generate_text(doc_id, 30) + "\n"
        assert (
            result[doc_id].n_removed_lines,
            result[doc_id].n_removed_words,
            result[doc_id].kept,
        ) == (1, 14, True)
    assert (result[3].base_failed, result[3].depleted, result[3].kept) == (
        False,
        True,
        False,
    )
    assert all(
        result[doc_id].kept and result[doc_id].text == dict(rows)[doc_id]
        for doc_id in (4, 100, 10, 19)
    )


def test_removes_lines_only_above_max_line_share(spark):
    rows = [(i, generate_text(i, 20) + "\nshared line" * (i < 5)) for i in range(20)]
    for max_share, expected_removed in ((0.25, 0), (0.2, 5)):
        result_df = apply_quality_rules(
            documents(spark, rows), rules=QualityRules(max_line_share=max_share)
        )
        assert result_df.agg(F.sum("n_removed_lines")).first()[0] == expected_removed


def test_detects_boilerplate_footers_on_large_host(spark):
    footers = (
        [generate_text("footer", 15)] * 21
        + [generate_text("rarer line", 15)] * 20
        + [""] * 11_000
    )
    rows = [
        (i, f"{generate_text(i, 10)}\n{footer}") for i, footer in enumerate(footers)
    ]
    changed_df = apply_quality_rules(documents(spark, rows)).filter(
        F.col("n_removed_lines") > 0
    )
    assert to_sorted_tuples(
        changed_df.select("doc_id", "depleted")
    ) == to_sorted_tuples((doc_id, True) for doc_id in range(21))


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
