"""Test text counts against a Python reference, sketches against exact quantiles, and adaptive thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    collect_sorted_rows,
)
from tests.records import columns, tuples
from wardlake.llm import quantile_sketch
from wardlake.llm.quality_rules import filter_documents, evaluate_documents

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_counts_match_python_reference(spread_spark):
    rng = Random(1)
    fragments = [
        "a b c d ",
        "a b c d ",
        "A ",
        "\n",
        "\n",
        "\r\n",
        " \t",
        "😀|",
        " ",
        "\x1c",
        "<$>",
    ]
    passage = generate_prose(rng, 9)
    long_text = generate_prose(rng, 40_000)
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        f"{long_text}\n{long_text[:5_000]}",
    ]
    texts += [
        f"{passage} {generate_prose(rng, word_count)} {passage}"
        for word_count in (41, 42)
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    evaluated_df = evaluate_documents(make_documents_df(spread_spark, texts))
    expected = [
        (doc_id, *reference_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert tuples(evaluated_df, "doc_id", *metric_columns) == expected
    assert evaluated_df.where("base_failed AND kept").isEmpty()


def test_sketches_are_accurate_and_merge_without_loss(spark):
    values = np.append(np.random.default_rng(2).lognormal(0, 3, 4_000), np.zeros(1_000))
    df = columns(spark, all=[""] * 5_001, part=np.arange(5_001) % 7, x=[*values, None])
    full_sketch_df = quantile_sketch.build_sketch(df, ["all"], "x")
    partial_sketches_df = quantile_sketch.build_sketch(df, ["all", "part"], "x")
    assert_same_rows(
        quantile_sketch.merge(partial_sketches_df, ["all"]), full_sketch_df
    )
    probabilities = {"zero": 0.1, "low": 0.25, "median": 0.5, "top": 1.0}
    ((_, count, *estimates),) = tuples(
        quantile_sketch.estimate_quantiles(full_sketch_df, ["all"], probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert (count, estimates) == (
        5_000,
        pytest.approx(exact, rel=quantile_sketch.RELATIVE_ACCURACY),
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    rng = Random(3)

    def generate_plain_text() -> str:
        return generate_prose(rng, 60)

    def generate_markup() -> str:
        return generate_plain_text().replace(".", " **")

    cases = [("en", "news", generate_plain_text(), True) for _ in range(400)]
    cases += [
        ("en", "news", generate_low_quality_text(rng, 60, kind), False)
        for kind in range(40)
    ]
    cases += [("en", None, generate_markup(), True) for _ in range(60)]
    cases += [(None, "wiki", generate_markup(), True) for _ in range(60)]
    cases += [
        ("en", "news", generate_markup(), False),
        ("en", "rare", generate_markup(), False),
    ]
    cases += [
        (None, "rare", generate_markup(), True),
        ("rare", "rare", generate_low_quality_text(rng, 60, 0), False),
    ]
    langs, sources, texts, expected_kept = zip(*cases)
    evaluated_df = evaluate_documents(
        make_documents_df(spark, texts, langs=langs, sources=sources)
    )
    assert tuples(evaluated_df, "doc_id", "kept") == list(enumerate(expected_kept))


def test_filter_preserves_columns_and_duplicate_rows(spark):
    text = generate_prose(Random(4), 50)
    docs_df = make_documents_df(
        spark, [text, text, None, "short", text], ids=[1, 1, 2, 3, None]
    )
    assert collect_sorted_rows(filter_documents(docs_df)) == collect_sorted_rows(
        docs_df.where("doc_id = 1")
    )
    assert filter_documents(make_documents_df(spark, [])).isEmpty()
