"""Test source mixing against hand-computed water-filling targets and check sampling error."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesprep.llm import jobs, mix_sources
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_sorted_rows,
    read_parquet_rows,
)


def corpus(spark, doc_counts: dict):
    """Build the given number of documents per source, each of one to five words (mean three)."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "word " * (1 + n % 5), source) for n, source in enumerate(sources)]
    return make_documents_df(spark, rows, ", source string")


def validate_and_get_targets(report: list) -> dict:
    """Assert that each source's sampled size is close to its target and return the targets."""
    by_source = defaultdict(list)
    for row in report:
        assert row.taken == row.copies * row.size and row.copies <= 3
        by_source[row.source].append(row)
    for rows in by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(r.size for r in rows) / 2
        )
    return {source: rows[0].target for source, rows in by_source.items()}


def test_sample_corpus_targets_are_proportional_to_weights(spark, medium_source):
    docs = read_parquet_rows(medium_source)
    report = jobs.source_mix(spark, medium_source).collect()
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert sorted(row[:2] for row in report) == sorted(sizes.items())
    weights = {
        name: 1 + n % 3
        for n, name in enumerate(sorted({doc["source"] for doc in docs}))
    }
    words_per_weight = sum(sizes.values()) / sum(weights.values())
    assert validate_and_get_targets(report) == pytest.approx(
        {s: w * words_per_weight for s, w in weights.items()}
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = corpus(spark, {"B": 20_000, "a": 5, "é": 3_500, None: 2_500})
    # 78,015 words for the weights 1, 2, 3, 1. "a" is capped, then "é", then the null source.
    expected = {"B": 23_970, "a": 45, "é": 31_500, None: 22_500}
    actual = validate_and_get_targets(
        mix_sources(docs_df, [1, 2, 3]).report().collect()
    )
    assert actual == pytest.approx(expected)


def test_short_documents_fill_budget_when_long_document_does_not_fit(spark):
    rows = [
        (n, "word " * (1000 if n % 20 == 0 else 30), f"s{n // 400}")
        for n in range(4000)
    ]
    report_df = mix_sources(
        make_documents_df(spark, rows, ", source string"), [1], share=1.4
    ).report()
    assert set(validate_and_get_targets(report_df.collect())) == {
        f"s{n}" for n in range(10)
    }
    errors = (
        report_df.groupBy("source")
        .agg(F.expr("abs(sum(taken) - max(target))"))
        .collect()
    )
    assert max(error for _, error in errors) <= 15


def test_budget_is_filled_despite_oversized_documents_or_many_duplicates(spark):
    rows = [(n, "word " * 2, f"s{n // 2000}") for n in range(12_000)]
    rows += [(-n, "word " * 4000, f"s{n}") for n in range(3)]
    rows += [(-n, "word " * 4, f"s{n}") for n in range(3, 6)] * 1000
    mixture = mix_sources(
        make_documents_df(spark, rows, ", source string"), [1], share=0.45
    )
    expected = [(f"s{n}", 3600) for n in range(6)]
    assert (
        collect_sorted_rows(mixture.report().groupBy("source").sum("taken")) == expected
    )
    word_count = F.sum(F.regexp_count("text", F.lit("word")))
    assert (
        collect_sorted_rows(mixture.documents().groupBy("source").agg(word_count))
        == expected
    )


def test_fractional_epoch_matches_first_fit_over_all_documents(spark):
    rows = [
        (n, "w " * (3 + (n % 41) ** 2), [None, "a", "b"][n % 3]) for n in range(3000)
    ]
    docs_df = make_documents_df(spark, rows, ", source string")
    sort_keys = dict(
        docs_df.selectExpr("doc_id", "xxhash64(0, doc_id, text) >>> 1").collect()
    )
    report = mix_sources(docs_df, [1, 2, 3], share=0.3).report().collect()
    for source, remaining in validate_and_get_targets(report).items():
        selected_ids, skipped = set(), []
        for row in sorted(
            (r for r in report if r.source == source), key=lambda r: sort_keys[r.id]
        ):
            if row.size <= remaining:
                selected_ids.add(row.id)
                remaining -= row.size
            else:
                skipped.append(row)
        if (smallest := min(skipped, key=lambda r: r.size)).size <= 2 * remaining:
            selected_ids.add(smallest.id)
        assert {
            row.id for row in report if row.source == source and row.copies
        } == selected_ids


def test_named_weights_with_unreachable_budget(spark):
    mixture = mix_sources(
        corpus(spark, {"a": 10, "b": 10, None: 5}), {"a": 1, None: 9}, share=50
    )
    assert validate_and_get_targets(mixture.report().collect()) == {
        "a": 90,
        "b": 0,
        None: 45,
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = corpus(spark, {"a": 200, "b": 100})
    baseline = collect_sorted_rows(mix_sources(docs_df, [1]).documents())
    assert (
        collect_sorted_rows(mix_sources(docs_df.repartition(7), [1]).documents())
        == baseline
    )
    assert (
        collect_sorted_rows(mix_sources(docs_df, [1], seed=1).documents()) != baseline
    )


def test_edge_case_rows_are_upsampled_as_reported(odd_docs):
    docs_df = odd_docs.withColumn("source", F.expr("if(doc_id <= 3, 'blank', NULL)"))
    mixture = mix_sources(docs_df, [1], share=2)
    assert validate_and_get_targets(mixture.report().collect())["blank"] == 0
    mixed_df = mixture.documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(mixed_df.select("doc_id", "text"))) == Counter(
        EDGE_CASE_ROWS[3:] * 2
    )


def test_empty_input(no_docs):
    mixture = mix_sources(no_docs, [1, 2, 3])
    assert mixture.report().collect() == mixture.documents().collect() == []


@pytest.mark.parametrize("weights", [[], [1, -1], {"a": float("nan")}])
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(no_docs, weights)
