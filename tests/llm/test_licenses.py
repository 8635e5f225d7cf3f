"""Test the license scanner's rare-word index against a brute-force phrase search."""

import re
from random import Random

import pytest

from salesprep.llm import Template, jobs, scan_licenses
from salesprep.llm.license_templates import TEMPLATES
from tests.helpers import column, get_executed_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    write_documents,
    read_parquet_rows,
)

PHRASES = {
    "mit": ["under", "the", "mit", "license"],
    "apache-2": ["apache", "license", "version", "2"],
    "cc-by-nc": ["cc", "by", "nc"],
}


def reference_search(doc_id: int | None, text: str | None) -> tuple:
    lowercase_text = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
    hits = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_index_finds_all_license_name_phrases(spark, medium_source, tmp_path):
    fragments = (
        "under the|MIT|License|Apache License|version 2|2.0|CC|BY-NC|by_nc|ncé|İ".split(
            "|"
        )
    )
    rows = [(n, " ".join(Random(n).choices(fragments, k=80))) for n in range(100)]
    rows += [(row["doc_id"], row["text"]) for row in read_parquet_rows(medium_source)]
    rows += [
        *EDGE_CASE_ROWS,
        (0, "cc by nc"),
        (0, "by nc"),
        (0, LONG_TEXT + " under the MIT\nlicense"),
    ]
    write_documents(tmp_path / "documents.parquet", rows)

    report_df = jobs.license_report(spark, str(tmp_path))
    actual = report_df.collect()
    assert sort_rows(tuple(row[:6]) for row in actual) == sort_rows(
        reference_search(*row) for row in rows
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0
    assert not re.search("Python|Arrow|Exchange|Join", get_executed_plan(report_df))


def test_every_template_matches_its_own_text(spark):
    texts = [f"Some code. {template.text.upper()} More code." for template in TEMPLATES]
    matches_per_doc = column(
        scan_licenses(documents(spark, texts)), "matches", "doc_id"
    )
    for index, (template, matches) in enumerate(zip(TEMPLATES, matches_per_doc)):
        assert (index, template.label, 2, 1.0) in matches
        assert {match.label for match in matches} == {template.label}


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    template = Template("open", "{free to use} by anyone at all {with credit}")
    texts = [
        "free to use by anyone at all with credit",
        "free to use, as we said, by anyone at all with credit",
        "free to use with credit",
        "free to use by anyone at all without credit",
        "use to free by anyone at all with credit",
        "free to use " + "and so on " * 10 + "with credit",
    ]
    matches_per_doc = column(
        scan_licenses(documents(spark, texts), [template]), "matches", "doc_id"
    )
    scores = [[match.score for match in matches] for matches in matches_per_doc]
    assert (
        scores[:2] == [[1], [1]]
        and 0.4 < scores[2][0] < 0.6
        and scores[3:] == [[], [], []]
    )


def test_extra_columns_and_empty_input(odd_docs, no_docs):
    expected = sort_rows((*reference_search(*row)[:2], []) for row in EDGE_CASE_ROWS)
    assert collect_sorted_rows(scan_licenses(odd_docs)) == expected
    assert scan_licenses(no_docs).collect() == []


def test_rejects_template_without_key_phrase(no_docs):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(no_docs, [Template("vague", "no braces here")])
