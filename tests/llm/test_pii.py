"""Test PII patterns against reference regexes, and the extra entities the skip-chain CRF detects.

All names, addresses, numbers and secrets here are synthetic test data.
"""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pytest

from salesprep.llm import PiiTagger, jobs
from salesprep.llm.crf import Crf, Graph
from salesprep.llm.pii_examples import annotate
from salesprep.llm.pii_patterns import find_patterns
from tests.helpers import column
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_parquet_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(text)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def get_non_regex_entities(tagger: PiiTagger, text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, is_regex_match in tagger.tag([text])[0]
        if not is_regex_match
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_source):
    return PiiTagger.fit(jobs.load_corpus_table(spark, medium_source))


def test_patterns_match_reference_regexes():
    fragments = [
        *"a_@.- ()+1é🍋٣",
        *"b.c|@x.y|25|256|007.|1.2.|4111 1111|1111-1111|+44 20".split("|"),
    ]
    texts = ["".join(Random(seed).choices(fragments, k=40)) for seed in range(5000)]
    expected = [find_reference_pii_spans(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == set(PII_RULES)
    assert [find_patterns(text) for text in texts] == expected


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "@", " @a.b", "+1 "])
def test_repetitive_input_avoids_quadratic_runtime(tagger, unit):
    assert {span[0] for span in tagger.tag([unit * 100_000 + "x"])[0]} <= {"ip"}


def test_report_includes_all_pattern_matches_and_does_not_flag_clean_texts(
    spark, medium_source
):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(medium_source)}
    report = jobs.personal_data_report(spark, medium_source).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        matches = find_reference_pii_spans(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert list(row[1:5]) == [
            sum(match[0] == kind for match in matches) for kind in PII_RULES
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert row.spans == "" or re.search(r"@|\d\d", texts[row.doc_id])


@pytest.mark.parametrize(
    ("introduction", "echo", "span"),
    [
        ("Dr. Okafor arrived.", "Then OKAFOR left for Rome.", ("name", "OKAFOR")),
        ("Dear Ana Ruiz, welcome.", "We saw Ruiz later.", ("name", "Ruiz")),
        (
            "Reach +44 20 7946 0958 now.",
            "Or try 020 7946 0958 too.",
            ("phone", "020 7946 0958"),
        ),
        (
            "password: tr0mbone77",
            "Forget tr0mbone77 and a1b2c3d4.",
            ("secret", "tr0mbone77"),
        ),
    ],
)
def test_label_propagates_to_distant_mention(tagger, introduction, echo, span):
    assert (
        get_non_regex_entities(
            tagger, f"{introduction} {generate_text(0, 5000)}. {echo}"
        )[-1]
        == span
    )
    assert (
        get_non_regex_entities(
            tagger, f"{echo} {generate_text(0, 5000)}. {introduction}"
        )[0]
        == span
    )
    assert (
        get_non_regex_entities(tagger, f"That was the name. {span[1]} went on. {echo}")
        == []
    )
    assert get_non_regex_entities(tagger, echo) == []


def test_repeated_mentions_cause_no_false_positives_or_negatives(tagger):
    assert (
        get_non_regex_entities(tagger, "Mr. Vale came. " + "Then Vale ran. " * 50)
        == [("name", "Vale")] * 51
    )
    assert (
        get_non_regex_entities(
            tagger, "Mind the name. The dog sat. " + "The cat ran. " * 50
        )
        == []
    )


@pytest.mark.parametrize("cue", ["My name is", "We met Dr.", "Dear"])
@pytest.mark.parametrize(
    "name", ["Anna Maria Schmidt", "Juan Pablo Luis Ortega Vidal Soto"]
)
def test_detects_full_multiword_name_and_later_mentions(tagger, cue, name):
    last_name = name.split()[-1]
    assert get_non_regex_entities(
        tagger, f"{cue} {name}, and so on. Then {last_name} left."
    ) == [
        ("name", name),
        ("name", last_name),
    ]


def test_name_span_stops_at_sentence_boundary(tagger):
    text = "We met Dr. Anna Maria Schmidt. The New York Times wrote about it."
    assert get_non_regex_entities(tagger, text) == [("name", "Anna Maria Schmidt")]


def test_lowercase_word_does_not_suppress_name_mentions(tagger):
    text = "Dr. Brown arrived. The dog was brown. Then Brown left. We thank Brown."
    assert get_non_regex_entities(tagger, text) == [("name", "Brown")] * 3
    assert (
        get_non_regex_entities(
            tagger, "That was the name. Brown dogs ran. Brown cats are brown."
        )
        == []
    )


def test_held_out_precision_and_recall(tagger):
    examples = [
        annotate(f"{generate_text(seed)}. " * 5, seed) for seed in range(5000, 5300)
    ]
    tagged = tagger.tag([text for text, _ in examples])

    def to_char_labels(spans_by_text) -> set:
        spans = [
            (n, *span[:3]) for n, spans in enumerate(spans_by_text) for span in spans
        ]
        return {
            (n, kind, offset)
            for n, kind, start, end in spans
            for offset in range(start, end)
        }

    actual = to_char_labels(tagged)
    expected = to_char_labels(spans for _, spans in examples)
    assert len(actual & expected) > 0.93 * max(len(actual), len(expected))


@pytest.mark.parametrize(("count", "sources"), [(30, 20), (4, 4)])
def test_fit_samples_passages_from_long_texts(spark, monkeypatch, count, sources):
    texts = [
        " ".join(f"Text {n} has line {line}." for line in range(3000))
        for n in range(count)
    ]
    sample = []

    def annotate_spy(text: str, seed: int):
        sample.append(text)
        return annotate(text, seed)

    monkeypatch.setattr("salesprep.llm.pii.annotate", annotate_spy)
    PiiTagger.fit(documents(spark, texts), examples=20)
    assert len(set(sample) - {""}) == 20
    assert all(len(passage) <= 10_000 and passage.endswith(".") for passage in sample)
    assert all(passage in texts[int(passage.split()[1])] for passage in sample)
    assert len({passage.split()[1] for passage in sample}) == sources


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(4, 3)), rng.normal(0, 0.4, (2, 3, 3)))
    edges = [np.array([[0, 1], [1, 2], [2, 3]]), np.array([[0, 3]])]
    exact = np.zeros((4, 3))
    for labels in product(range(3), repeat=4):
        pairwise_scores = [
            crf.pairwise[n, labels[a], labels[b]] for n in (0, 1) for a, b in edges[n]
        ]
        exact[range(4), labels] += np.exp(
            crf.unary[range(4), labels].sum() + sum(pairwise_scores)
        )
    beliefs = crf.marginals(Graph(np.arange(4)[:, None], edges))
    np.testing.assert_allclose(
        beliefs, exact / exact.sum(axis=1, keepdims=True), atol=0.01
    )


def test_redaction(spark, tagger):
    texts = [
        None,
        "🍋 Mr. Vale, vale@example.org, 10.0.0.1",
        f"{LONG_TEXT} to 4111-1111-1111-1111.",
    ]
    masked = column(tagger.redact(documents(spark, texts)), "text", "doc_id")
    assert masked == [None, "🍋 Mr. [NAME], [EMAIL], [IP]", f"{LONG_TEXT} to [CARD]."]


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = PiiTagger.fit(odd_docs).find(odd_docs)
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert PiiTagger.fit(no_docs, examples=20).find(no_docs).collect() == []
