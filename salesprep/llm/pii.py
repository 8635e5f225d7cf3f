"""PII detection with a skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens. Skip edges connect identical or similar tokens at any
distance, and all share one potential. Loopy belief propagation then passes evidence from
"Dr. Okafor" to a bare "Okafor", or from a number with a country code to the same one without.

Email addresses, IP addresses, card numbers and international phone numbers are matched by regex.
These matches are used as CRF features and are always included in the result.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from random import Random
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.llm.crf import Crf, Graph
from salesprep.llm.pii_examples import Example, annotate
from salesprep.llm.pii_mentions import FEATURES_PER_MENTION, Mention, find_mentions
from salesprep.llm.pii_patterns import PATTERN_KINDS, Span, find_patterns
from salesprep.llm.sampling import bounded_sample
from salesprep.llm.tasks import Columns, make_text_udf, text_or_empty

LABELS = (None, *PATTERN_KINDS, "name", "secret")
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"


@dataclass(frozen=True)
class PiiTagger:
    """PII tagger holding a trained CRF and its feature index. Unknown features map to 0."""

    field: Crf
    features: Mapping[str, int]

    @classmethod
    def train(cls, examples: Sequence[Example]) -> Self:
        """Train on texts annotated with PII spans."""
        doc_mentions = [
            find_mentions(text, find_patterns(text)) for text, _ in examples
        ]
        feature_names = sorted(
            {
                name
                for mentions in doc_mentions
                for mention in mentions
                for name in mention.features
            }
        )
        feature_index = {name: index for index, name in enumerate(feature_names, 1)}
        labels = [
            _mention_label(mention, spans)
            for mentions, (_, spans) in zip(doc_mentions, examples)
            for mention in mentions
        ]
        graph = _build_graph(doc_mentions, feature_index)
        return cls(
            Crf.train(
                graph, np.array(labels, int), len(feature_names) + 1, len(LABELS)
            ),
            feature_index,
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        examples: int = 500,
        max_example_length: int = 10_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Train on an unlabelled corpus by automatically annotating a sample of it.

        At most ``examples`` documents are sampled by id hash and split into passages of up to
        ``max_example_length`` characters. Random passages are taken from the documents
        round-robin until there are ``examples``. Any shortfall is padded with empty texts.
        """
        if max_example_length < 1:
            raise ValueError(
                f"a passage needs at least one character, not {max_example_length}"
            )
        texts_df = docs.select(
            column_by_name(id_column).alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        kernel = partial(_split_block, max_example_length)
        split_udf = make_text_udf(docs.sparkSession, kernel, "passages array<string>")
        passages_df = bounded_sample(texts_df, examples).select(
            F.posexplode(split_udf(F.col("text"))["passages"]).alias("turn", "text")
        )
        sample_df = passages_df.orderBy("turn", F.xxhash64("text")).limit(examples)
        texts = sorted(row.text for row in sample_df.collect())
        texts += [""] * (examples - len(texts))
        return cls.train([annotate(text, seed) for seed, text in enumerate(texts)])

    def find(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and PII ``spans``, sorted by kind (in ``LABELS`` order), then start.

        Offsets are in code points and the end is exclusive. ``by_pattern`` marks regex matches,
        which may overlap across kinds; spans predicted by the CRF never overlap other spans.
        Null or empty texts have no spans, and long texts are processed as a single graph. Ids
        are passed through, other columns are ignored, and empty input gives an empty result.
        """
        tag_udf = make_text_udf(
            docs.sparkSession, self._find_in_block, f"spans {SPANS_TYPE}"
        )
        return docs.select(
            column_by_name(id_column),
            tag_udf(text_or_empty(text_column))["spans"].alias("spans"),
        )

    def redact(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Replace each PII span with its kind, e.g. ``[EMAIL]``. Null texts are preserved."""
        redact_udf = make_text_udf(docs.sparkSession, self._redact_block, "text string")
        redacted = F.when(
            column_by_name(text_column).isNotNull(),
            redact_udf(text_or_empty(text_column))["text"],
        )
        return docs.withColumn(text_column, redacted)

    def tag(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return the PII spans of each text, in the same format as ``find``."""
        patterns = [find_patterns(text) for text in texts]
        doc_mentions = list(map(find_mentions, texts, patterns))
        labels = iter(
            self.field.marginals(_build_graph(doc_mentions, self.features)).argmax(
                axis=1
            )
        )
        return [
            sorted(
                [(*span, True) for span in matched]
                + [(*span, False) for span in predicted],
                key=lambda span: (LABELS.index(span[0]), span[1]),
            )
            for matched, predicted in zip(
                patterns,
                (_extract_spans(mentions, labels) for mentions in doc_mentions),
            )
        ]

    def _find_in_block(self, block: list[bytes]) -> Columns:
        return {"spans": self.tag([text.decode(errors="replace") for text in block])}

    def _redact_block(self, block: list[bytes]) -> Columns:
        texts = [text.decode(errors="replace") for text in block]
        return {"text": list(map(_mask_spans, texts, self.tag(texts)))}


def _split_block(length: int, block: list[bytes]) -> Columns:
    return {
        "passages": [
            _split_passages(text.decode(errors="replace"), length) for text in block
        ]
    }


def _split_passages(text: str, length: int) -> list[str]:
    """Split text into deterministically shuffled passages, preferring sentence or word breaks."""
    passages, start = [], 0
    while start < len(text):
        end, midpoint = start + length, start + length // 2
        if end < len(text):
            sentence_end = max(
                text.rfind(delimiter, midpoint, end) for delimiter in (". ", "\n")
            )
            end = sentence_end + 1 or text.rfind(" ", midpoint, end) + 1 or end
        passages.append(text[start:end])
        start = end
    Random(text).shuffle(passages)
    return passages


def _mention_label(mention: Mention, spans: Sequence[Span]) -> int:
    overlapping_kinds = (
        kind
        for kind, start, end in spans
        if start < mention.end and mention.start < end
    )
    return LABELS.index(next(overlapping_kinds, None))


def _build_graph(
    doc_mentions: Sequence[Sequence[Mention]], feature_index: Mapping[str, int]
) -> Graph:
    """Build a single graph for all documents, with no edges between documents.

    Each mention has a skip edge to the first mention with the same key. This keeps the edge
    count linear while leaving any two such mentions at most two hops apart.
    """
    nodes = []
    attached_edges = []
    detached_edges = []
    skip_edges = []
    for mentions in doc_mentions:
        first_node_by_key, previous_index = {}, None
        for mention in mentions:
            node = len(nodes)
            nodes.append([feature_index.get(name, 0) for name in mention.features])
            if previous_index == mention.index - 1:
                (attached_edges if mention.is_attached else detached_edges).append(
                    (node - 1, node)
                )
            if first_node_by_key.setdefault(mention.key, node) != node:
                skip_edges.append((first_node_by_key[mention.key], node))
            previous_index = mention.index
    edges = [
        np.array(pairs, np.int32).reshape(-1, 2)
        for pairs in (attached_edges, detached_edges, skip_edges)
    ]
    return Graph(np.array(nodes, np.int32).reshape(-1, FEATURES_PER_MENTION), edges)


def _extract_spans(mentions: Sequence[Mention], labels: Iterator[int]) -> list[Span]:
    """Convert labelled mentions outside regex matches into spans.

    Attached mentions of the same kind are merged. Names must be alphabetic, and all other kinds
    must contain a digit.
    """
    spans = []
    for mention, kind in zip(mentions, map(LABELS.__getitem__, labels)):
        if kind and not mention.pattern and (kind == "name") == mention.key.isalpha():
            continues_span = (
                spans and spans[-1].kind == kind and spans[-1].end + 1 == mention.start
            )
            start = (
                spans.pop().start
                if continues_span and mention.is_attached
                else mention.start
            )
            spans.append(Span(kind, start, mention.end))
    return spans


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
