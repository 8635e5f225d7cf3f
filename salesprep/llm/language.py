"""Two-stage language identification: predict the family, then the language within the family.

Both stages use linear support vector machines (SVMs) over hashed byte n-grams. Each family has a
one-vs-rest classifier. Within a family, each language pair has a one-vs-one classifier, which
can focus on the few features that distinguish closely related languages.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import column_by_name
from salesprep.llm.sampling import bounded_sample_by_label
from salesprep.llm.tasks import Columns, make_text_udf, text_or_empty
from salesprep.llm.terms import (
    count_byte_ngrams,
    sqrt_frequencies,
    stack_vectors,
    windows,
)

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 4
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# At 16 KB per classifier, the broadcast model stays within 32 MB.
MAX_CLASSIFIERS = 2048
SVM_PENALTY = 1.0
EPOCHS = 15
# Gives a text on the SVM margin a confidence of 95%.
MARGIN_SLOPE = 3.0

BinaryProblem = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageIdentifier:
    """The languages in each family, and the SVM weights for each binary classification problem."""

    families: Mapping[str, tuple[str, ...]]
    machines: Mapping[BinaryProblem, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        examples_per_side: int = 1000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "lang",
    ) -> Self:
        """Train the binary classifiers on the labelled rows, one Spark task per classifier.

        At most ``examples_per_side`` full texts are sampled per language, by a hash of the id.
        If a positive or negative class has several languages, that quota is split between them.
        """
        spark = docs.sparkSession
        label = column_by_name(label_column).cast("string").alias("label")
        rows = docs.select(
            column_by_name(id_column).alias("id"),
            label,
            text_or_empty(text_column).alias("text"),
        )
        sample, languages = bounded_sample_by_label(rows, examples_per_side)
        languages_by_family = _group_by_family(languages, families)
        problems = _binary_problems(languages_by_family)
        if len(problems) > MAX_CLASSIFIERS:
            raise ValueError(
                f"{len(problems)} machines are too many: name smaller families"
            )
        quota_rows = [
            (
                classifier_id,
                language,
                sign,
                ceil(examples_per_side / len(class_languages)),
            )
            for classifier_id, problem in enumerate(problems)
            for sign, class_languages in zip((1, -1), problem)
            for language in class_languages
        ]
        quotas = spark.createDataFrame(
            quota_rows, "machine int, label string, sign int, quota int"
        )
        features = make_text_udf(spark, _serialise_features, "vector binary")(
            F.col("text")
        )
        trained = (
            sample.select("label", "rank", features["vector"].alias("vector"))
            .join(F.broadcast(quotas), "label")
            .filter("rank <= quota")
            .repartitionById(max(1, len(problems)), "machine")
            .groupBy("machine")
            .applyInArrow(_train_binary_classifier, "machine int, weights binary")
        )
        weights = {
            problems[i]: np.frombuffer(blob, np.float32)
            for i, blob in trained.collect()
        }
        return cls(languages_by_family, weights)

    def predict(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``lang_pred``, ``score`` and ``family`` for each input row.

        The score ranges from 0 to 1 and increases with the predicted class's minimum margin in
        each stage. Ties are broken by larger margin, then by name. Null texts and texts without
        letters get ``und`` with score 0, as does every text if there was no training data. Long
        texts are not truncated, ids are passed through, other columns are ignored, and empty
        input gives empty output.
        """
        schema = "lang_pred string, score double, family string"
        identify_udf = make_text_udf(docs.sparkSession, self._identify_block, schema)
        predictions = docs.select(
            column_by_name(id_column),
            identify_udf(text_or_empty(text_column)).alias("_found"),
        )
        return predictions.select(column_by_name(id_column), "_found.*")

    @cached_property
    def _family_weights(self) -> np.ndarray:
        return np.stack(
            [self.machines[problem] for problem in _family_problems(self.families)]
        )

    def _identify_block(self, texts: list[bytes]) -> Columns:
        return dict(
            zip(["lang_pred", "score", "family"], zip(*map(self._identify, texts)))
        )

    def _identify(self, text: bytes) -> tuple[str, float, str]:
        if not self.families or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED_LANGUAGE, 0.0, UNDETERMINED_LANGUAGE
        vector = _features(text)
        family, family_margin = self._choose_family(vector)
        language, margin = self._choose_language(vector, self.families[family])
        return (
            language,
            _margin_to_confidence(family_margin) * _margin_to_confidence(margin),
            family,
        )

    def _choose_family(self, vector: np.ndarray) -> tuple[str, float]:
        names = list(self.families)
        if len(names) == 1:
            return names[0], np.inf
        margins = self._family_weights @ vector
        second_best, best = np.sort(margins)[-2:]
        return names[margins.argmax()], (best - second_best) / 2

    def _choose_language(
        self, vector: np.ndarray, languages: tuple[str, ...]
    ) -> tuple[str, float]:
        margins = np.full((len(languages), len(languages)), np.inf)
        for i, j in combinations(range(len(languages)), 2):
            margins[i, j] = self.machines[(languages[i],), (languages[j],)] @ vector
            margins[j, i] = -margins[i, j]
        votes_and_margins = list(zip((margins > 0).sum(axis=1), margins.min(axis=1)))
        best_index = votes_and_margins.index(max(votes_and_margins))
        return languages[best_index], margins[best_index].min()


def train_svm(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit hinge-loss SVM weights to +1/-1 labels by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(vectors.shape[1], np.float32)
    alphas = np.zeros(len(vectors))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(np.flatnonzero(squared_norms)):
            violation = 1 - labels[row] * (weights @ vectors[row])
            new_alpha = min(
                max(alphas[row] + violation / squared_norms[row], 0), SVM_PENALTY
            )
            if new_alpha != alphas[row]:
                weights += (
                    np.float32((new_alpha - alphas[row]) * labels[row]) * vectors[row]
                )
                alphas[row] = new_alpha
    return weights


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, tuple[str, ...]]:
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    grouped = defaultdict(tuple)
    for language in sorted(languages):
        grouped[family_by_language.get(language, language)] += (language,)
    return dict(sorted(grouped.items()))


def _family_problems(families: Mapping[str, tuple[str, ...]]) -> list[BinaryProblem]:
    languages = [language for members in families.values() for language in members]
    one_vs_rest = {
        members: tuple(lang for lang in languages if lang not in members)
        for members in families.values()
    }
    return [(members, rest) for members, rest in one_vs_rest.items() if rest]


def _binary_problems(families: Mapping[str, tuple[str, ...]]) -> list[BinaryProblem]:
    pairs = [pair for members in families.values() for pair in combinations(members, 2)]
    return _family_problems(families) + [
        ((positive,), (negative,)) for positive, negative in pairs
    ]


def _train_binary_classifier(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("label", "ascending"), ("rank", "ascending")])
    weights = train_svm(
        stack_vectors(examples["vector"].to_pylist()), examples["sign"].to_numpy()
    )
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _margin_to_confidence(margin: float) -> float:
    return float(1 + np.tanh(MARGIN_SLOPE * margin / 2)) / 2


def _features(text: bytes) -> np.ndarray:
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for window in windows(text):
        if (
            words := window.decode(errors="ignore")
            .lower()
            .encode()
            .translate(LETTERS_ONLY)
            .split()
        ):
            counts += count_byte_ngrams(
                b" %b " % b" ".join(words), MAX_NGRAM_LENGTH, FEATURE_BITS
            )
    return sqrt_frequencies(counts)


def _serialise_features(texts: list[bytes]) -> Columns:
    return {"vector": [_features(text).tobytes() for text in texts]}
