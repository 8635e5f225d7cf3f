"""A unigram model over subword pieces, marginalised over all segmentations of a word."""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from math import exp, inf, log, log1p
from os.path import commonprefix
from typing import Self

from sentencepiece import SentencePieceProcessor

# SentencePiece encodes a word's leading space as this character.
WORD_START = "▁"


@dataclass(frozen=True)
class PieceModel:
    """The natural log probability of each piece. Words are segmented with a leading space."""

    log_probs: Mapping[bytes, float]

    @classmethod
    def from_sentencepiece(cls, model_proto: bytes) -> Self:
        """Build a model from the pieces and scores of an existing SentencePiece vocabulary.

        Unigram scores are already log probabilities. BPE scores are integers that only rank the
        pieces, so they are converted to probabilities using Zipf's law. Bytes missing from the
        vocabulary get the minimum probability, so that every word can be segmented.
        """
        vocabulary = SentencePieceProcessor(model_proto=model_proto)
        special_token_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_byte,
        )
        scores = {
            vocabulary.id_to_piece(i)
            .replace(WORD_START, " ")
            .encode(): vocabulary.get_score(i)
            for i in range(len(vocabulary))
            if not any(check(i) for check in special_token_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {piece: -log(rank) for rank, piece in enumerate(ranked, 1)}
        min_score = min(scores.values())
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        log_normaliser = log(sum(map(exp, scores.values())))
        return cls({piece: score - log_normaliser for piece, score in scores.items()})

    def blended(self, counts: Mapping[bytes, float], weight: float) -> Self:
        """Interpolate the model with normalised ``counts``, which get ``weight`` of the mass."""
        if not weight or not (total := sum(counts.values())):
            return self
        return type(self)(
            {
                piece: log(
                    (1 - weight) * exp(score) + weight * counts.get(piece, 0) / total
                )
                for piece, score in self.log_probs.items()
            }
        )

    def scaled(self, factor: float) -> Self:
        """Return a copy with each piece's probability multiplied by ``factor``."""
        return type(self)(
            {piece: score + log(factor) for piece, score in self.log_probs.items()}
        )

    def log_likelihoods(self, words: Iterable[bytes]) -> Iterator[float]:
        """Yield each word's log likelihood, marginalised over all its segmentations."""
        lattice = _Lattice(self._endings)
        for word in words:
            lattice.move_to(b" " + word)
            yield lattice.forward[-1]

    def expected_uses(
        self, word_counts: Iterable[tuple[bytes, int]]
    ) -> dict[bytes, float]:
        """Return the expected count of each piece, given (word, count) pairs."""
        lattice = _Lattice(self._endings)
        for word, count in word_counts:
            lattice.move_to(b" " + word)
            lattice.flow[-1] += count
        lattice.move_to(b"")
        return lattice.uses

    @cached_property
    def _endings(self) -> dict[bytes, float]:
        """Piece log probabilities, plus piece suffixes at -inf so a backward search continues."""
        suffixes = {
            piece[start:]: -inf
            for piece in self.log_probs
            for start in range(len(piece))
        }
        return suffixes | self.log_probs


class _Lattice:
    """A segmentation lattice that reuses the common prefix of consecutive (ideally sorted) texts.

    ``forward`` holds, for each position, the log probability of all segmentations up to it.
    ``flow`` holds the expected number of paths through it not yet accumulated into ``uses``.
    """

    def __init__(self, suffix_scores: Mapping[bytes, float]) -> None:
        self.lookup, self.text = suffix_scores.get, b""
        self.forward = array("d", [0])
        self.flow = array("d", [0])
        self.uses = defaultdict(float)

    def move_to(self, text: bytes) -> None:
        prefix_length = len(commonprefix([self.text, text]))
        self._retreat(prefix_length)
        self.text = text
        self._advance(prefix_length)

    def _advance(self, prefix_length: int) -> None:
        """Run the forward pass in log space for the positions after ``prefix_length``."""
        text = self.text
        lookup = self.lookup
        forward = self.forward
        for end in range(prefix_length + 1, len(text) + 1):
            total, start = -inf, end - 1
            while start >= 0 and (score := lookup(text[start:end])) is not None:
                if score > -inf:
                    path_score = forward[start] + score
                    larger, smaller = (
                        (path_score, total)
                        if path_score > total
                        else (total, path_score)
                    )
                    total = larger + log1p(exp(smaller - larger))
                start -= 1
            forward.append(total)
            self.flow.append(0)

    def _retreat(self, prefix_length: int) -> None:
        """Pop positions after ``prefix_length``, propagating flow backward and updating ``uses``."""
        text = self.text
        lookup = self.lookup
        forward = self.forward
        flow = self.flow
        for end in range(len(text), prefix_length, -1):
            total = forward.pop()
            path_count = flow.pop()
            start = end - 1
            while (
                path_count
                and start >= 0
                and (score := lookup(piece := text[start:end])) is not None
            ):
                if score > -inf:
                    expected_count = path_count * exp(forward[start] + score - total)
                    flow[start] += expected_count
                    self.uses[piece] += expected_count
                start -= 1
