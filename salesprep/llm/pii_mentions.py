"""Candidate token selection and feature extraction for PII detection."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from salesprep.llm.pii_patterns import Span

# A token is a word, or a number including its internal separators.
NUMBER = r"\+?\(?\d(?:(?:[ .-]|\) ?| ?\()?\d){0,24}(?![^\W_])"
TOKEN = re.compile(rf"([^\W\d_][^\W_]*|{NUMBER}|[^\W_]+)")
NOT_DIGITS = re.compile(r"\D+")
BLANKS = re.compile(r"\s+")

# English, German, French and Spanish words that often precede PII.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora",
    "greeting": "dear hello regards sincerely signed attn",
    "naming": "name surname nom nombre",
    "calling": "phone tel telephone mobile fax call telefon téléphone teléfono",
    "paying": "card visa mastercard amex kreditkarte carte tarjeta",
    "unlocking": "token password passwd secret key apikey bearer passwort contraseña",
}
CUES = {word: cue for cue, words in CUE_WORDS.items() for word in words.split()}
# Words allowed between a cue and the value it introduces.
CONNECTOR_WORDS = frozenset("is ist est es number no me us at on".split())
# Separators allowed between two tokens of the same span.
TOKEN_JOINERS = (" ", "-", "_", "'")

# The cue distance feature is capped at this value, so token sequences can have any length.
FAR_CUE_DISTANCE = 3
# Numbers are matched on their trailing digits, ignoring prefix and grouping.
NUMBER_KEY_DIGITS = 7
FEATURES_PER_MENTION = 8


class Mention(NamedTuple):
    """A candidate token with its position, enclosing pattern kind, skip-edge key and features."""

    index: int
    start: int
    end: int
    pattern: str | None
    key: str
    is_attached: bool
    features: tuple[str, ...]


def find_mentions(text: str, patterns: Sequence[Span]) -> list[Mention]:
    """Return candidate PII tokens in text order. All other tokens are treated as non-PII.

    A token is a candidate if it is in a regex match, is a long number or alphanumeric code,
    follows a cue at any distance with no ordinary word between, or is a capitalised repeat of
    another candidate. Whether the word also appears in lower case is passed to the CRF as a feature.
    """
    parts = TOKEN.split(text)
    tokens, gaps = parts[1::2], parts[::2]
    trigger_indices = [
        i
        for i, token in enumerate(tokens)
        if not token.isalpha() or token.lower() in CUES
    ]
    if not trigger_indices and not patterns:
        return []
    offsets = list(accumulate(map(len, parts)))
    starts, ends = offsets[:-1:2], offsets[1::2]
    pattern_by_index = {
        i: span.kind
        for span in patterns
        for i in range(bisect_right(ends, span.start), bisect_left(starts, span.end))
    }
    candidates, cue_features = set(pattern_by_index), {}
    for i in trigger_indices:
        if tokens[i].isalpha():
            cue_features.update(_candidates_after_cue(tokens, gaps, i))
        elif len(tokens[i]) >= NUMBER_KEY_DIGITS:
            candidates.add(i)
    candidates.update(cue_features)
    other_tokens = {token for i, token in enumerate(tokens) if i not in candidates}
    lowercase_words = {token.casefold() for token in other_tokens if token.islower()}
    candidate_keys = {_key(tokens[i]) for i in candidates}
    candidates |= {
        i
        for i, token in enumerate(tokens)
        if not token.islower() and _key(token) in candidate_keys
    }
    mentions, seen = [], set()
    for i in sorted(candidates):
        key = _key(tokens[i])
        pattern = pattern_by_index.get(i)
        features = (
            *_context(tokens, gaps, i),
            *cue_features.get(i, ("no cue", f"no cue for {_token_shape(tokens[i])}")),
            f"in {pattern}",
            f"echo {key in seen}",
            f"also in lower case {key in lowercase_words}",
        )
        mentions.append(
            Mention(
                i, starts[i], ends[i], pattern, key, gaps[i] in TOKEN_JOINERS, features
            )
        )
        seen.add(key)
    return mentions


def _is_number(token: str) -> bool:
    return not any(map(str.isalpha, token))


def _key(token: str) -> str:
    return (
        NOT_DIGITS.sub("", token)[-NUMBER_KEY_DIGITS:]
        if _is_number(token)
        else token.casefold()
    )


def _token_shape(token: str) -> str:
    if token.isalpha():
        word = token.lower()
        case = "lower" if token == word else "UPPER" if token.isupper() else "Capital"
        return CUES.get(word) or ("link" if token in CONNECTOR_WORDS else case)
    if not _is_number(token):
        return "code"
    return f"number {bisect_right([7, 13, 20], sum(map(str.isdigit, token)))}"


def _gap_punctuation(gap: str) -> str:
    return BLANKS.sub("", gap)[:3]


def _candidates_after_cue(
    tokens: list[str], gaps: list[str], cue_index: int
) -> Iterator[tuple[int, tuple[str, str]]]:
    """Yield the index and cue features of each candidate following the cue at ``cue_index``.

    The scan stops at an ordinary lower-case word, or at the next cue, which starts its own scan.
    """
    cue = _token_shape(tokens[cue_index])
    punctuation = ""
    break_position = "nowhere"
    for i in range(cue_index + 1, len(tokens)):
        shape, gap = _token_shape(tokens[i]), _gap_punctuation(gaps[i])
        if shape == "lower" or shape in CUE_WORDS:
            return
        follows_initial = (
            gap == "." and len(tokens[i - 1]) == 1 and tokens[i - 1].isupper()
        )
        if not follows_initial:
            punctuation = (punctuation + gap)[-9:]
            if any(delimiter in gap for delimiter in ".!?|"):
                break_position = "at the cue" if i == cue_index + 1 else "in the run"
        if shape != "link":
            distance = min(i - cue_index, FAR_CUE_DISTANCE)
            yield i, (
                f"{cue}[{punctuation}]{distance}",
                f"{cue} for {shape}, parted {break_position}",
            )


def _context(tokens: list[str], gaps: list[str], index: int) -> tuple[str, ...]:
    """Return shape features for the token alone and paired with each neighbour."""

    def get_shape(i: int) -> str:
        return _token_shape(tokens[i]) if 0 <= i < len(tokens) else "edge"

    shape = get_shape(index)
    before = _gap_punctuation(gaps[index])
    after = _gap_punctuation(gaps[index + 1])
    return (
        shape,
        f"{get_shape(index - 1)}[{before}]<{shape}>",
        f"<{shape}>[{after}]{get_shape(index + 1)}",
    )
