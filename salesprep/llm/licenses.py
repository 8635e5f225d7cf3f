"""Finding licence notices with a positional index of rare words, in built-in expressions only.

Each template is indexed under its words of highest inverse document frequency, with their
offsets. Wherever a document has such a word, its postings say where each template would have to
start. A start on which all of a template's postings agree is a candidate, and a candidate is a
match once all its key phrases are found in place. Only words of a key phrase are indexed, so
the index loses no match. The scan works row by row and shuffles nothing.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.columns import with_pushdown_barrier, column_by_name
from salesprep.llm.license_templates import TEMPLATES, Template
from salesprep.llm.tasks import text_or_empty

# A word of a text whose A-Z are lower-cased: digits, a-z and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 3
# A key phrase may stand this many words from its place, which lets a notice be reworded a little.
MAX_OFFSET_DRIFT = 6

POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
TEMPLATES_TYPE = """array<struct<
    label: string, length: int, postings: int,
    phrases: array<struct<text: string, offset: int, length: int, drift: int>>,
    terms: array<struct<word: string, idf: double>>, total_idf: double>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: its id, ``n_words`` and its ``matches``.

    A match has the ``template``'s number and ``label``, the word where the notice starts
    (``start``, from 0) and a ``score``: the share of the template's words found there, weighted
    by their inverse frequency over all documents. Matches come by template and then by start,
    and overlapping ones all count.

    A null or empty text has no words and no matches, and long texts are scanned in full. Ids
    are only passed on, so null and repeated ones are fine. Other columns are ignored, and no
    rows give no rows.
    """
    lowered = F.translate(
        text_or_empty(text_column), string.ascii_uppercase, string.ascii_lowercase
    )
    words = with_pushdown_barrier(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0))
    rows = docs.select(column_by_name(id_column).alias("id"), words.alias("words"))
    postings, entries = _build_index(templates, _compute_idf(rows, templates))
    entries = F.from_json(F.lit(json.dumps(entries)), TEMPLATES_TYPE)

    voted = rows.withColumn(
        "votes", with_pushdown_barrier(_candidate_votes(F.col("words"), postings))
    )
    matches = _verify_candidates(
        F.col("words"), _select_candidates(F.col("votes"), entries), entries
    )
    return voted.select(
        F.col("id").alias(id_column),
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(rows: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """The smoothed IDF of every template word. The empty word counts the documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    held = F.array_intersect("words", F.split(F.lit(" ".join(vocabulary)), " "))
    counted = (
        rows.select(F.explode(F.array_append(held, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    counts = defaultdict(int, counted.collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _build_index(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> tuple[dict, list]:
    """The postings of each rare word, and what is needed to verify and score each template."""
    postings, entries = defaultdict(list), []
    for number, template in enumerate(templates):
        words, phrases = _tokenize(template.text), _key_phrase_ranges(template)
        rarity = [idf[word] for word in words].__getitem__
        rarest = {
            phrase: sorted(phrase, key=rarity)[-INDEXED_WORDS:] for phrase in phrases
        }
        indexed = max(phrases, key=lambda phrase: sum(map(rarity, rarest[phrase])))
        for offset in rarest[indexed]:
            postings[words[offset]].append({"template": number, "offset": offset})
        terms = [{"word": word, "idf": idf[word]} for word in dict.fromkeys(words)]
        entries.append(
            {
                "label": template.label,
                "length": len(words),
                "postings": len(rarest[indexed]),
                "phrases": [
                    {
                        "text": " ".join(words[phrase.start : phrase.stop]),
                        "offset": phrase.start,
                        "length": len(phrase),
                        "drift": 0 if phrase == indexed else MAX_OFFSET_DRIFT,
                    }
                    for phrase in phrases
                ],
                "terms": terms,
                "total_idf": sum(term["idf"] for term in terms),
            }
        )
    return postings, entries


def _key_phrase_ranges(template: Template) -> list[range]:
    """The word offsets that each key phrase covers."""
    phrases = [
        range(*[len(_tokenize(template.text[:brace])) for brace in found.span()])
        for found in re.finditer(r"\{.*?\}", template.text, re.DOTALL)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"a template for {template.label} needs key phrases, as words in braces"
        )
    return phrases


def _candidate_votes(words: Column, postings: dict) -> Column:
    """A sorted (template, start) for each posting of each rare word of the document."""
    index = F.from_json(F.lit(json.dumps(postings)), POSTINGS_TYPE)

    def starts(word: Column, place: Column) -> Column:
        def vote(posting: Column) -> Column:
            start = place - posting["offset"]
            return F.struct(posting["template"].alias("template"), start.alias("start"))

        return F.when(word.isin(list(postings)), F.transform(index[word], vote))

    return F.sort_array(F.flatten(F.array_compact(F.transform(words, starts))))


def _select_candidates(votes: Column, entries: Column) -> Column:
    """The starts that got a vote from every posting of their template."""

    def is_unanimous(vote: Column, place: Column) -> Column:
        return F.get(votes, place + entries[vote["template"]]["postings"] - 1) == vote

    return F.filter(votes, is_unanimous)


def _verify_candidates(words: Column, candidates: Column, entries: Column) -> Column:
    def window(start: Column, length: Column, drift: Column | int) -> Column:
        first = F.greatest(start - drift, F.lit(0))
        return F.slice(
            words, first + 1, F.greatest(start + length + drift - first, F.lit(0))
        )

    def has_key_phrases(candidate: Column) -> Column:
        def is_there(phrase: Column) -> Column:
            near = window(
                candidate["start"] + phrase["offset"], phrase["length"], phrase["drift"]
            )
            text = F.format_string(" %s ", F.array_join(near, " "))
            return text.contains(F.format_string(" %s ", phrase["text"]))

        return F.forall(entries[candidate["template"]]["phrases"], is_there)

    def described(candidate: Column) -> Column:
        entry = entries[candidate["template"]]
        near = window(candidate["start"], entry["length"], MAX_OFFSET_DRIFT)
        absent = F.filter(
            entry["terms"], lambda term: ~F.array_contains(near, term["word"])
        )
        lost = F.aggregate(absent, F.lit(0.0), lambda total, term: total + term["idf"])
        return F.struct(
            candidate["template"].alias("template"),
            entry["label"].alias("label"),
            F.greatest(candidate["start"], F.lit(0)).cast("long").alias("start"),
            (1 - lost / entry["total_idf"]).alias("score"),
        )

    return F.transform(F.filter(candidates, has_key_phrases), described)
