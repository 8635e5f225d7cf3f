"""Synthetic PII training examples for corpora without labelled spans.

Existing PII is labelled by regex. Template sentences with synthetic names, numbers and secrets
are inserted between the original sentences. Each synthetic value is introduced once, either as
PII or as a non-PII decoy, and may be repeated. Repeat mentions use the same templates in both
cases, so a model can only label them through their link to the introduction.
"""

import re
import string
from random import Random
from typing import NamedTuple

from salesprep.llm.pii_mentions import CUE_WORDS, CUES, TOKEN
from salesprep.llm.pii_patterns import Span, find_patterns

Example = tuple[str, list[Span]]


class Topic(NamedTuple):
    """Sentence templates for one kind of PII: positive, negative and repeat mentions."""

    kind: str
    introductions: tuple[str, ...]
    decoys: tuple[str, ...]
    echoes: tuple[str, ...]


TOPICS = (
    Topic(
        "name",
        (
            "We met {Title}. {full} there.",
            "{Title} {full} agreed.",
            "We saw {Title}. {full}. {place} was near.",
            "{Greeting} {full}, thank you.",
            "{Greeting},\n{full}\n",
            "{Greeting}: {full}.",
            "My {naming} {is} {full}.",
            "{Naming}: {full}.",
            "My {naming} {is} {full}. {place} is home.",
            "{Greeting} {full}. {place} is open.",
            "Write to {mailbox}@example.org, as {full} asked.",
        ),
        ("That was the {cue}. {full} opened.", "See {cue} | {full} | more"),
        (
            "{full} was late.",
            "Then {last} spoke.",
            "{first} knew.",
            "We thank {first}.",
        ),
    ),
    Topic(
        "name",
        (
            "Ask {Title}. {last} about it.",
            "{Greeting} {last}, well met.",
            "{Title} {last} left.",
        ),
        (
            "That was the {cue}. {last} went on.",
            "Mind the {cue}. {last}.",
            "{Cue}!! {loud}!!",
        ),
        (
            "{last} was late.",
            "Then {last} spoke.",
            "It went to {last}.",
            "By {loud} only.",
        ),
    ),
    Topic(
        "phone",
        (
            "{Calling}: {local}.",
            "Please {calling} {dashed} today.",
            "{Calling}. {dashed}",
            "You can {calling} me at {local} now.",
            "The {calling} number {is} {dashed}.",
            "It shows +1 {local} there.",
        ),
        (
            "Order {dashed} came.",
            "Part: {dashed}.",
            "The count {is} {dashed}.",
            "{dashed}",
        ),
        ("Try {dashed} again.", "It was {local}.", "{dashed} rang."),
    ),
    Topic(
        "card",
        (
            "{Paying}: {card}.",
            "Use my {paying} {card} for it.",
            "The {paying} number {is} {card}.",
        ),
        (
            "Parcel: {card}.",
            "Use the serial {card} for it.",
            "The sum {is} {card}.",
            "{card}",
        ),
        ("We noted {card} twice.", "It was {card}."),
    ),
    Topic(
        "secret",
        (
            'Set {unlocking} = "{secret}" first.',
            "Set {unlocking}='{secret}' first.",
            "{unlocking}={secret}",
            "{Unlocking}: {secret}",
            "Send {Unlocking} {secret} along.",
            "The {unlocking} {is} {secret}.",
        ),
        (
            'Set commit = "{secret}" now.',
            "Build: {secret}",
            "The hash {is} {secret}.",
            "{secret}",
        ),
        ("Never use {secret} again.", "It was {secret}."),
    ),
)
# Placeholders that are filled with a topic's PII value.
PII_PLACEHOLDERS = (
    "first",
    "last",
    "full",
    "loud",
    "local",
    "dashed",
    "card",
    "secret",
)
REPEAT_COUNTS = (0, 0, 0, 1, 1, 2, 5)
# Many surnames are also common words, so this fraction of names and decoys also appears as one.
NAMESAKE = "It looks {plain} here."
NAMESAKE_SHARE = 0.3

PLACEHOLDER = re.compile(r"\{(\w+)\}")
SENTENCE_END = re.compile(r"(?<=\.)(?= )|(?<=\n)")


def annotate(text: str, seed: int) -> Example:
    """Insert synthetic sentences and return the resulting text with all its PII spans.

    Original sentences containing a cue word are dropped because their true labels are unknown.
    """
    rng = Random(seed)
    sentences = [
        [(sentence, None)]
        for sentence in SENTENCE_END.split(text)
        if CUES.keys().isdisjoint(TOKEN.findall(sentence.lower()))
    ]
    for is_pii in (True, True, False, False, False):
        topic, values = rng.choice(TOPICS), _generate_placeholder_values(rng)
        kinds = dict.fromkeys(PII_PLACEHOLDERS, topic.kind if is_pii else None)
        introduction = rng.choice(
            topic.introductions if is_pii else topic.decoys + topic.echoes
        )
        templates = [
            introduction,
            *rng.choices(topic.echoes, k=rng.choice(REPEAT_COUNTS)),
        ]
        if topic.kind == "name" and rng.random() < NAMESAKE_SHARE:
            templates.append(NAMESAKE)
        for template in templates:
            parts = enumerate(PLACEHOLDER.split(f" {template} "))
            rendered = [
                (values[segment], kinds.get(segment)) if i % 2 else (segment, None)
                for i, segment in parts
            ]
            sentences.insert(rng.randrange(len(sentences) + 1), rendered)

    augmented_text, spans = "", []
    for part, kind in (part for sentence in sentences for part in sentence):
        if kind:
            spans.append(
                Span(kind, len(augmented_text), len(augmented_text) + len(part))
            )
        augmented_text += part
    return augmented_text, spans + find_patterns(augmented_text)


def _generate_placeholder_values(rng: Random) -> dict[str, str]:
    def generate_string(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def generate_names(*counts: int) -> list[str]:
        return [
            generate_string(string.ascii_lowercase, 5, 7).title()
            for _ in range(rng.choice(counts))
        ]

    first, *middle, last = generate_names(2, 2, 2, 3, 4)
    middle = [rng.choice([name, f"{name[0]}."]) for name in middle]
    area, exchange, line = (
        generate_string(string.digits, length) for length in (3, 3, 4)
    )
    cues = {cue: rng.choice(words.split()) for cue, words in CUE_WORDS.items()}
    cues["cue"] = rng.choice([word for word, cue in CUES.items() if cue != "title"])
    return {
        **cues,
        **{cue.title(): word.title() for cue, word in cues.items()},
        "is": rng.choice(["is", "ist", "est", "es"]),
        "first": first,
        "last": last,
        "full": " ".join([first, *middle, last]),
        "place": " ".join(generate_names(1, 2, 4)),
        "loud": last.upper(),
        "plain": last.lower(),
        "mailbox": f"{first}.{last}".lower(),
        "local": f"({area}) {exchange}-{line}",
        "dashed": f"{area}-{exchange}-{line}",
        "card": " ".join(generate_string(string.digits, 4) for _ in range(4)),
        "secret": "k" + generate_string(string.hexdigits, 7, 10, 30, 40) + "7",
    }
