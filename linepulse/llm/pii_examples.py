"""Synthetic training sentences for unlabelled corpora: fake PII and hard negatives, with and without context cues."""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from linepulse.sources.inputs import create_literal_df

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: # is a digit, ~ a decimal byte (0-255), % a hex digit and $ a word.
PII_FORMATS = {
    "email": [
        "$@$.com",
        "$.$@$.$.org",
        "$.##@$#.$.com",
        "$ [at] $ [dot] com",
        "$(at)$.net",
        "$.$ (at) $ (dot) org",
    ],
    "ip": [
        "~.~.~.~",
        "~.~.~.~",
        "2001:%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%%",
        "2a0%:%%%%::%%%%:%%%",
    ],
    "card": [
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
    ],
}
# Formats that count as PII only when preceded by a context cue.
AMBIGUOUS_FORMATS = {
    "card": ["###############", "##############"],
    "phone": ["##########", "### ### ####"],
}
NON_PII_FORMATS = [
    "978##########",
    "1############",
    "20##-0#-1# 1#",
    "#.#.####.###",
    "$@#x.png",
    "1#:3#:4#",
    "%%:%%:%%:%%:%%:%%",
    "%%%a############b%%%%",
    "c################d%%",
    "0.################",
    "### ### ### ###",
    "19## 19## 20## 20##",
    "##########",
    "### ### ####",
    "##############",
    "+#.### (##.###)",
    "#######################",
    "$@#.#.#",
]
PII_CUES = {
    "email": ["email", "mail to", "contact:", "write to"],
    "ip": ["ip", "host", "logged in from", "client"],
    "card": ["card", "card number:", "visa", "Kreditkarte", "carte", "tarjeta"],
    "phone": ["call", "tel.", "phone:", "fax", "Telefon", "téléphone", "mobile"],
}
NON_PII_CUES = [
    "order",
    "invoice no.",
    "version",
    "ISBN",
    "serial",
    "tracking number",
    "build",
    "ref:",
    "SKU",
]
_ENDINGS = [" ", " ", " ", ". ", ", ", "\n", "!! ", "*** ", ") "]


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randrange(256)),
        "%": lambda: rng.choice("0123456789abcdef"),
        "$": lambda: _word(rng),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _sample_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Sample a context cue, a template for the value that follows it, and the PII kind (None for a negative)."""
    draw = rng.random()
    kind = rng.choice(list(PII_FORMATS))
    if draw < 0.45:
        return (
            rng.choice([_word(rng), rng.choice(PII_CUES[kind])]),
            rng.choice(PII_FORMATS[kind]),
            kind,
        )
    if draw < 0.55:
        kind = rng.choice(list(AMBIGUOUS_FORMATS))
        return rng.choice(PII_CUES[kind]), rng.choice(AMBIGUOUS_FORMATS[kind]), kind
    if draw < 0.65:
        return (
            rng.choice(NON_PII_CUES),
            rng.choice(PII_FORMATS[rng.choice(["card", "phone"])]),
            None,
        )
    return (
        rng.choice([_word(rng), rng.choice(NON_PII_CUES)]),
        rng.choice(NON_PII_FORMATS),
        None,
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[dict]]:
    text = rng.choice(["", f"{_word(rng)} {_word(rng)} "])
    spans = []
    cue, template, kind = _sample_mention(rng)
    text += cue + rng.choice(" \n" if text else " ")
    for _ in range(2 if kind and rng.random() < 0.1 else 1):
        text += " " * bool(spans)
        value = _fill_template(rng, template)
        spans += (
            [{"kind": kind, "start": len(text), "end": len(text) + len(value)}]
            if kind
            else []
        )
        text += value
    return text + rng.choice([rng.choice(_ENDINGS) + _word(rng)] * 9 + [""]), spans


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` texts, each labelled with its PII ``spans``."""
    rng = random.Random(seed)
    return create_literal_df(
        spark, [_generate_sentence(rng) for _ in range(count)], SCHEMA
    )
