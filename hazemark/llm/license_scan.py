"""Detect licence declarations in documents.

A single Aho-Corasick automaton matches all notice phrases and SPDX tags in one pass over a text's words.
SPDX expressions, and notices joined by "and" or "or", are evaluated by `license_expressions`.
"""

import re
from collections.abc import Iterator
from functools import partial
from math import prod
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from hazemark.llm.corpus import apply_arrow_udf, text_or_empty
from hazemark.llm.license_expressions import Expression, combine, evaluate

# The most common licence names, mapped to their labels.
CORE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Additional licence names and notice boilerplate, mapped to their labels.
NOTICE_PHRASES = {
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache software license": "apache",
    "apache 2 0": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG_PHRASE = "spdx license identifier"

# Confidence that a document declares a licence, given a single declaration of each kind.
_CONFIDENCE = {"tag": 0.95, "notice": 0.75}

# Words ignored when parsing the operator between two notices. Numbers are ignored as well.
_STOP_WORDS = set(
    b"the a under terms of version v license licence either at your option any later only".split()
)

_WORD = re.compile(rb"[^ ]+")
_EXPRESSION_TOKEN = re.compile(
    rb"[ \t]*+([()]|[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?)", re.IGNORECASE
)
_TAG_SEPARATOR = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?""")
# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_SCAN_SCHEMA = (
    "struct<n_words: bigint,"
    " mentions: array<struct<first_word: bigint, end_word: bigint, kind: string, label: string>>,"
    " labels: array<string>, expression: string, terms: string, score: double>"
)


class Mention(NamedTuple):
    """A matched phrase with zero-based word offsets. `kind` is 'core', 'notice' or 'tag'; tags have no label."""

    first_word: int
    end_word: int
    kind: str
    label: str | None


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, the ordered `mentions` and the declared licences for each input row.

    `labels` holds the sorted licence families. `expression` combines the document's distinct declarations
    with AND, and `terms` is its evaluated result. `score` is a confidence from 0 to 1 based on the number
    and kind of declarations. Text with no declarations, including null or empty text, gets no labels, null
    `expression` and `terms`, and a score of 0. Rows are processed independently, so null and duplicate ids
    are preserved and no shuffle is needed.
    """
    automaton = ahocorasick.Automaton()
    for kind, phrases in (
        ("core", CORE_PHRASES),
        ("notice", NOTICE_PHRASES),
        ("tag", {TAG_PHRASE: None}),
    ):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (len(phrase.split()), kind, label))
    automaton.make_automaton()
    scan = apply_arrow_udf(
        partial(_scan, automaton=automaton),
        text_or_empty().cast("binary"),
        _SCAN_SCHEMA,
    )
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalised = text.translate(_NORMALISATION_TABLE)
    words = normalised.split()
    padded_text = f" {b' '.join(words).decode('latin-1')} "
    mentions, prev_match_end, end_word = [], 0, 0
    for match_end, (length, kind, label) in automaton.iter(padded_text):
        end_word += padded_text.count(" ", prev_match_end, match_end)
        prev_match_end = match_end
        mentions.append(Mention(end_word - length, end_word, kind, label))
    mentions.sort(key=lambda mention: (mention.first_word, -mention.end_word))

    declarations = (
        dict(_extract_declarations(text, normalised, words, mentions))
        if mentions
        else {}
    )
    if not declarations:
        return len(words), mentions, [], None, None, 0.0
    combined = combine("and", *declarations)
    labels = combined.labels | {mention.label for mention in mentions if mention.label}
    no_license_prob = prod(1 - _CONFIDENCE[kind] for kind in declarations.values())
    return (
        len(words),
        mentions,
        sorted(labels),
        combined.text,
        combined.terms,
        1 - no_license_prob,
    )


def _extract_declarations(
    text: bytes, normalised: bytes, words: list[bytes], mentions: list[Mention]
) -> Iterator[tuple[Expression, str]]:
    """Yield (expression, kind) for each SPDX tag and each chain of joined notices, skipping overlapping mentions."""
    has_tags = any(mention.kind == "tag" for mention in mentions)
    word_ends = [word.end() for word in _WORD.finditer(normalised)] if has_tags else []
    chains: list[list[str]] = []
    next_word, prev_is_notice = 0, False
    for mention in mentions:
        if mention.first_word < next_word:
            continue
        if mention.kind == "tag":
            start = word_ends[mention.end_word - 1]
            expression, end = _parse_tag_expression(text, start)
            if expression:
                yield expression, "tag"
            next_word = mention.end_word + len(normalised[start:end].split())
            prev_is_notice = False
            continue
        if prev_is_notice and (
            operator := _parse_operator(words[next_word : mention.first_word])
        ):
            chains[-1] += [operator, mention.label]
        else:
            chains.append([mention.label])
        next_word, prev_is_notice = mention.end_word, True
    for chain in chains:
        yield evaluate(chain), "notice"


def _parse_operator(words_between: list[bytes]) -> str | None:
    """Return the "and" or "or" joining two notices, if any. "or later" is a version qualifier, not an operator."""
    keywords = {
        word for word in words_between if word not in _STOP_WORDS and not word.isdigit()
    }
    is_operator = keywords in ({b"and"}, {b"or"}) and words_between[-1] not in (
        b"later",
        b"version",
    )
    return keywords.pop().decode() if is_operator else None


def _parse_tag_expression(text: bytes, start: int) -> tuple[Expression | None, int]:
    """Parse the expression following an SPDX tag on the same line and return it with its end offset."""
    end = start

    def iter_tokens() -> Iterator[str]:
        nonlocal end
        position = _TAG_SEPARATOR.match(text, start).end()
        while token := _EXPRESSION_TOKEN.match(text, position):
            yield token[1].decode().lower()
            end = position = token.end()

    return evaluate(iter_tokens()), end
