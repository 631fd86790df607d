"""Licence scanning: one Aho-Corasick pass finds notice phrases and SPDX tags, and tags are parsed as expressions.

Each licence has a restriction score from 0 (public domain) to 1 (no reuse). The scores are a coarse ranking for
filtering a corpus, not legal advice; pass your own to apply a different policy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tasador.llm import corpus
from tasador.llm.licence_expressions import (
    ExpressionError,
    evaluate,
    extract_leading_expression,
    to_postfix,
)

# Lower-case notice phrases mapped to licence labels. The first four are the most common licence names.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PHRASES = {
    **BASE_PHRASES,
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}

# How much each licence family restricts reuse. An SPDX identifier maps to a family by longest prefix match.
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "isc": 0.1,
    "bsd": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "proprietary": 1.0,
}
UNKNOWN, RESERVED = "unknown", "proprietary"

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(
    rb"spdx-license-identifier[ \t]*:([\w.+:() \t-]*)", re.IGNORECASE
)
_SCAN_RESULT_SCHEMA = (
    "n_words long, notices array<struct<word: long, phrase: string, label: string>>, "
    "tags array<struct<expression: string, valid: boolean, restriction: double>>, labels array<string>, score double"
)


class _LicenceScanner:
    def __init__(self, phrases: Mapping[str, str], restrictions: Mapping[str, float]):
        self.restrictions = restrictions
        self.families = sorted(restrictions, key=len, reverse=True)
        self.to_words = bytes(
            byte if byte > 127 or chr(byte).isalnum() else 32
            for byte in bytes(range(256)).lower()
        )
        self.automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, _SPDX_TAG: None}.items():
            _, pattern = self._spaced(phrase.encode())
            self.automaton.add_word(pattern, (len(pattern), phrase, label))
        self.automaton.make_automaton()

    def _spaced(self, text: bytes) -> tuple[int, str]:
        """Return the word count and the normalised text, with a space around each word so only whole words match."""
        words = text.translate(self.to_words).split()
        return len(words), f" {b' '.join(words).decode('latin-1')} "

    def _family(self, identifier: str) -> str:
        name = identifier.lower().removesuffix("+") + "-"
        return next(
            (family for family in self.families if name.startswith(family + "-")),
            UNKNOWN,
        )

    def _restriction(self, label: str) -> float:
        return self.restrictions.get(label, 1.0)

    def _tag(self, value: bytes) -> tuple[dict, set[str]]:
        expression, labels = (
            extract_leading_expression(value.decode()).rstrip(".- \t"),
            set(),
        )

        def resolve_restriction(identifier: str) -> float:
            labels.add(family := self._family(identifier))
            return self._restriction(family)

        try:
            valid, restriction = True, evaluate(
                to_postfix(expression), resolve_restriction
            )
        except ExpressionError:
            valid, restriction, labels = False, self._restriction(UNKNOWN), {UNKNOWN}
        return {
            "expression": expression,
            "valid": valid,
            "restriction": restriction,
        }, labels

    def _matches(self, normalised: str) -> Iterator[dict]:
        word_index = prev_start = 0
        hits = sorted(
            (end - size + 1, phrase, label)
            for end, (size, phrase, label) in self.automaton.iter(normalised)
        )
        for start, phrase, label in hits:
            word_index = word_index + normalised.count(" ", prev_start, start)
            prev_start = start
            yield {"word": word_index, "phrase": phrase, "label": label}

    def scan(self, text: bytes) -> dict:
        n_words, normalised = self._spaced(text)
        matches = prose_matches = list(self._matches(normalised))
        notices, parsed_tags = [match for match in matches if match["label"]], []
        if len(notices) < len(matches):
            parsed_tags = [
                self._tag(value) for value in _SPDX_VALUE_PATTERN.findall(text)
            ]
            # Mask the tags: an identifier such as CC-BY-4.0 also matches a phrase, but only its expression is scored.
            prose_matches = self._matches(
                self._spaced(_SPDX_VALUE_PATTERN.sub(b" tag ", text))[1]
            )
        prose_labels = {match["label"] for match in prose_matches if match["label"]}
        scores = [
            *map(self._restriction, prose_labels - {RESERVED}),
            *(tag["restriction"] for tag, _ in parsed_tags),
        ]
        return {
            "n_words": n_words,
            "notices": notices,
            "tags": [tag for tag, _ in parsed_tags],
            "labels": sorted(
                {notice["label"] for notice in notices}.union(
                    *(labels for _, labels in parsed_tags)
                )
            ),
            "score": max(scores or map(self._restriction, prose_labels), default=0.0),
        }


def scan_licences(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    restrictions: Mapping[str, float] = RESTRICTION_SCORES,
) -> DataFrame:
    """Find licence notices and ``SPDX-License-Identifier`` tags, without a shuffle.

    Phrases match whole words, ignoring ASCII case and any ASCII punctuation between them. Returns, for each input
    row: ``doc_id``, ``n_words``, ``notices`` (zero-based word offset, phrase and label of every match), ``tags``
    (each expression and its restriction), ``labels`` (sorted) and ``score``, the strictest restriction found.
    "All rights reserved" is scored only when no licence is named, since many open licences begin with those words.

    Unknown identifiers and malformed expressions are labelled ``unknown`` and treated as fully restrictive. Texts
    without a licence, including null and empty ones, score 0, and long texts are not truncated. Ids may be null or
    duplicated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

    def scan_batch(texts):
        scanner = _LicenceScanner(phrases, restrictions)
        return pa.array(
            [scanner.scan(text.as_py()) for text in texts.cast(pa.large_binary())],
            arrow_type,
        )

    scan_result = F.arrow_udf(scan_batch, _SCAN_RESULT_SCHEMA)(corpus.text_or_empty())
    return docs.select(corpus.doc_id(), scan_result.alias("found")).select(
        "doc_id", "found.*"
    )
