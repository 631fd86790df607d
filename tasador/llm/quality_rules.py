"""Rule-based, line-level text cleaning (Raffel et al. 2020; Penedo et al. 2023), using only column expressions.

Lines that look like menus, boilerplate or other non-sentence content are removed. A document is rejected if this
removes too much of it, or if the original text is too short or too repetitive. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm import corpus
from tasador.llm.corpus import bound, indices, text_or_empty

# In Java regular expressions, \s matches the space and ASCII characters 9 to 13.
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}"
_MENU_SEPARATOR_PATTERN = r" [|>»›·•/](?= )"
_SENTENCE_END_PATTERN = r"[.!?…؟।][\"'”’»)\]]*(?:\s|$)|[。！？]"

# Phrases that mark a short line as website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "accept cookies",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "click here",
    "read more",
    "sign in",
    "lorem ipsum",
)


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s"), "")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of ``width`` words that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            bound(
                bound(F.sort_array(indexed), find_duplicate_starts), count_covered_words
            ),
        ).otherwise(0)

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(width))
        )

    return bound(
        F.transform(indices(F.size(words) - width + 1), build_ngram),
        count_repeated_words,
    )


@dataclass(frozen=True)
class QualityRules:
    """Rule thresholds. Line-level shares are matches per word; ``max_lost`` is a fraction of a text's characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: float = 30
    max_lost: float = 0.4
    max_separator_share: float = 0.15
    max_mark_run_share: float = 0.3
    boilerplate: Sequence[str] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 120

    def fault(self, line: Column) -> Column:
        """Return the first rule that a line fails, or null if it passes them all or is blank.

        ``navigation``: it has too many menu separators. ``boilerplate``: it is short and has a boilerplate phrase.
        ``punctuation``: it has no sentence-ending punctuation, or too many runs of punctuation marks.
        """
        n_words = 1 + F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))

        def exceeds_share(pattern: str, max_share: float) -> Column:
            return bound(
                F.regexp_count(line, F.lit(pattern)),
                lambda count: (count > 1) & (count > max_share * n_words),
            )

        phrase_pattern = "|".join(map(re.escape, self.boilerplate)) or "(?!)"
        is_boilerplate = (F.length(line) <= self.boilerplate_chars) & line.rlike(
            rf"(?i)\b(?:{phrase_pattern})\b"
        )
        lacks_sentence_end = ~(line.endswith(".") | line.rlike(_SENTENCE_END_PATTERN))
        return (
            F.when(~_is_non_blank(line), None)
            .when(
                exceeds_share(_MENU_SEPARATOR_PATTERN, self.max_separator_share),
                "navigation",
            )
            .when(is_boilerplate, "boilerplate")
            .when(
                lacks_sentence_end
                | exceeds_share(_PUNCTUATION_RUN_PATTERN, self.max_mark_run_share),
                "punctuation",
            )
        )

    def _word_figures(self, words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _count_repeated_ngram_words(words, self.repeat_window)
            .cast("long")
            .alias("n_repeat_words"),
        )

    def _line_figures(self, checked_lines: Column) -> Column:
        def filter_lines(predicate) -> Column:
            return F.filter(checked_lines, lambda entry: predicate(entry["fault"]))[
                "line"
            ]

        def count_chars(lines: Column) -> Column:
            return F.length(F.array_join(lines, ""))

        failed_lines = filter_lines(lambda fault: fault.isNotNull())
        n_duplicates = bound(
            F.filter(checked_lines["line"], _is_non_blank),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        )
        return F.struct(
            n_duplicates.cast("long").alias("n_dup_lines"),
            F.size(failed_lines).cast("long").alias("n_lines_removed"),
            F.sort_array(
                F.array_distinct(F.array_compact(checked_lines["fault"]))
            ).alias("faults"),
            F.coalesce(
                F.try_divide(
                    count_chars(failed_lines), count_chars(checked_lines["line"])
                ),
                F.lit(0.0),
            ).alias("lost_share"),
            F.array_join(filter_lines(lambda fault: fault.isNull()), "\n").alias(
                "text"
            ),
        )

    def verdict(self, text: Column) -> Column:
        """Return a struct of the metrics, keep flag and cleaned text described in :func:`apply_quality_rules`."""

        def build_result(stats: Column) -> Column:
            word_stats = stats["words"]
            line_stats = stats["lines"]
            too_repetitive = (
                100 * word_stats["n_repeat_words"]
                > self.max_repeat_percent * word_stats["n_words"]
            )
            base_failed = (word_stats["n_words"] < self.min_words) | too_repetitive
            fields = {
                "n_words": word_stats["n_words"],
                "word_chars": word_stats["word_chars"],
                "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
                "n_dup_lines": line_stats["n_dup_lines"],
                "n_repeat_words": word_stats["n_repeat_words"],
                "base_failed": base_failed,
                "kept": ~base_failed & (line_stats["lost_share"] <= self.max_lost),
                **{
                    name: line_stats[name]
                    for name in ("n_lines_removed", "faults", "lost_share", "text")
                },
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def check_line(line: Column) -> Column:
            return F.struct(line.alias("line"), self.fault(line).alias("fault"))

        checked_lines = F.transform(F.split(text, "\n"), check_line)
        word_stats = bound(_split_words(text), self._word_figures)
        line_stats = bound(checked_lines, self._line_figures)
        return bound(
            F.struct(word_stats.alias("words"), line_stats.alias("lines")), build_result
        )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean every document and evaluate it against the quality rules.

    Returns, for each input row, ``doc_id`` and:

    - metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates
      of an earlier line), ``n_repeat_words`` (words in repeated n-grams) and ``base_failed`` (too short or repetitive);
    - ``kept``: true if ``base_failed`` is false and the line rules removed no more than ``max_lost`` of the text;
    - cleaning results: ``n_lines_removed``, ``faults`` (the failed rules), ``lost_share`` and the cleaned ``text``.

    Null, empty and blank texts have no words and are rejected, and long texts are not truncated. Ids may be null or
    duplicated, other columns are ignored, and empty input returns an empty DataFrame.
    """
    return docs.select(
        corpus.doc_id(), F.inline(F.array(rules.verdict(text_or_empty())))
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with all input columns and the cleaned text."""
    temp_name = corpus.unique_column_name(docs, "verdict")
    evaluated = docs.select(
        "*", F.explode(F.array(rules.verdict(text_or_empty()))).alias(temp_name)
    )
    return evaluated.filter(F.col(temp_name)["kept"]).select(
        corpus.original_columns(docs, F.col(temp_name)["text"])
    )
