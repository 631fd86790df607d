"""Word segmentation of concatenated names, such as ``freecasinobonus``, with a unigram model (Norvig 2009).

The model holds the full corpus vocabulary, so it is joined rather than collected to the driver. The substrings of
each distinct name are looked up in it, and the Viterbi algorithm finds the lowest-cost path through the matches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm import corpus
from tasador.llm.corpus import materialize
from tasador.operators.frames import create_local_df
from tasador.operators.joins import join_group_stats

MAX_WORD_LENGTH = 24
# An out-of-vocabulary segment costs the same as a word seen once, plus this penalty per letter.
LETTER_COST = math.log(26)
# Caller-supplied words get a pseudocount of this fraction of the total word count, added to their observed count.
LISTED_WORD_PROBABILITY = 1e-5


def extract_letter_runs(text: Column) -> Column:
    """Extract the lowercased letter sequences from a text. Null text gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def viterbi_segment(
    name: str, word_edges: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Segment a name with Viterbi, given the (start, end, cost) edges of its known words. Linear in both inputs."""
    edges_by_end = defaultdict(list)
    for start, end, cost in word_edges:
        edges_by_end[end].append((start, cost))
    # For each prefix, track the minimum cost and the start index of its last word.
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + unknown_cost, end - 1))
        best_unknown = (cost + LETTER_COST, start)
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in edges_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


@dataclass(frozen=True)
class UnigramModel:
    """Unigram language model: the count ``n`` of each ``word``, and the ``total`` word count."""

    counts: DataFrame
    total: int

    @classmethod
    def of(cls, docs: DataFrame, listed_words: Collection[str] = ()) -> UnigramModel:
        """Count the words in the full ``text`` of every row. ``listed_words`` are always in the vocabulary."""
        words = docs.select(
            F.explode(extract_letter_runs(corpus.text_or_empty())).alias("word")
        )
        counts = materialize(words.groupBy("word").agg(F.count("*").alias("n")))
        observed_total = counts.agg(F.sum("n")).first()[0] or 0
        pseudocount = max(round(observed_total * LISTED_WORD_PROBABILITY), 1)
        listed_words = sorted(set(listed_words))
        listed_counts = dict(counts.filter(F.col("word").isin(listed_words)).collect())
        boosted_counts = create_local_df(
            docs.sparkSession,
            [(word, listed_counts.get(word, 0) + pseudocount) for word in listed_words],
            counts.schema,
        )
        return cls(
            counts.filter(~F.col("word").isin(listed_words)).union(boosted_counts),
            max(observed_total + pseudocount * len(listed_words), 1),
        )

    def _known_substrings(self, names: DataFrame) -> DataFrame:
        """Return the range and cost of each in-vocabulary substring, as a ``known`` array per ``name_key``."""
        # Array slices take constant time, whereas substring would scan a long name from the start on every call.
        substrings = (
            names.selectExpr(
                "name_key", "regexp_extract_all(name, '(?s).', 0) AS letters"
            )
            .selectExpr(
                "name_key",
                f"posexplode(transform(letters, (_, at) -> slice(letters, at + 1, {MAX_WORD_LENGTH})))",
            )
            .selectExpr("*", "explode(sequence(1, size(col))) AS length")
            .selectExpr(
                "name_key",
                "pos",
                "length",
                "array_join(slice(col, 1, length), '') AS word",
            )
        )
        matched_counts = self.counts.join(
            corpus.broadcast_if_small(substrings.select("word").distinct()),
            "word",
            "left_semi",
        )
        matches = join_group_stats(substrings, matched_counts, ["word"]).filter("n > 0")
        edge = F.expr(
            f"struct(pos AS start, pos + length AS end, ln({self.total}D / n) AS cost)"
        )
        return matches.groupBy("name_key").agg(F.collect_list(edge).alias("known"))

    def split(self, names: DataFrame) -> DataFrame:
        """Segment each distinct ``name`` into ``words``, keyed by ``name_key``. Long names are never truncated."""
        unknown_cost = math.log(self.total)

        @F.udf("array<string>")
        def segment_name(name, word_edges):
            return viterbi_segment(name, word_edges or (), unknown_cost)

        lattices = names.join(self._known_substrings(names), "name_key", "left")
        return lattices.select("name_key", segment_name("name", "known").alias("words"))
