"""Vocabulary divergence between sources of the same language, and each source's most overrepresented terms.

Texts are deduplicated first, keeping a copy count per source, so each distinct text is tokenized once and weighted by
those counts. Pairwise comparison is sparse: all terms absent from a source share one smoothed probability, so only
terms used by both sources are compared individually. All calculations use integer arithmetic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.arrays import map_slices, build_struct_array
from tasador.llm.corpus import broadcast_if_small, materialize, text_or_empty
from tasador.operators.frames import union_all
from tasador.operators.joins import join_group_stats
from tasador.operators.ordering import top_k_per_group

# Probabilities are fixed-point integers in units of 1e-9.
SCALE = 10**9

# Lowercases A-Z and replaces every non-letter ASCII character with a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32
    for byte in bytes(range(256)).lower()
)


def _count_terms(texts: pa.Array) -> pa.StructArray:
    counters = [
        Counter(text.translate(_TERM_TRANSLATION_TABLE).split())
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return build_struct_array(
        terms=pa.array([list(counter) for counter in counters], pa.list_(pa.binary())),
        counts=pa.array(
            [list(counter.values()) for counter in counters], pa.list_(pa.int32())
        ),
    )


def _aggregate_term_counts(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``group`` and ``term``, including duplicate texts."""
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copy_counts = texts.groupBy("lang", "source", "digest").agg(
        F.count("*").alias("copies")
    )
    groups_by_digest = (
        join_group_stats(materialize(copy_counts), groups, ["lang", "source"])
        .groupBy("lang", "digest")
        .agg(F.collect_list(F.struct("group", "copies")).alias("holders"))
    )
    distinct_texts = texts.groupBy("lang", "digest").agg(
        F.any_value("text").alias("text")
    )
    count_terms_udf = F.arrow_udf(
        lambda texts: map_slices(texts, _count_terms),
        "terms array<binary>, counts array<int>",
    )
    return (
        distinct_texts.join(groups_by_digest.hint("merge"), ["lang", "digest"])
        # Marked non-deterministic only to stop Spark from evaluating the UDF a second time to filter out empty results.
        .select("holders", count_terms_udf.asNondeterministic()("text").alias("found"))
        .select("found.*", F.inline("holders"))
        .select("group", "copies", "counts", F.posexplode("terms"))
        .groupBy("group", F.col("col").cast("string").alias("term"))
        .agg(
            F.expr("sum(copies * counts[pos]) AS occurrences"),
            F.expr("sum(copies) AS documents"),
        )
    )


def _smoothed_probability_sql(count: str, total: str, smoothing: int) -> str:
    """Return SQL for a term's smoothed probability over its language's ``n_terms``. Decimals keep the product exact."""
    numerator = f"CAST({count} + {smoothing} AS decimal(20, 0)) * {SCALE}"
    return f"1 + ({numerator}) DIV nullif({total} + {smoothing} * n_terms, 0)"


def _divergence_term_sql(p: str, q: str) -> str:
    """Return SQL for one term's contribution to the triangular discrimination of two distributions (Topsoe 2000)."""
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _join_source_pairs(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows ``a`` to rows ``b`` from other sources, using tiles to limit the number of sources per join key."""
    all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    a = left.select(
        *on,
        F.struct("*").alias("a"),
        F.col("tile").alias("a_tile"),
        all_tiles.alias("b_tile"),
    )
    b = right.select(
        *on,
        F.struct("*").alias("b"),
        F.col("tile").alias("b_tile"),
        all_tiles.alias("a_tile"),
    )
    return a.join(b.hint("merge"), [*on, "a_tile", "b_tile"]).filter(
        "a.group != b.group"
    )


def _compute_pairwise_divergence(groups: DataFrame, term_probs: DataFrame) -> DataFrame:
    """Compute the divergence for every ordered pair of sources within a language.

    The baseline assumes every term is absent from both sources. The first correction covers each source's terms,
    assuming they are absent from the other, and needs only the number of terms at each probability. The second
    correction covers the terms they share.
    """
    cols = ("lang", "group", "tile", "tiles", "absent", "p")
    neither = _divergence_term_sql("a.absent", "b.absent")
    only_a = _divergence_term_sql("a.p", "b.absent")
    only_b = _divergence_term_sql("a.absent", "b.p")
    shared_terms = _join_source_pairs(
        term_probs.select(*cols, "term"),
        term_probs.select(*cols, "term"),
        ["lang", "term"],
    )
    contributions = (
        (
            _join_source_pairs(groups, groups, ["lang"]).filter("a.group < b.group"),
            f"a.n_terms * {neither}",
        ),
        (
            _join_source_pairs(term_probs.groupBy(*cols).count(), groups, ["lang"]),
            f"a.count * ({only_a} - {neither})",
        ),
        (
            shared_terms.filter("a.group < b.group"),
            f"{_divergence_term_sql('a.p', 'b.p')} - {only_a} - {only_b} + {neither}",
        ),
    )
    pair_key = ("least(a.group, b.group) AS one", "greatest(a.group, b.group) AS other")
    divergences = (
        union_all(
            df.selectExpr(*pair_key, f"{value_sql} AS value")
            for df, value_sql in contributions
        )
        .groupBy("one", "other")
        .agg(F.expr("coalesce(sum(value), 0) AS value"))
        .selectExpr("stack(2, one, other, other, one) AS (one, other)", "value")
    )
    labelled_df = divergences.join(
        groups.selectExpr("`group` AS one", "lang", "source"), "one"
    )
    return labelled_df.join(
        groups.selectExpr("`group` AS other", "source AS item"), "other"
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    tile_sources: int = 256,
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` rows for each language and source.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary consists of the terms
    that appear in at least ``min_documents`` of its rows. Where ``part`` is ``pair``, the items are the language's
    other sources, and the value is the sum of (p - q)^2 / (p + q) over the vocabulary. Where ``part`` is ``term``, the
    items are the source's ``top_terms`` most overrepresented terms relative to its language, by the same measure.
    Ranks start at 1 and follow descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as an empty string. Texts are never truncated, and every row counts,
    including duplicates. A source with no terms still gets pair rows, whose values are 0 if the language's vocabulary
    is empty. Ids and other columns are ignored, and empty input gives empty output. ``tile_sources`` affects only the
    query plan.
    """
    label_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("lang", "source")
    )
    texts = docs.select(*label_cols, text_or_empty().alias("text"))
    groups = materialize(
        texts.select("lang", "source")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    term_counts = join_group_stats(
        materialize(_aggregate_term_counts(texts, groups)), groups, ["group"]
    )

    lang_terms = term_counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("n"), F.sum("occurrences").alias("in_lang")
    )
    vocabulary = broadcast_if_small(
        lang_terms.filter(F.col("n") >= min_documents).drop("n")
    )
    vocab_counts = materialize(
        term_counts.join(vocabulary, ["lang", "term"]).select(
            "group", "term", "occurrences", "in_lang"
        )
    )

    vocab_sizes = vocabulary.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total")
    )
    tile_counts = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / tile_sources).alias("tiles")
    )
    groups = materialize(
        groups.join(
            vocab_counts.groupBy("group").agg(F.sum("occurrences").alias("total")),
            "group",
            "left",
        )
        .join(tile_counts.join(vocab_sizes, "lang", "left"), "lang")
        .fillna(0)
        .selectExpr(
            "*",
            "pmod(xxhash64(source), tiles) AS tile",
            f"{_smoothed_probability_sql('0', 'total', smoothing)} AS absent",
        )
    )
    prob_exprs = {
        "p": _smoothed_probability_sql("occurrences", "total", smoothing),
        "q": _smoothed_probability_sql("in_lang", "lang_total", smoothing),
    }
    term_probs = join_group_stats(vocab_counts, groups, ["group"]).withColumns(
        {name: F.expr(sql) for name, sql in prob_exprs.items()}
    )

    group_cols = ["lang", "source"]
    order_by = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy(group_cols).orderBy(order_by))
    pairs = _compute_pairwise_divergence(groups, term_probs).withColumn("place", rank)
    overrepresented = term_probs.filter("p > q").selectExpr(
        *group_cols, "term AS item", f"{_divergence_term_sql('p', 'q')} AS value"
    )
    parts = {
        "pair": pairs,
        "term": top_k_per_group(overrepresented, group_cols, order_by, top_terms),
    }
    return union_all(
        df.selectExpr(
            *group_cols, f"'{part}' AS part", "item", "value", "place AS rank"
        )
        for part, df in parts.items()
    )
