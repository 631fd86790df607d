"""Line deduplication with a suffix array over line ids, using only DataFrame operations.

Each document is treated as a sequence of non-blank lines. A line that is unique in the corpus cannot be part of a
repeat, so it only terminates a sequence. In the suffix array of the remaining lines, all occurrences of a run form
an interval of suffixes with a long common prefix (an LCP interval). The first occurrence in each interval is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm import corpus
from tasador.llm.corpus import DOC_KEY, bound, indices, materialize, text_or_empty
from tasador.llm.line_suffixes import assign_ordered_ids, build_suffix_array
from tasador.operators.joins import join_group_stats
from tasador.operators.ordering import rank_within_groups
from tasador.storage import checkpoint


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, as positions in corpus order with line ids as symbols."""
    exploded = F.posexplode(F.filter(F.split("text", "\n"), _is_non_blank)).alias(
        "line_no", "line"
    )
    line_cols = [
        F.unhex(F.md5("line")).alias("digest"),
        F.length("line").alias("chars"),
    ]
    lines = materialize(
        corpus.select_keyed_text(docs)
        .select(*DOC_KEY, exploded)
        .select(*DOC_KEY, "line_no", *line_cols)
    )
    line_ids = assign_ordered_ids(
        lines.groupBy("digest").count().filter("count > 1").select("digest"), "symbol"
    )
    sequence_window = Window.partitionBy(*DOC_KEY, F.col("at") - F.col("line_no"))
    return checkpoint(
        join_group_stats(lines, line_ids, ["digest"])
        .filter("symbol IS NOT NULL")
        .drop("digest")
        .distinct()
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY, "line_no")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("stop", F.max("at").over(sequence_window) + 1)
    )


def _assign_lcp_intervals(
    positions: DataFrame, min_lines: int, long_line: int
) -> DataFrame:
    """Assign each suffix to the ``interval`` of suffixes that share its first ``min_lines`` lines.

    ``inner_lcp`` is the LCP with the previous suffix, or null for the first suffix in an interval. When
    ``min_lines`` is above 1, a suffix that starts with a long line is also assigned to that line's wider interval.
    """
    suffixes = (
        build_suffix_array(positions)
        .join(positions, "at")
        .withColumnRenamed("place", "order")
    )
    suffixes = rank_within_groups(
        suffixes.withColumn("opens", F.expr(f"int(lcp < {min_lines})")),
        [],
        ["order"],
        summed="opens",
    )
    position_cols = (*DOC_KEY, "line_no", "at")
    run_members = suffixes.selectExpr(
        *position_cols,
        "running_sum AS interval",
        "if(opens = 0, lcp, NULL) AS inner_lcp",
    )
    if min_lines == 1:
        return run_members
    line_members = suffixes.filter(F.col("chars") >= long_line).selectExpr(
        *position_cols, "-1 - symbol", "nullif(lcp, 0)"
    )
    return run_members.union(line_members)


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, long_line: int = 30
) -> DataFrame:
    """Find every occurrence after the first of a run of at least ``min_lines`` lines.

    By default any repeated line counts, however short or rare. With a higher ``min_lines``, a single line still
    counts if it has at least ``long_line`` characters.

    Returns the ``DOC_KEY`` columns, the run's ``start`` and ``end`` among the non-blank lines, and its number of
    ``copies``, including the first. A run's length is the longest common prefix of all its copies. Runs may overlap.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    members = _assign_lcp_intervals(_find_duplicate_lines(docs), min_lines, long_line)
    intervals = members.groupBy("interval").agg(
        F.count("*").alias("copies"),
        F.min("at").alias("earliest"),
        F.min("inner_lcp").alias("lines"),
    )
    duplicates = join_group_stats(
        members, intervals.filter("copies > 1"), ["interval"]
    ).filter("at > earliest")
    return duplicates.selectExpr(
        *DOC_KEY, "line_no AS start", "int(line_no + lines) AS end", "copies"
    )


def _build_run_removal(
    docs: DataFrame, options: dict
) -> tuple[DataFrame, Column, Column]:
    """Return the documents joined to their repeated runs, plus expressions for the removed spans and cleaned text."""
    joined_df, ranges = corpus.join_doc_results(
        docs, corpus.merge_ranges_by_key(find_repeated_runs(docs, **options))
    )
    starts, ends = corpus.get_range_bounds(ranges)

    def remove_runs(lines: Column) -> Column:
        def get_removed_indices(non_blank: Column) -> Column:
            return F.flatten(
                F.zip_with(
                    starts,
                    ends,
                    lambda start, end: F.sequence(non_blank[start], non_blank[end - 1]),
                )
            )

        all_indices = indices(F.size(lines))
        kept_indices = F.array_except(
            all_indices,
            bound(
                F.filter(all_indices, lambda i: _is_non_blank(lines[i])),
                get_removed_indices,
            ),
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    text = F.when(ranges.isNull(), F.col("text")).otherwise(
        bound(F.split(text_or_empty(), "\n"), remove_runs)
    )
    return joined_df, corpus.zip_spans(starts, ends), text


def remove_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs`.

    Lines are split on line feeds and compared exactly, on the input text before any removal.

    Returns, for each input row: ``doc_id``, ``spans`` (the maximal removed runs, as zero-based non-blank line
    offsets), ``n_removed`` (their line count) and the remaining ``text``. Blank lines are removed only from inside
    a removed run.

    Null, empty and blank texts are returned unchanged, and long texts are not truncated. Rows with a null id are
    ordered last, duplicate rows get identical results, other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    joined_df, spans, text = _build_run_removal(docs.select("doc_id", "text"), options)
    n_removed = corpus.total_span_length(spans).alias("n_removed")
    return joined_df.select(
        corpus.doc_id(), spans.alias("spans"), n_removed, text.alias("text")
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply :func:`remove_repeated_lines`, keeping all input columns and dropping rows that lose every line."""
    joined_df, spans, text = _build_run_removal(docs, options)
    temp_name = corpus.unique_column_name(joined_df, "remaining")
    # Use a generator rather than a filter, which would get its own copy of the text expression and recompute it.
    cleaned_text = F.explode(
        F.filter(
            F.array(text), lambda cleaned: (F.size(spans) == 0) | _is_non_blank(cleaned)
        )
    )
    return joined_df.select("*", cleaned_text.alias(temp_name)).select(
        corpus.original_columns(docs, F.col(temp_name))
    )
