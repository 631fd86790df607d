"""Filter pages by URL with allow and block rules, falling back to a classifier when no rule matches.

The classifier segments the host and path into words and scores them with multinomial naive Bayes. It needs no
labelled data: URLs whose host contains a ``SEED_WORDS`` entry serve as positive examples, from which it learns the
words associated with sites to block. Each distinct token is segmented once, and each distinct URL is scored once.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.llm import corpus
from tasador.llm.corpus import materialize
from tasador.llm.segmentation import UnigramModel, extract_letter_runs
from tasador.operators.joins import join_group_stats

ALLOW, BLOCK = "allow", "block"

# Keywords for common web blocklist categories: gambling, adult content, online pharmacies, advertising and abuse.
SEED_WORDS = (
    "bets",
    "betting",
    "blackjack",
    "casino",
    "casinos",
    "gambling",
    "jackpot",
    "poker",
    "roulette",
    "slots",
    "adult",
    "erotic",
    "escort",
    "escorts",
    "hentai",
    "nude",
    "porn",
    "porno",
    "sex",
    "xxx",
    "cialis",
    "pills",
    "steroids",
    "viagra",
    "ads",
    "adserver",
    "clickbait",
    "popunder",
    "popups",
    "keygen",
    "malware",
    "phishing",
    "spam",
    "spyware",
    "warez",
)


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` with the ``host`` and ``path`` parsed from its ``url``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs from
    there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return pages.select(
        F.col("page_id").cast("long"),
        corpus.ascii_lower(host).alias("host"),
        path.alias("path"),
    )


def match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule matching a :func:`parse_urls` row, with its ``verdict``, or null if none matches.

    A rule such as ``example.org/es/`` matches that host and its subdomains when the path starts with ``/es/``. Ties
    are broken by the longer host. The rules are compiled into a single expression; for more than a few thousand, use
    :func:`join_matching_rules`.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}."
        )
    match_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        host, slash, path = rule.partition("/")
        in_domain = F.concat(F.lit("."), "host").endswith(
            corpus.ascii_lower(F.lit(f".{host}"))
        )
        outcome = F.struct(
            F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
        )
        match_expr = match_expr.when(
            in_domain & F.col("path").startswith(slash + path), outcome
        )
    return match_expr


def _hash_join_key(text: Column) -> Column:
    """Hash a string into a fixed-size join key, so long values are not copied to every derived row."""
    return F.unhex(F.sha2(text, 256))


def _address_join_key() -> Column:
    return _hash_join_key(F.concat("host", "path")).alias("address")


def join_matching_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule as ``fitting``, from a ``rule`` and ``verdict`` table of any size.

    Matching follows :func:`match_longest_rule`. Each URL is joined on its domain suffixes, then on its path truncated
    to each prefix length in those domains' rules, so it is never paired with a non-matching rule. Null rules are
    ignored, and a rule listed with both verdicts blocks.
    """
    domain = corpus.ascii_lower(F.substring_index("rule", "/", 1)).alias("domain")
    rules = rules.filter("rule IS NOT NULL").select("rule", "verdict", domain)
    rules = materialize(
        rules.withColumn("prefix", F.expr("substring(rule, length(domain) + 1)"))
    )
    is_invalid = ~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    max_depth, invalid_count = rules.agg(
        F.max(F.size(F.split("domain", "[.]"))), F.count_if(is_invalid)
    ).first()
    if invalid_count:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, but {invalid_count} rules have another."
        )

    prefix_lengths_df = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    outcomes_df = rules.groupBy("domain", "prefix").agg(
        F.max(F.struct("verdict", "rule")).alias("outcome")
    )
    label_counts = F.explode(
        F.sequence(
            F.lit(1), F.least(F.size(F.split("host", "[.]")), F.lit(max_depth or 1))
        )
    )
    domains_df = materialize(urls_df.select("host", "path").distinct()).withColumn(
        "labels", label_counts
    )
    domains_df = domains_df.select(
        _address_join_key(),
        "path",
        F.expr("substring_index(host, '.', -labels) AS domain"),
    )
    lookup_keys_df = (
        join_group_stats(domains_df, prefix_lengths_df, ["domain"])
        .selectExpr("address", "domain", "path", "explode(lengths) AS length")
        .filter("length <= length(path)")
        .selectExpr("address", "domain", "left(path, length) AS prefix")
    )
    longest_match_sql = "max_by(struct(outcome.rule, outcome.verdict), struct(length(outcome.rule), length(domain))) AS fitting"
    matches_df = join_group_stats(
        materialize(lookup_keys_df), outcomes_df, ["domain", "prefix"]
    ).filter("outcome IS NOT NULL")
    matches_df = matches_df.groupBy("address").agg(F.expr(longest_match_sql))
    return join_group_stats(
        urls_df.withColumn("address", _address_join_key()), matches_df, ["address"]
    ).drop("address")


def _tokenize_urls(pages: DataFrame, unigrams: UnigramModel) -> DataFrame:
    """Return one row per ``word`` occurrence in each distinct ``address``, with an ``in_host`` flag."""
    tokens_df = (
        parse_urls(pages)
        .select("host", "path")
        .distinct()
        .select(_address_join_key(), F.posexplode(F.array("host", "path")))
        .select(
            "address",
            F.expr("pos = 0 AS in_host"),
            F.explode(extract_letter_runs(F.col("col"))).alias("name"),
        )
        .withColumn("name_key", _hash_join_key(F.col("name")))
    )
    tokens_df = materialize(tokens_df)
    words_df = unigrams.split(
        materialize(tokens_df.select("name_key", "name").distinct())
    )
    segmented_df = join_group_stats(tokens_df.drop("name"), words_df, ["name_key"])
    return segmented_df.select("address", "in_host", F.explode("words").alias("word"))


@dataclass(frozen=True)
class UrlClassifier:
    """Naive Bayes URL classifier, stored as log-odds of blocking: a ``prior`` and a ``weight`` per ``word``."""

    unigrams: UnigramModel
    weights: DataFrame
    prior: float

    def judge(
        self,
        pages: DataFrame,
        rules: Mapping[str, str] | DataFrame | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Return each row's :func:`parse_urls` columns, longest matching ``rule``, ``verdict`` and ``score``.

        ``rules`` gives each rule's verdict, as a mapping for :func:`match_longest_rule` or a DataFrame for
        :func:`join_matching_rules`.

        The score is the predicted probability that the URL should be blocked. If no rule matches, a score above the
        threshold blocks it. Out-of-vocabulary words are ignored, and a URL with no known words, such as a null or
        malformed one, scores 0. Long URLs are not truncated. Ids may be null, duplicate rows are preserved, extra
        columns are ignored, and empty input gives empty output.
        """
        weighted_words_df = join_group_stats(
            _tokenize_urls(pages, self.unigrams), self.weights, ["word"]
        )
        evidence_df = weighted_words_df.groupBy("address").agg(
            F.sum("weight").cast("double").alias("evidence")
        )
        urls_df = join_group_stats(
            parse_urls(pages).select("*", _address_join_key()), evidence_df, ["address"]
        )
        score = F.coalesce(
            (1 + F.tanh((self.prior + F.col("evidence")) / 2)) / 2, F.lit(0.0)
        )
        if isinstance(rules, DataFrame):
            urls_df = join_matching_rules(urls_df, rules).withColumn("score", score)
        else:
            urls_df = urls_df.withColumns(
                {"fitting": match_longest_rule(rules or {}), "score": score}
            )
        verdict = F.coalesce(
            "fitting.verdict",
            F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW),
        )
        return urls_df.select(
            "page_id", "host", "path", "fitting.rule", verdict.alias("verdict"), "score"
        )


def train_url_classifier(
    pages: DataFrame,
    texts: DataFrame,
    seed_words: Collection[str] = SEED_WORDS,
    smoothing: float = 0.1,
) -> UrlClassifier:
    """Learn a vocabulary from the ``text`` column of ``texts`` and word weights from the distinct URLs in ``pages``.

    Each word's ``smoothing`` pseudocount is split between the classes in proportion to their sizes; an equal split
    would bias every rare word towards the minority class. If no host has a seed word, nothing is blocked; if all do,
    everything is.
    """
    unigrams = UnigramModel.of(texts, seed_words)
    is_seed = F.col("in_host") & F.col("word").isin(list(seed_words))
    examples_df = materialize(
        _tokenize_urls(pages, unigrams)
        .groupBy("address")
        .agg(F.bool_or(is_seed).alias("blocked"), F.collect_list("word").alias("words"))
        .drop("address")
    )
    class_counts_df = examples_df.groupBy("blocked").agg(
        F.count("*").alias("urls"), F.sum(F.size("words")).alias("words")
    )
    class_counts = {row.blocked: row for row in class_counts_df.collect()}
    by_word = examples_df.select("blocked", F.explode("words").alias("word")).groupBy(
        "word"
    )
    if len(class_counts) < 2:
        return UrlClassifier(
            unigrams,
            by_word.agg(F.lit(0).alias("weight")),
            math.inf if True in class_counts else -math.inf,
        )

    def log_likelihood(blocked: bool) -> Column:
        smoothing_term = smoothing / (
            class_counts[True].words + class_counts[False].words
        )
        return F.log(
            F.count_if(F.col("blocked") == blocked) / class_counts[blocked].words
            + smoothing_term
        )

    # Store weights as decimals so that scores do not depend on summation order.
    weights_df = by_word.agg(
        (log_likelihood(True) - log_likelihood(False))
        .cast("decimal(12, 9)")
        .alias("weight")
    )
    return UrlClassifier(
        unigrams,
        materialize(weights_df),
        math.log(class_counts[True].urls / class_counts[False].urls),
    )


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Strip the tags from each page's ``html``, giving a ``text`` column for learning the crawl's vocabulary."""
    return pages.select(
        F.regexp_replace(F.col("html").cast("string"), "<[^<>]*+>", " ").alias("text")
    )
