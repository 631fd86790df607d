"""Brute-force Python reference implementations of the corpus operators. Documents are a dict of texts keyed by ID."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import accumulate

from xxhash import xxh3_64_intdigest, xxh64_intdigest

TextsById = dict[int, str | None]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(positions - {pos + 1 for pos in positions})
    inclusive_ends = sorted(positions - {pos - 1 for pos in positions})
    return [(start, end + 1) for start, end in zip(starts, inclusive_ends)]


def contamination(
    docs: TextsById,
    benchmark_items: list[tuple[int | None, str | None]],
    width: int = 13,
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word positions and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = normalized_words(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + width])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    results = {}
    for doc_id, text in docs.items():
        words = normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results[doc_id] = (
            len(words),
            matched_positions,
            sorted(map(str, matched_ids - {None})),
        )
    return results


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(nodes, has_edge) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, checking all pairs for edges."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in frontier:
            neighbours = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbours, root))
            frontier += neighbours
    return component_ids


def deduplicate_substrings(
    docs: TextsById, length: int = 100
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed duplicate spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(docs):
        data, duplicate_starts = (docs[doc_id] or "").encode(), set()
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_starts.add(start)
            seen.add(window)
        removed = {
            pos
            for span_start, span_end in contiguous_spans(duplicate_starts)
            for pos in range(span_start, span_end + length - 1)
        }
        results[doc_id] = (
            contiguous_spans(removed),
            bytes(byte for pos, byte in enumerate(data) if pos not in removed),
        )
    return results


def deduplicate_lines(
    docs: TextsById, min_lines: int = 1, long_line_chars: int = 30
) -> dict[int, str | None]:
    seen, results = set(), {}
    for doc_id in sorted(docs):
        lines = (docs[doc_id] or "").split("\n")
        nonblank_line_nos, duplicate_positions = [
            line_no for line_no, line in enumerate(lines) if split_on_whitespace(line)
        ], set()
        for start, line_no in enumerate(nonblank_line_nos):
            for size in {
                min_lines,
                1 if len(lines[line_no]) >= long_line_chars else min_lines,
            }:
                window = tuple(
                    lines[i] for i in nonblank_line_nos[start : start + size]
                )
                if len(window) < size:
                    continue
                if window in seen:
                    duplicate_positions.update(range(start, start + size))
                seen.add(window)
        removed = {
            line_no
            for start, end in contiguous_spans(duplicate_positions)
            for line_no in range(
                nonblank_line_nos[start], nonblank_line_nos[end - 1] + 1
            )
        }
        results[doc_id] = docs[doc_id] and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return results


def sentences(text: str | None) -> list[str]:
    """Split text into sentences by scanning word by word, preserving whitespace."""
    results = [""]
    for token in re.findall(r"\s*\S+\s*", text or "", re.ASCII):
        word = split_on_whitespace(token)[0]
        results[-1] += token
        if "\n" in token[token.index(word) :] or word.rstrip("\"')]").endswith(
            (".", "!", "?")
        ):
            results.append("")
    return list(filter(None, results))


def pieces_of(sentence: str, run_on_words: int = 50, longest: int = 8) -> list[str]:
    words = re.findall(r"\s*\S+\s*", sentence, re.ASCII)
    if len(words) <= run_on_words:
        return [sentence]
    word_hashes = [
        (xxh3_64_intdigest(word.encode()), pos)
        for pos, word in enumerate(split_on_whitespace(sentence))
    ]
    boundaries = {
        min(word_hashes[start : start + longest])[1]
        for start in range(len(words) - longest + 1)
    }
    chunks = [""]
    for pos, word in enumerate(words):
        chunks[-1] += word
        if pos in boundaries:
            chunks.append("")
    return list(filter(None, chunks))


def deduplicate_sentences(
    docs: TextsById,
    window_size: int = 3,
    min_words: int = 12,
    long_span_words: int = 25,
) -> dict[int, str]:
    seen, results = set(), {}
    for doc_id in sorted(docs):
        chunks_by_sentence = list(map(pieces_of, sentences(docs[doc_id])))
        chunks, removed = [
            chunk for sentence in chunks_by_sentence for chunk in sentence
        ], set()
        sentence_offsets = [0, *accumulate(map(len, chunks_by_sentence))]
        window_ends = dict(zip(sentence_offsets, sentence_offsets[window_size:]))
        for start in range(len(chunks)):
            words, spans = [], []
            if window_end := window_ends.get(start):
                spans.append(
                    (
                        " ".join(
                            split_on_whitespace("".join(chunks[start:window_end]))
                        ),
                        window_end,
                    )
                )
            for end in range(start + 1, len(chunks) + 1):
                prev_word_count = len(words)
                words = words + split_on_whitespace(chunks[end - 1])
                is_complete = end == window_end or (
                    end - start >= window_size and len(words) >= min_words
                )
                if is_complete or prev_word_count < long_span_words <= len(words):
                    spans.append((" ".join(words), end))
                if is_complete:
                    break
            removed.update(
                pos for span, end in spans if span in seen for pos in range(start, end)
            )
            seen.update(span for span, _ in spans)
        remaining_text = "".join(
            chunk for pos, chunk in enumerate(chunks) if pos not in removed
        )
        results[doc_id] = remaining_text if removed else docs[doc_id] or ""
    return results


def notices(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Return the starting word position and label of every phrase match."""
    words = normalized_words(text)
    patterns = [(phrase.split(), label) for phrase, label in phrases.items()]
    return [
        (pos, label)
        for pos in range(len(words))
        for pattern, label in patterns
        if words[pos : pos + len(pattern)] == pattern
    ]


def build_archive_records(pages: TextsById, min_bytes: int = 0) -> dict[int, tuple]:
    """Return each page's payload size, payload digest, record type and, for revisits, the original page ID."""
    first_id_by_payload, records = {}, {}
    for page_id in sorted(pages):
        payload = (pages[page_id] or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
    return records


def text_quality_metrics(text: str | None) -> tuple:
    """Return counts of words, word characters, symbols, duplicate lines and words in repeated 8-grams, plus a failure flag."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def apply_line_rules(text: str | None, boilerplate) -> tuple[bool, int, str]:
    """Apply the line filters and return whether the document is kept, the number of removed lines and the filtered text."""

    def should_drop(line: str) -> bool:
        tokens = line.split(" ")
        n_separators = sum(token in set("|>»›·•/") for token in tokens[1:-1])
        n_symbol_runs = len(re.findall(r"[!?#*$%&<>=~^]{2,}", line))
        final_chars = {
            word.rstrip("\"'”’»)]")[-1:] for word in split_on_whitespace(line)
        }
        return (
            n_separators > max(1, 0.15 * len(tokens))
            or n_symbol_runs > max(1, 0.3 * len(tokens))
            or (
                len(line) <= 120
                and any(
                    re.search(rf"\b{phrase}\b", line.lower()) for phrase in boilerplate
                )
            )
            or not (final_chars & set(".!?…؟।") or set(line) & set("。！？"))
        )

    lines = (text or "").split("\n")
    retained_lines = [
        line for line in lines if not split_on_whitespace(line) or not should_drop(line)
    ]
    meets_min_retention = 5 * len("".join(retained_lines)) >= 3 * len("".join(lines))
    return (
        meets_min_retention and not text_quality_metrics(text)[-1],
        len(lines) - len(retained_lines),
        "\n".join(retained_lines),
    )


def compute_word_features(text: str) -> dict[str, float]:
    """Compute the word-level ratios used by the labelling functions. Assumes the text has only common punctuation."""

    def is_symbol(character: str) -> bool:
        return unicodedata.category(character)[0] == "S" or character in "#%&*/@[\\]_{}"

    def is_letter(character: str) -> bool:
        return unicodedata.category(character)[0] in "LM"

    words, word_flags = split_on_whitespace(text), []
    lowercased = [word.encode().lower() for word in words]
    for pos, word in enumerate(words):
        flags = {
            "symbolic": any(map(is_symbol, word)),
            "capitals": len(word) > 1 and all(map(str.isupper, word[:2])),
        }
        flags["doubled_marks"] = word[-2:] == word[-1] * 2 and not (
            is_letter(word[-1]) or word[-1].isdigit()
        )
        flags["plain"] = any(map(is_letter, word[:2])) and not any(flags.values())
        flags["stutter"], flags["echo"] = (
            pos >= lag and lowercased[pos - lag] == lowercased[pos] for lag in (1, 2)
        )
        flags["fluent"] = (
            flags["plain"]
            and (pos == 0 or word_flags[-1]["plain"])
            and not flags["stutter"]
        )
        flags["sentences"] = (
            flags["fluent"]
            and word[0].isupper()
            and pos > 0
            and words[pos - 1][-1] in ".!?"
        )
        word_flags.append(flags)
    weights = [1 + len(word) // 64 for word in lowercased]
    feature_names = (
        "plain",
        "fluent",
        "symbolic",
        "doubled_marks",
        "capitals",
        "stutter",
        "echo",
        "sentences",
    )
    ratios = {
        name: sum(weight * flags[name] for weight, flags in zip(weights, word_flags))
        / (sum(weights) or 1)
        for name in feature_names
    }
    return {
        "n_words": len(words),
        **ratios,
        "new_pairs": len(set(zip([b"", *lowercased], lowercased))) / (len(words) or 1),
    }


def votes(text: str | None, labellers) -> list[int]:
    """Return each labeller's vote: 1 if its feature reaches the good threshold, -1 if it reaches the junk threshold, else 0."""
    features = compute_word_features(text or "")
    results = []
    for labeller in labellers:
        value = features[labeller.measure]
        sign = 1 if labeller.good > labeller.junk else -1
        vote = (
            1
            if sign * value >= sign * labeller.good
            else -1 if sign * value <= sign * labeller.junk else 0
        )
        results.append(vote if features["n_words"] >= labeller.min_words else 0)
    return results


def posterior_good_probability(
    doc_votes: list[int],
    prior: float,
    good_accuracies: list[float],
    junk_accuracies: list[float],
) -> float:
    """Apply Bayes' rule to a document's votes to get the posterior probability that it is good."""
    joint_good = prior * math.prod(
        {1: accuracy, 0: 1, -1: 1 - accuracy}[vote]
        for vote, accuracy in zip(doc_votes, good_accuracies)
    )
    joint_junk = (1 - prior) * math.prod(
        {-1: accuracy, 0: 1, 1: 1 - accuracy}[vote]
        for vote, accuracy in zip(doc_votes, junk_accuracies)
    )
    return joint_good / (joint_good + joint_junk)


def fit_label_model(
    vote_matrix: list[list[int]], n_iterations: int = 300
) -> tuple[float, list[float], list[float]]:
    """Fit the label model by expectation-maximisation over individual documents, with priors weighted as ten documents."""
    columns = list(zip(*vote_matrix))

    def estimate_accuracies(
        weights: list[float], correct_vote: int, prior_accuracy: float
    ) -> list[float]:
        correct_counts = (
            sum(weight for weight, vote in zip(weights, column) if vote == correct_vote)
            for column in columns
        )
        total_counts = (
            sum(weight for weight, vote in zip(weights, column) if vote)
            for column in columns
        )
        return [
            (correct + 10 * prior_accuracy) / (total + 10)
            for correct, total in zip(correct_counts, total_counts)
        ]

    model = 0.8, [0.95] * len(columns), [0.5] * len(columns)
    for _ in range(n_iterations):
        good_probs = [
            posterior_good_probability(doc_votes, *model) for doc_votes in vote_matrix
        ]
        junk_probs = [1 - prob for prob in good_probs]
        model = (
            (sum(good_probs) + 10 * 0.8) / (len(vote_matrix) + 10),
            estimate_accuracies(good_probs, 1, 0.95),
            estimate_accuracies(junk_probs, -1, 0.5),
        )
    return model


def hash_leaf(*fields) -> str:
    return sha256(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(
    leaves: list[str], arity: int = 3
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build the tree bottom-up and return its root and each leaf's Merkle proof, as (left, right) siblings per level."""
    level, leaves_per_node, proofs = leaves, 1, [[] for _ in leaves]
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % arity
            proof.append(
                (
                    "".join(level[group_start:node_index]),
                    "".join(level[node_index + 1 : group_start + arity]),
                )
            )
        level, leaves_per_node = [
            sha256("".join(level[pos : pos + arity]))
            for pos in range(0, len(level), arity)
        ], leaves_per_node * arity
    return level[0], proofs


def manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return (ID, source, leaf hash, subroot, root, Merkle proof) for each row. Rows must start with ID and source."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, hash_leaf(*row))
    ):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_tree([hash_leaf(*row) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row[0], source, hash_leaf(*row), subroot, root, leaf_proof + subroot_proof)
        for source, (subroot, leaf_proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(rows_by_source[source], leaf_proofs)
    ]


def address(url: str | None) -> tuple[str, str]:
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def find_longest_matching_rule(host: str, path: str, rules) -> str | None:
    domains = {".".join(host.split(".")[pos:]) for pos in range(host.count(".") + 1)}
    matching_rules = (
        rule
        for rule in rules
        if rule.split("/")[0] in domains and path.startswith(rule[rule.index("/") :])
    )
    return max(matching_rules, key=len, default=None)


def compute_divergences(rows: list[tuple], min_documents: int = 10) -> list[tuple]:
    """Compute term distribution divergences for (text, lang, source) rows, scanning the full vocabulary for every source pair."""
    stats_by_lang = defaultdict(lambda: (Counter(), defaultdict(Counter)))
    results = []
    for text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        doc_freqs, counts_by_source = stats_by_lang[lang or ""]
        doc_freqs.update(set(terms))
        counts_by_source[source or ""].update(terms)

    def smoothed_distribution(counts: Counter, vocabulary: list[str]) -> list[int]:
        total = sum(counts[term] for term in vocabulary)
        return [
            1 + 10**9 * (counts[term] + 2) // (total + 2 * len(vocabulary))
            for term in vocabulary
        ]

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, (doc_freqs, counts_by_source) in stats_by_lang.items():
        vocabulary = [term for term, n in doc_freqs.items() if n >= min_documents]
        overall_dist = smoothed_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        source_dists = {
            source: smoothed_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, counts in counts_by_source.items():
            sections = {
                "pair": {
                    other: sum(
                        map(term_divergence, source_dists[source], source_dists[other])
                    )
                    for other in source_dists
                    if other != source
                },
                "term": {
                    term: term_divergence(p, q)
                    for term, p, q in zip(
                        vocabulary, source_dists[source], overall_dist
                    )
                    if counts[term] and p > q
                },
            }
            for section, divergences in sections.items():
                ranking = sorted(
                    divergences.items(),
                    key=lambda entry: (-entry[1], entry[0].encode()),
                )
                ranking = ranking[:10] if section == "term" else ranking
                results += [
                    (lang, source, section, *entry, rank)
                    for rank, entry in enumerate(ranking, 1)
                ]
    return results
