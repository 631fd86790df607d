"""Byte-pair encoding via a lookup table of distinct words, and decoding via a lookup table of token pieces.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Word frequencies are
heavily skewed, so token ids are joined back in two ways: the most frequent words are broadcast, up to a size limit,
and only occurrences of the remaining words go through a shuffle join and are regrouped by document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasador.llm import corpus
from tasador.llm.arrays import WordIndex, get_bytes_and_offsets, iter_slice_bounds
from tasador.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, materialize, text_or_empty
from tasador.operators.joins import estimate_row_bytes

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKENS_SCHEMA = "doc_id long, ids array<int>"

_BATCH_BYTES = 2**21
_BATCH_TOKEN_IDS = 2**18

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model in the ``tokenizers`` JSON format that uses an end-of-word suffix and discards whitespace."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a local file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. Only the driver needs it."""
        vocabulary = cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text("utf-8")
        )
        config = json.loads(vocabulary.definition)
        if (
            not config["model"].get("end_of_word_suffix")
            or config["model"].get("dropout")
            or config.get("decoder")
        ):
            raise ValueError(
                "Only a BPE model with word ends, and without dropout or a decoder, works word by word."
            )
        return vocabulary

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> pa.RecordBatch:
        """Return the ``id`` to ``piece`` lookup table, including special tokens."""
        config = json.loads(self.definition)
        ids = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return pa.record_batch(
            {
                "id": pa.array(ids.values(), pa.int32()),
                "piece": pa.array(ids.keys(), pa.string()),
            }
        )


def _split_words() -> Column:
    """Split the text on spaces and line feeds, which no token spans. Further splitting is left to the tokenizer."""
    return F.split(F.replace(text_or_empty(), F.lit("\n"), F.lit(" ")), " ")


def _iter_word_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield batch slices together with their words, split as in :func:`_split_words`."""
    for batch in batches:
        for start, end in iter_slice_bounds(
            get_bytes_and_offsets(batch["text"])[1], _BATCH_BYTES
        ):
            chunk = batch[start:end]
            yield chunk, pc.split_pattern(
                pc.replace_substring(chunk["text"], "\n", " "), " "
            )
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def _zero_based_offsets(list_array: pa.ListArray) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def _assemble_token_ids(
    words: pa.ListArray,
    rare_ids: pa.ListArray,
    common_index: WordIndex,
    common_ids: pa.ListArray,
) -> pa.ListArray:
    """Build each text's token ids by looking up common words and filling in the rest, in order, from ``rare_ids``."""
    lookup_idx = common_index.find(words.flatten())
    flat_rare_ids = rare_ids.flatten().cast(common_ids.type)
    is_common = lookup_idx >= 0
    take_idx = (
        np.where(
            is_common, len(flat_rare_ids) + np.cumsum(is_common), np.cumsum(~is_common)
        )
        - 1
    )
    word_ids = pa.concat_arrays(
        [flat_rare_ids, common_ids.take(lookup_idx[is_common])]
    ).take(take_idx)
    return pa.ListArray.from_arrays(
        _zero_based_offsets(word_ids)[_zero_based_offsets(words)], word_ids.flatten()
    )


@dataclass(frozen=True)
class WordTable:
    """Token ids for every distinct word in a corpus, split into a ``common`` broadcast and an optional ``rare`` table."""

    common: Broadcast
    rare: DataFrame | None

    @classmethod
    def of(
        cls, docs: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = 2**25
    ) -> WordTable:
        """Count and encode the words in ``docs``. ``broadcast_bytes`` limits the size of the common-word broadcast."""
        sc = docs.sparkSession.sparkContext
        model_broadcast = sc.broadcast(vocabulary.definition)

        def encode_words(batches: Batches) -> Batches:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = None
            for batch in batches:
                tokenizer = tokenizer or Vocabulary(model_broadcast.value).tokenizer()
                encodings = tokenizer.encode_batch_fast(
                    batch["word"].to_pylist(), add_special_tokens=False
                )
                yield batch.append_column(
                    "ids",
                    pa.array(
                        [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                    ),
                )

        counts_df = (
            docs.select(F.explode(_split_words()).alias("word")).groupBy("word").count()
        )
        bucketed_df = counts_df.select(
            "word", F.floor(8 * F.log2("count")).alias("grade")
        )
        encoded_df = materialize(
            bucketed_df.mapInArrow(
                encode_words, "word string, grade long, ids array<int>"
            )
        )

        # "grade" is a log-scale frequency bucket, so this collects at most a few hundred rows.
        bucket_sizes = (
            encoded_df.groupBy("grade")
            .agg(F.sum(estimate_row_bytes(encoded_df.drop("grade"))))
            .collect()
        )
        total_bytes, max_rare_bucket = 0, -1
        for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
            total_bytes += bucket_bytes
            if total_bytes > broadcast_bytes:
                max_rare_bucket = bucket
                break
        common_df, rare_df = (
            encoded_df.filter(f"grade {op} {max_rare_bucket}").drop("grade")
            for op in (">", "<=")
        )
        common_table = common_df.toArrow()
        common_batch = pa.record_batch(
            {
                name: common_table[name].combine_chunks()
                for name in common_table.column_names
            }
        )
        return cls(
            sc.broadcast(common_batch), rare_df if max_rare_bucket >= 0 else None
        )

    def _with_rare_ids(self, df: DataFrame) -> DataFrame:
        if self.rare is None:
            return df.withColumn("rare_ids", F.lit(None).cast("array<array<int>>"))
        common = self.common

        def extract_rare_words(batches: Batches) -> Batches:
            index = WordIndex(common.value["word"])
            for chunk, words in _iter_word_batches(batches):
                offsets = _zero_based_offsets(words)
                flat_words = words.flatten()
                rare_idx = np.flatnonzero(index.find(flat_words) < 0)
                row_idx = np.searchsorted(offsets, rare_idx, "right") - 1
                keys = {key: chunk[key].take(row_idx) for key in DOC_KEY}
                yield pa.record_batch(
                    {
                        **keys,
                        "position": (rare_idx - offsets[row_idx]).astype(np.int32),
                        "word": flat_words.take(rare_idx),
                    }
                )

        rare_ids_df = (
            df.mapInArrow(
                extract_rare_words, f"{DOC_KEY_SCHEMA}, position int, word string"
            )
            .join(self.rare, "word")
            .groupBy(*DOC_KEY)
            .agg(
                F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                    "rare_ids"
                )
            )
        )
        # Force a sort-merge join: this table's file size understates its in-memory size, so it must not be broadcast.
        return df.join(materialize(rare_ids_df).hint("merge"), list(DOC_KEY), "left")

    def encode(
        self,
        docs: DataFrame,
        postprocess: Callable[[Batches], Batches] = iter,
        schema: str = TOKENS_SCHEMA,
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row of ``docs``, which must be this table's corpus or a subset.

        The token ids match what the ``tokenizers`` library produces for the whole text, without added special tokens,
        truncation or padding. Null, empty and blank texts produce no tokens, and texts and words of any length are
        encoded in full. ``doc_id`` may be null or duplicated, other columns are ignored, and empty input gives empty
        output.

        ``postprocess`` maps the encoded batches to ``schema`` in the same task, avoiding an extra serialization round
        trip for the token ids.
        """
        common = self.common
        docs = corpus.limit_arrow_batch_size(docs)

        def join_ids(batches: Batches) -> Batches:
            index = WordIndex(common.value["word"])
            for chunk, words in _iter_word_batches(batches):
                ids = _assemble_token_ids(
                    words, chunk["rare_ids"], index, common.value["ids"]
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

        df = self._with_rare_ids(
            docs.select(
                corpus.doc_id(), *corpus.key_columns(), text_or_empty().alias("text")
            )
        )
        return df.select("doc_id", "text", "rare_ids").mapInArrow(
            lambda batches: postprocess(join_ids(batches)), schema
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, **options) -> DataFrame:
    """Build a word table from a corpus and encode the corpus with it; see :meth:`WordTable.encode`."""
    return WordTable.of(docs, vocabulary, **options).encode(docs)


def decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    """Return the batch function used by :func:`decode`, so it can be chained with other steps in the same task."""
    pieces_broadcast = spark.sparkContext.broadcast(vocabulary.pieces())

    def decode_batches(batches: Batches) -> Batches:
        lookup = pieces_broadcast.value
        for batch in batches:
            offsets = np.cumsum(
                [0, *batch["ids"].value_lengths().fill_null(0).to_pylist()]
            )
            for start, end in iter_slice_bounds(offsets, _BATCH_TOKEN_IDS):
                lookup_idx = pc.index_in(
                    batch["ids"][start:end].flatten(), lookup["id"]
                )
                unknown_idx = np.flatnonzero(
                    lookup_idx.is_null().to_numpy(zero_copy_only=False)
                )
                chunk_offsets = offsets[start : end + 1] - offsets[start]
                chunk_offsets = (
                    chunk_offsets - np.searchsorted(unknown_idx, chunk_offsets)
                ).astype(np.int32)
                pieces = pa.ListArray.from_arrays(
                    chunk_offsets, lookup["piece"].take(lookup_idx.drop_null())
                )
                yield batch[start:end].append_column(
                    "decoded", pc.binary_join(pieces, " ")
                )

    return decode_batches


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the pieces for ``ids`` joined by spaces, matching the ``tokenizers`` library.

    Tasks look up ids in a broadcast table of pieces, which is no larger than the vocabulary file, so order is
    preserved and no shuffle is needed. Null and unknown ids are skipped, and a null array decodes to an empty string.
    An existing ``decoded`` column is replaced; other columns pass through.
    """
    df = df.drop("decoded")
    schema = df.withColumn("decoded", F.lit(None).cast("string")).schema
    return df.mapInArrow(decoder(df.sparkSession, vocabulary), schema)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, **options) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""
    word_table = WordTable.of(docs, vocabulary, **options)
    return word_table.encode(
        docs, decoder(docs.sparkSession, vocabulary), f"{TOKENS_SCHEMA}, decoded string"
    )
