"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from scenelake.llm.arrays import (
    Spans,
    TextBlock,
    binary_array,
    sizes_to_offsets,
    build_byte_class_table,
    expand_groups,
)
from scenelake.llm.frames import portions, sanitized_text
from scenelake.llm.vocabularies import read_vocabulary
from scenelake.llm.word_cache import EncodedBatch, WordCache

TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

_LETTER, _STOP = 1, 2
_BYTE_CLASSES = build_byte_class_table(rb"[A-Za-z]", rb"[.,]", rb"[^\x20\x09-\x0D]")
_PROBE_TEXTS = pa.array(
    ["It's  one\tword, then\n\n2 more: Übung (x) ! End.", "a,b.c... d."]
)
_TEXTS_PER_CALL = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer: str | None = None,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per chunk of at most ``max_tokens`` token ids.

    The output columns are ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens`` and
    ``ids`` (packed little-endian uint32). Input rows are not deduplicated.

    ``tokenizer`` is the path to a Hugging Face tokenizer file. ``end_id`` is appended to every document, so a null or
    empty text produces one id. Special token strings in the text are encoded as special tokens unless
    ``special_as_text`` is set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_vocabulary(tokenizer, TOKENIZER)}
    )
    texts_df = docs.select("doc_id", sanitized_text().alias("text"))
    schema = f"doc_id {texts_df.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return texts_df.mapInArrow(
        partial(_tokenize_batches, shared, special_as_text, max_tokens, end_id), schema
    )


class Encoder:
    """Text encoder that produces the same ids as the tokenizer serialised in ``definition``.

    Tokenizers that discard whitespace encode each word independently. Since most words recur, caching them and
    tokenizing only cache misses is several times faster. Probe texts determine whether the tokenizer supports this.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._definition = definition
        self._special_as_text = special_as_text

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the token count of each text and the flattened token ids."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    @cached_property
    def by_word(self) -> bool:
        """Whether per-word encoding matches full-text encoding on the probe texts."""
        return np.array_equal(
            self._encode_by_word(_PROBE_TEXTS).ids, self._encode_whole(_PROBE_TEXTS).ids
        )

    @cached_property
    def _ignores_case(self) -> bool:
        return np.array_equal(
            *(
                self._encode_whole(pa.array([s])).ids
                for s in (ascii_lowercase, ascii_uppercase)
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    def _encode_whole(self, texts: pa.Array) -> EncodedBatch:
        batches = (
            texts[i : i + _TEXTS_PER_CALL].to_pylist()
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encoding.ids for batch in batches for encoding in encode(batch)]
        return EncodedBatch(
            np.fromiter(map(len, ids), np.int64),
            np.fromiter(chain.from_iterable(ids), np.uint32),
        )

    def _encode_by_word(self, texts: pa.Array) -> EncodedBatch:
        words = _words(
            TextBlock.of(self._folded(texts) if self._ignores_case else texts)
        )
        counts, ids = self._cache.look_up(words, self._encode_whole)
        return EncodedBatch(
            np.diff(sizes_to_offsets(counts)[sizes_to_offsets(words.sizes)]), ids
        )

    def _folded(self, texts: pa.Array) -> pa.Array:
        """Lowercase A-Z to improve the cache hit rate, skipping texts with added tokens, which are case-sensitive."""
        patterns = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        has_added_token = (
            pc.match_substring_regex(texts, "|".join(patterns), ignore_case=True)
            if patterns
            else False
        )
        return pc.if_else(has_added_token, texts, pc.ascii_lower(texts))


def _words(block: TextBlock) -> Spans:
    """Split on whitespace and before any full stop or comma that follows a letter."""
    byte_classes = block.classify(_BYTE_CLASSES)
    in_word = byte_classes > 0
    is_boundary = (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    starts = np.flatnonzero(
        np.concatenate([in_word[:1], in_word[1:] & ~in_word[:-1] | is_boundary])
    )
    ends = np.flatnonzero(in_word[:-1] & ~in_word[1:] | is_boundary) + 1
    return Spans(block.data, starts, ends, block.count_per_text(starts))


def _tokenize_batches(
    shared: Broadcast,
    special_as_text: bool,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
    encoder = shared.value.setdefault(
        "encoder", Encoder(shared.value["definition"], special_as_text)
    )
    for batch in (
        batch[row_slice] for batch in batches for row_slice in portions(batch["text"])
    ):
        counts, ids = encoder.encode(batch["text"])
        ids_with_eos = np.insert(ids, np.cumsum(counts), end_id).astype(
            "<u4", copy=False
        )
        doc_tokens = counts + 1
        rows, chunk_indices = expand_groups(-(-doc_tokens // max_tokens))
        lengths = np.minimum(doc_tokens[rows] - chunk_indices * max_tokens, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": chunk_indices * max_tokens,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": binary_array(
                    ids_with_eos, sizes_to_offsets(lengths) * ID_BYTES
                ).cast(pa.binary()),
            }
        )
