"""Encode full texts as token ids, using a vocabulary file from the `tokenizers` library."""

import os
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quarterwatt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    chunk_batches,
    lengths_to_offsets,
)
from quarterwatt.llm.corpus import DOC_ID, TEXT

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 64 << 20
_MAX_SEGMENTS = 256
_FRAGMENTS_PER_CALL = 512
_CACHE_SCHEMA = pa.schema({"fragment": pa.binary(), "ids": pa.list_(pa.uint32())})

# Byte lookup tables: UTF-8 lead bytes of all whitespace characters, ASCII letters, and clause-ending punctuation.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_CLAUSE = np.isin(np.arange(256), list(b".,;:!?"))
# Sample text used to detect whether a tokenizer produces tokens that cross fragment boundaries.
_PROBE_TEXT = "One of the  two,\tas it's\n\n in the U.S.; e.g. New York: 3.14!\nWhy?  e\u0301 \u0301a ΟΣ 東京 . . etc.\nEnd \n"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-sequence (EOS) token id appended to each document."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, filename: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder` (default: $TOKENIZER_DIR). Only the driver needs the file."""
        definition = Path(
            folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename
        ).read_text(encoding="utf-8")
        vocab_size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
        return cls(spark.sparkContext.broadcast(definition), vocab_size, end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, flattened token ids and per-document offsets for each chunk. Runs on executors."""
        encoder = _get_encoder(self.definition.value)
        for chunk in chunk_batches(batches, TEXT, _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk[TEXT])
            token_ids = np.insert(token_ids, offsets[1:], self.end_id)
            pa.default_memory_pool().release_unused()
            yield chunk[DOC_ID], token_ids, offsets + np.arange(len(offsets))


class FragmentEncoder:
    """Caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)` that tokenizes frequent words once.

    Texts are split into fragments at word boundaries where regex-based pre-tokenizers also split, and each
    fragment's token ids are kept in a size-limited cache. Splitting is disabled if it changes the token ids
    of a probe text or of the tokenizer's added tokens.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = _CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._memory_bytes = memory_bytes
        self._known = _CACHE_SCHEMA.empty_table()
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
                _PROBE_TEXT,
            ]
        )
        self.cuts_words = True
        probe_ids, _ = self.encode(pa.array([probe]))
        self.cuts_words = (
            probe_ids.tolist() == tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offset into it."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            is_boundary[_find_word_boundaries(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        token_ids = self._look_up(fragments.dictionary).take(fragments.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)

    def _look_up(self, distinct_fragments: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(
            self._known["fragment"], value_set=distinct_fragments
        )
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_fragments)), hit_indices)
        misses = distinct_fragments.take(miss_indices)
        miss_batches = (
            misses.slice(start, _FRAGMENTS_PER_CALL)
            for start in range(0, len(misses), _FRAGMENTS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._tokenize, miss_batches), _CACHE_SCHEMA.field("ids").type
        ).combine_chunks()
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        token_ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )
        if self._known.nbytes > self._memory_bytes:
            self._known = pa.table(
                [distinct_fragments, token_ids], schema=_CACHE_SCHEMA
            )
        else:
            self._known = pa.concat_tables(
                [self._known, pa.table([misses, new_ids], schema=_CACHE_SCHEMA)]
            )
        if self._known["ids"].num_chunks > _MAX_SEGMENTS:
            self._known = self._known.combine_chunks()
        return token_ids

    def _tokenize(self, fragments: pa.Array) -> pa.ListArray:
        words = fragments.cast(pa.string()).to_pylist()
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts).astype(np.int32),
            pa.array(encoding.ids, pa.uint32()),
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split text into fragments.

    Splits fall before a space that precedes a word, between a letter and clause-ending punctuation, and
    after a newline that separates such punctuation from the next word.
    """
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    previous = data[positions - 1]
    current = data[positions]
    precedes_word = ~_MAY_START_SPACE[data[positions + 1]]
    split_before = (current == ord(" ")) & precedes_word | _ENDS_CLAUSE[
        current
    ] & _IS_LETTER[previous]
    split_after = (current == ord("\n")) & precedes_word & _ENDS_CLAUSE[previous]
    return np.append(positions[split_before], positions[split_after] + 1)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> FragmentEncoder:
    """Return one encoder per Python worker, so that its fragment cache is reused across tasks."""
    return FragmentEncoder(Tokenizer.from_str(definition))
