"""Byte-level BPE with the `tokenizers` library, over Arrow batches.

The library operates on characters, so each byte is mapped to a printable character. Texts are split
into chunks only where the pre-tokenizer regex is guaranteed to split, and chunks are deduplicated
before encoding.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from stallhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    slice_batch,
)
from stallhouse.llm.tables import sanitize_text

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHARACTER = {b: b for b in _PRINTABLE} | {
    b: 256 + n for n, b in enumerate(_NON_PRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Leading bytes of all UTF-8 whitespace characters, plus the control characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_CHUNK_BYTES = 2 << 20
_CACHE_BYTES = 5 << 20
_SLICE_TOKENS = 1 << 18
_CALL_BYTES = 1 << 13


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, stored as the JSON definition of its tokenizer."""

    definition: str

    @classmethod
    def from_ranks(cls, filename: str, folder: str | None = None) -> "Vocabulary":
        """Load a `.tiktoken` file of base64 tokens and ranks, from `TOKENIZER_DIR` by default.

        To match the ids from `tiktoken`, each merge takes the rank of the token it produces, and
        pre-tokens that are already in the vocabulary skip merging.
        """
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return cls(tokenizer.to_str())

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes of each token, indexed by token id. Unused ids are null."""
        tokens = {
            n: token
            for token, n in Tokenizer.from_str(self.definition).get_vocab().items()
        }
        decoded = {
            n: t.translate(CHARACTER_TO_BYTE).encode("latin-1")
            for n, t in tokens.items()
        }
        return pa.array([decoded.get(n) for n in range(max(tokens) + 1)], pa.binary())


def _split_tokens_by_text(
    ids: pa.Array, sizes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Split a flat array of token ids into one list per text, using the texts' byte offsets."""
    token_offsets = np.searchsorted(lengths_to_offsets(sizes[ids.to_numpy()]), offsets)
    return to_list_array(ids, np.diff(token_offsets))


def _split_into_chunks(texts: pa.Array) -> pa.Array:
    """Split texts before a space that starts a pre-token, and where an ASCII word must end."""
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE.take(data[1:])
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    return to_binary_array(data, np.flatnonzero(is_boundary))


class _Encoder:
    """Per-task tokenizer that caches token ids by chunk, up to a size limit and with no eviction."""

    def __init__(self, definition: str, sizes: np.ndarray):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._sizes = sizes
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def _tokenized(self, chunks: pa.Array) -> pa.ListArray:
        _, offsets = flatten_bytes(chunks)
        batches = slice_batch(
            pa.record_batch({"chunk": chunks}), np.diff(offsets), _CALL_BYTES
        )
        words = (
            batch["chunk"].cast(pa.string()).to_numpy(zero_copy_only=False)
            for batch in batches
        )
        encode = partial(self._tokenizer.encode_batch_fast, is_pretokenized=True)
        ids = chain.from_iterable(
            encode([word_batch.tolist()])[0].ids for word_batch in words
        )
        return _split_tokens_by_text(
            pa.array(np.fromiter(ids, np.int32)), self._sizes, offsets
        )

    def ids(self, texts: pa.Array) -> pa.ListArray:
        num_cached = len(self._known)
        chunks = pa.concat_arrays(
            [self._known, _split_into_chunks(texts)]
        ).dictionary_encode()
        ids_by_chunk = pa.concat_arrays(
            [self._known_ids, self._tokenized(chunks.dictionary[num_cached:])]
        )
        if chunks.dictionary.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = chunks.dictionary, ids_by_chunk
        ids = ids_by_chunk.take(chunks.indices[num_cached:]).flatten()
        return _split_tokens_by_text(ids, self._sizes, flatten_bytes(texts)[1])


def _character_offsets(
    texts: pa.Array, ids: pa.ListArray, sizes: np.ndarray
) -> list[pa.Array]:
    """Return each token's start (inclusive) and stop (exclusive) character offsets.

    A character that is split across tokens is included in the span of each one.
    """
    data, offsets = flatten_bytes(texts)
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    boundaries = lengths_to_offsets(sizes[ids.flatten().to_numpy()])
    counts = ids.value_lengths().to_numpy()
    text_starts = np.repeat(char_offsets[offsets[:-1]], counts)
    bounds = char_offsets[boundaries[:-1] + 1] - 1, char_offsets[boundaries[1:]]
    return [
        to_list_array((bound - text_starts).astype(np.int32), counts)
        for bound in bounds
    ]


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(fields_ddl).fields)


def encode(df: DataFrame, vocabulary: Vocabulary, offsets: bool = True) -> DataFrame:
    """Replace `text` with its token `ids`, plus their `starts` and `stops` if `offsets` is true.

    Offsets are in code points. Special token strings are treated as plain text, null text produces
    no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, without
    truncation or deduplication. Other columns pass through unchanged, including nulls, unless an
    output column has the same name.
    """
    new_cols = ["ids", "starts", "stops"] if offsets else ["ids"]
    passthrough_df = df.drop("text", *new_cols)
    schema = _extend_schema(
        passthrough_df, ", ".join(f"{name} array<int>" for name in new_cols)
    )
    output_cols = schema.names
    definition_bc = df.sparkSession.sparkContext.broadcast(vocabulary.definition)
    sizes = pc.binary_length(vocabulary.token_bytes()).fill_null(0).to_numpy()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(definition_bc.value, sizes)
        for chunk in iter_chunks(batches, limit=_CHUNK_BYTES):
            encoded = chunk.append_column("ids", encoder.ids(chunk["text"]))
            for part in iter_chunks([encoded]):
                spans = (
                    _character_offsets(part["text"], part["ids"], sizes)
                    if offsets
                    else []
                )
                yield pa.record_batch(
                    [*part.drop_columns("text").columns, *spans], output_cols
                )

    return (
        df.drop(*new_cols)
        .withColumn("text", sanitize_text("text"))
        .mapInArrow(tokenize, schema)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the token `ids` into new `bytes` and `text` columns.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    Truncated characters and null or unknown ids become U+FFFD in the text. A null `ids` array is
    treated as empty. Other columns pass through, unless an output column has the same name.
    """
    df = df.drop("bytes", "text").withColumn("ids", F.col("ids").cast("array<int>"))
    token_bytes_bc = df.sparkSession.sparkContext.broadcast(vocabulary.token_bytes())

    def detokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unknown_id = len(token_bytes_bc.value)
        lookup = pa.concat_arrays([token_bytes_bc.value, pa.nulls(1, pa.binary())])
        lookup = lookup.fill_null("�".encode())
        for batch in batches:
            counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for part in slice_batch(batch, counts, _SLICE_TOKENS):
                ids = part["ids"].flatten().fill_null(unknown_id).to_numpy()
                ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
                data, byte_offsets = flatten_bytes(lookup.take(ids))
                row_offsets = lengths_to_offsets(
                    part["ids"].value_lengths().fill_null(0).to_numpy()
                )
                yield part.append_column(
                    "bytes", to_binary_array(data, byte_offsets[row_offsets])
                )

    decoded_df = df.mapInArrow(detokenize, _extend_schema(df, "bytes binary"))
    return decoded_df.withColumn("text", F.expr("make_valid_utf8(string(bytes))"))
