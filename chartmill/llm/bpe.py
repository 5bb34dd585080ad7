"""Byte-level BPE: encode text to token ids with character offsets, and decode to bytes or text.

The ``tokenizers`` library applies the merges. Each Arrow batch is first split at boundaries that
the pre-tokenizer pattern never crosses, so that a frequent word is encoded only once.
"""

from __future__ import annotations

import base64
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    make_valid_utf8,
    sha2,
    size,
)
from tokenizers import Tokenizer, models, pre_tokenizers

from chartmill.errors import ConfigurationError
from chartmill.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_with_offsets,
    to_list_array,
    python_values,
    sliced_udf,
)
from chartmill.llm.corpus import read_table, sanitize_text, with_struct_fields

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# Per-worker cache limit in piece bytes. On overflow, the newest entries are evicted down to half.
_REMEMBERED_BYTES = 6 << 20
_PIECES_PER_RUN = 200

_INT_LIST_TYPE = pa.list_(pa.int32())

# Byte class bit flags. _MAYBE_SPACE covers the UTF-8 lead bytes of all non-ASCII whitespace.
_SPACE = 1
_BREAK = 2
_LETTER = 4
_STOP = 8
_MAYBE_SPACE = 16
_ANY_SPACE = _SPACE | _BREAK | _MAYBE_SPACE
_BYTES_BY_CLASS = {
    _SPACE: b" ",
    _BREAK: b"\t\n\v\f\r",
    _LETTER: string.ascii_letters.encode(),
    _STOP: b".,;:!?",
    _MAYBE_SPACE: b"\xc2\xe1\xe2\xe3",
}
_BYTE_CLASS_TABLE = bytes(
    sum(c for c, members in _BYTES_BY_CLASS.items() if byte in members)
    for byte in range(256)
)


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def read_tokenizer(ranks_path: str | Path) -> Tokenizer:
    """Load a tokenizer from a file with one base64 token and its rank (the token id) per line."""
    byte_to_char = bytes_to_unicode()
    entries = (
        line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
    )
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in entries
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


class ByteLevelBpe:
    """Column functions for one vocabulary, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``.

    ``end_of_text`` is the id after the last rank. Encoding never produces it, even for the literal
    ``END_OF_TEXT`` string.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str | Path | None = None
    ) -> None:
        if ranks_path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ConfigurationError("Name a rank file, or set TOKENIZER_DIR.")
            ranks_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        tokenizer = read_tokenizer(ranks_path)
        token_bytes = _token_bytes(tokenizer)
        self.end_of_text = len(token_bytes) - 2
        self.codec = Codec(spark.sparkContext.broadcast((tokenizer, token_bytes, [])))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids. Null or empty text yields an empty array."""
        return sliced_udf(self.codec.encode, _INT_LIST_TYPE)(sanitize_text(text))

    def encode_with_offsets(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` with their ``starts`` and ``ends`` in code points.

        If a character is split across tokens, each token's span covers the whole character.
        """
        schema = pa.struct(
            {"ids": _INT_LIST_TYPE, "starts": _INT_LIST_TYPE, "ends": _INT_LIST_TYPE}
        )
        return sliced_udf(self.codec.encode_with_offsets, schema)(sanitize_text(text))

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to bytes: empty for a null array, U+FFFD for a null or unknown id."""
        token_ids = coalesce(ids, array()).cast("array<int>")
        return sliced_udf(self.codec.decode, pa.binary())(token_ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text.

        Bytes are concatenated first, which restores characters split across tokens. A character
        truncated at the start or end of the array becomes U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def encode_and_decode(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, computed in one worker."""
        codec = self.codec
        schema = pa.struct({"ids": _INT_LIST_TYPE, "decoded": pa.binary()})

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], fields=list(schema)
            )

        return sliced_udf(round_trip, schema)(sanitize_text(text))


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build the id-to-bytes lookup table, with the end-of-text token and U+FFFD appended."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    bytes_by_rank = {
        rank: token.translate(char_to_byte).encode("latin-1")
        for token, rank in tokenizer.get_vocab().items()
    }
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    tokens = [
        bytes_by_rank.get(rank, replacement) for rank in range(max(bytes_by_rank) + 1)
    ]
    return pa.array([*tokens, END_OF_TEXT.encode(), replacement], pa.binary())


class Codec:
    """Executor-side encoder and decoder for Arrow arrays without nulls.

    Each worker loads the broadcast tokenizer and token bytes once, along with an initially empty
    list that caches encoded pieces across tasks.
    """

    def __init__(self, vocabulary: Broadcast) -> None:
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_with_offsets(texts)
        splits = _find_safe_split_points(data, offsets)
        ids, piece_offsets = flatten_with_offsets(
            self._piece_ids(to_binary_array(data, splits))
        )
        return to_list_array(
            ids.view(np.int32), piece_offsets[np.searchsorted(splits, offsets)] // 4
        )

    def encode_with_offsets(self, texts: pa.Array) -> pa.Array:
        encoded = self.encode(texts)
        ids, offsets = flatten_with_offsets(encoded)
        data, text_offsets = flatten_with_offsets(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80).astype(np.int32)
        token_offsets = self._token_bounds(ids)
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(offsets))
        starts = char_offsets[token_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[token_offsets[1:]] - text_starts
        return pa.StructArray.from_arrays(
            [encoded, to_list_array(starts, offsets), to_list_array(ends, offsets)],
            ["ids", "starts", "ends"],
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = flatten_with_offsets(encoded)
        _, token_bytes, _ = self._vocabulary.value
        valid_ids = np.where(
            (ids >= 0) & (ids < len(token_bytes)), ids, len(token_bytes) - 1
        )
        data, token_offsets = flatten_with_offsets(
            token_bytes.take(valid_ids.astype(np.int32))
        )
        return to_binary_array(data, token_offsets[offsets])

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's int32 token ids as bytes, encoding only the cache misses."""
        _, _, cache = self._vocabulary.value
        cached_pieces, cached_ids = cache or (pieces[:0], pieces[:0])
        dict_encoded = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        ids = pa.concat_arrays(
            [cached_ids, self._merged(distinct_pieces[len(cached_pieces) :])]
        )
        end_offsets = flatten_with_offsets(distinct_pieces)[1][1:]
        num_cached = len(distinct_pieces)
        if num_cached and end_offsets[-1] > _REMEMBERED_BYTES:
            num_cached = np.searchsorted(end_offsets, _REMEMBERED_BYTES // 2)
        cache[:] = distinct_pieces[:num_cached], ids[:num_cached]
        return ids.take(dict_encoded.indices[len(cached_pieces) :])

    def _merged(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in chunks, concatenating only where one starts with a space and a word."""
        # Spark gives a task one core, and the library would start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _, _ = self._vocabulary.value
        data, offsets = flatten_with_offsets(pieces)
        classes = _classify_bytes(data)
        starts = offsets[:-1]
        can_concat = (classes[starts] == _SPACE) & (
            classes[starts + 1] & _ANY_SPACE == 0
        )
        can_concat &= np.diff(offsets) > 1
        can_concat[::_PIECES_PER_RUN] = False
        chunks = to_binary_array(data, np.append(starts[~can_concat], len(data))).cast(
            pa.string()
        )
        encodings = tokenizer.encode_batch_fast(
            python_values(chunks), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_binary_array(ids, np.searchsorted(self._token_bounds(ids), offsets))

    def _token_bounds(self, ids: np.ndarray) -> np.ndarray:
        _, token_bytes, _ = self._vocabulary.value
        return lengths_to_offsets(np.diff(flatten_with_offsets(token_bytes)[1])[ids])


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of each byte, followed by a 0 sentinel."""
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE) + b"\0", np.uint8)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions, including ``offsets``, where splitting preserves tokenization.

    The pre-tokenizer pattern always starts a match at the last whitespace character before a word,
    after that character unless it is a plain space, and at punctuation that follows a letter.
    """
    classes = _classify_bytes(data)
    current, following = classes[:-1], classes[1:]
    before_word = following & _ANY_SPACE == 0
    before_word[offsets[offsets > 0] - 1] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-1] = before_word & ((current == _SPACE) | (current == _BREAK))
    is_split[1:] |= (before_word & (current == _BREAK)) | (
        (current == _LETTER) & (following == _STOP)
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def tokenize(
    documents: DataFrame, bpe: ByteLevelBpe, offsets: bool = False
) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and, if ``offsets`` is set, ``starts`` and ``ends``.

    Null and empty texts have no tokens. Long texts are not truncated, and duplicate rows are
    preserved.
    """
    if offsets:
        encoded = with_struct_fields(documents, bpe.encode_with_offsets("text"))
    else:
        encoded = documents.withColumn("ids", bpe.encode("text"))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests for verifying the encode/decode round trip."""
    documents = read_table(spark, data_dir, "documents")
    return with_struct_fields(
        documents, ByteLevelBpe(spark).encode_and_decode("text")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
