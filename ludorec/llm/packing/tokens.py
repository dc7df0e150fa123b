"""Tokenise whole documents and split the token ids into pieces that fit in a sequence."""

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from ludorec.functions.batches import Batches
from ludorec.llm import text

TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BYTES_PER_BLOCK = 2 << 20
WORD_CACHE_SIZE = 600_000
WORDS_PER_CALL = 1_000

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids BINARY"
_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


def cut_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise each (``doc_id``, ``text``) row, append ``end_id``, and split to fit ``capacity``.

    A document that fits yields one piece; otherwise every piece but the first is full. Each piece
    has a zero-based ``piece`` index, ``start``, ``length``, ``ids`` as little-endian uint32 (omitted
    if ``keep_ids`` is false), and their checksum ``ids_crc32``. Null or empty text yields only
    ``end_id``. Duplicate rows and rows with a null id are retained. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    tokenize_fn = partial(
        _tokenize_and_split,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        keep_ids=keep_ids,
    )
    pieces_df = text.map_texts(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_fn, _PIECE_SCHEMA
    )
    return pieces_df if keep_ids else pieces_df.drop("ids")


class WordEncoder:
    """A tokenizer that encodes each distinct word once and caches words until the cache is full.

    Byte-level BPE never merges across the boundaries from ``_word_starts``, so the ids match those
    from encoding the full text. For any other tokenizer, each text is treated as a single word.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.may_cut = _supports_word_splitting(json.loads(definition))
        self.known_words = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        content = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_start = (
            _word_starts(content) if self.may_cut else np.zeros(len(content) + 1, bool)
        )
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        words = text.split_bytes(content, starts).dictionary_encode()
        _, offsets, ids = self._ids_of(words.dictionary).take(words.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, text_starts)]
        return (
            np.frombuffer(ids[start:end], TOKEN_ID_DTYPE)
            for start, end in pairwise(bounds)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Build the hash table on this block's words rather than the cache to keep it small.
        matches = pc.index_in(self.known_words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self.known_words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        word_batches = batched(
            new_words.to_pylist(), WORDS_PER_CALL if self.may_cut else 1
        )
        ids = pa.concat_arrays([self.known_ids, *map(self._tokenize, word_batches)])
        if self.may_cut and len(self.known_words) < WORD_CACHE_SIZE:
            all_words = pa.concat_arrays([self.known_words, new_words])
            is_short = pc.less(pc.binary_length(all_words), 64)
            self.known_words, self.known_ids = all_words.filter(is_short), ids.filter(
                is_short
            )
        return ids.take(indices)

    def _tokenize(self, words: tuple[bytes, ...]) -> pa.Array:
        strings = [word.decode(errors="replace") for word in words]
        tokens = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        starts = np.searchsorted(tokens.word_ids, np.arange(len(words) + 1))
        return text.split_bytes(
            np.array(tokens.ids, TOKEN_ID_DTYPE).tobytes(),
            starts * TOKEN_ID_DTYPE.itemsize,
        )


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or _word_starts(f"a{token['content']}".encode()).any()
            for token in definition["added_tokens"]
        )
    )


def _word_starts(content: bytes) -> np.ndarray:
    """Flag each space or newline after a visible character, and each period or comma after a-z."""
    padded = np.frombuffer(b"  " + content + b"\0", np.uint8)
    prev2 = padded[:-2]
    prev = padded[1:-1]
    curr = padded[2:]
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    after_visible = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3) & (prev2 <= 0xDF)
    is_space = (curr == ord(" ")) | (curr == ord("\n"))
    is_punct = (curr == ord(".")) | (curr == ord(","))
    return after_visible & is_space | (prev >= ord("a")) & (prev <= ord("z")) & is_punct


_get_encoder = lru_cache(maxsize=1)(WordEncoder)


def _tokenize_and_split(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int, keep_ids: bool
) -> Batches:
    docs = (
        doc
        for batch in batches
        for doc in zip(batch["doc_id"].to_pylist(), text.utf8_values(batch["text"]))
    )
    for block in text.batch_by_size(
        docs, TEXT_BYTES_PER_BLOCK, lambda doc: len(doc[1])
    ):
        doc_ids, texts = zip(*block)
        rows = []
        for doc_id, token_ids in zip(
            doc_ids, _get_encoder(definition.value).encode(texts)
        ):
            ids = np.append(token_ids, TOKEN_ID_DTYPE.type(end_id))
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for piece, (start, end) in enumerate(pairwise([0, *ends])):
                id_bytes = ids[start:end].tobytes()
                output_ids = id_bytes if keep_ids else None
                rows.append(
                    (
                        doc_id,
                        piece,
                        start,
                        end - start,
                        zlib.crc32(id_bytes),
                        output_ids,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))
