"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches."""

from __future__ import annotations

import base64
import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from playtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    concat_pieces,
    flatten_list_array,
)
from playtide.llm.documents import select_texts
from playtide.llm.tasks import Columns, map_slices, broadcast_with_code
from playtide.llm.words import NEWLINE, SPACE, concat_texts

# Larger slices contain more duplicate words, and each distinct word is encoded only once.
ENCODING_SLICE_BYTES = 4 << 20
REMEMBERED_PIECES = 1_000_000
PIECES_PER_CALL = 256


def byte_to_unicode_table() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, itertools.count(256))
    return [
        chr(code) if chr(code).isprintable() and code != SPACE else next(fallback_chars)
        for code in range(256)
    ]


class ByteBpe:
    """A byte-level BPE tokenizer that uses the standard byte-level pre-tokenization pattern.

    Special token strings are encoded as ordinary text, so documents cannot inject control token ids.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

        unicode_to_byte = {
            ord(character): code
            for code, character in enumerate(byte_to_unicode_table())
        }
        vocabulary = self.tokenizer.get_vocab()
        special_tokens = self.tokenizer.get_added_tokens_decoder()
        self.size = max(vocabulary.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self.size + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in special_tokens
                else token.translate(unicode_to_byte).encode("latin-1")
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._byte_counts = np.array(
            [len(raw_token) for raw_token in token_bytes], np.int32
        )
        is_char_start = np.frombuffer(b"".join(token_bytes), np.uint8) & 0xC0 != 0x80
        byte_bounds = lengths_to_bounds(self._byte_counts)
        self._character_counts = np.diff(
            lengths_to_bounds(is_char_start)[byte_bounds]
        ).astype(np.int32)
        self._begins_inside = ~is_char_start[byte_bounds[:-1]]
        self._known_pieces = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __reduce__(self):
        return ByteBpe, (self.definition,)

    @classmethod
    def from_tokenizer_file(cls, path: str | os.PathLike) -> ByteBpe:
        """Load a `tokenizers` JSON file. Raise ValueError if it is not plain byte-level BPE."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
        if (
            not is_standard
            or alters_text
            or not all(token["special"] for token in config.get("added_tokens", []))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        return cls(definition)

    @classmethod
    def from_rank_file(cls, path: str | os.PathLike) -> ByteBpe:
        """Build a tiktoken-compatible tokenizer from a file with one Base64 token and its rank per line.

        tiktoken can merge any adjacent pair whose concatenation is a token, so every such pair becomes
        a merge rule, ordered by the rank of the merged token.
        """
        byte_to_unicode = byte_to_unicode_table()
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(byte_to_unicode): int(rank)
            for token, rank in lines
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the bounds of each text."""
        pieces, bounds = _split_at_word_boundaries(values)
        dict_encoded = pieces.dictionary_encode()
        ids, piece_bounds = flatten_list_array(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, piece_bounds[bounds]

    def offsets(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in its text. Tokens sharing a character all cover it."""
        char_counts = self._character_counts[ids]
        char_bounds = lengths_to_bounds(char_counts)
        ends = (
            char_bounds[1:] - np.repeat(char_bounds[bounds[:-1]], np.diff(bounds))
        ).astype(np.int32)
        return ends - char_counts - self._begins_inside[ids], ends

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
        """Decode each row of ids to bytes. Out-of-vocabulary ids decode to U+FFFD."""
        return concat_pieces(
            self._spellings,
            np.where((ids >= 0) & (ids < self.size), ids, self.size),
            bounds,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, caching recent results to avoid re-encoding them."""
        piece_indices = (
            pc.index_in(self._known_pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        if len(self._known_pieces) > REMEMBERED_PIECES:
            self._known_pieces, self._known_ids = self._known_pieces.take(
                hits
            ), self._known_ids.take(hits)
            cache_indices[piece_indices[hits]] = np.arange(len(hits))
        else:
            cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        self._known_ids = pa.concat_arrays([self._known_ids, self._merge(new_pieces)])
        self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
        return self._known_ids.take(cache_indices)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(strings), PIECES_PER_CALL):
            batch = [strings[start : start + PIECES_PER_CALL]]
            ids += self.tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        # Encoding is lossless, so a piece and its last token end at the same byte offset.
        token_ends = lengths_to_bounds(self._byte_counts[ids])
        piece_ends = lengths_to_bounds(pc.binary_length(pieces).to_numpy())
        if token_ends[-1] != piece_ends[-1]:
            raise ValueError("The vocabulary has no token for some byte of a text.")
        return to_list_array(ids, np.searchsorted(token_ends, piece_ends))


def _split_at_word_boundaries(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace follows a visible character. No pre-tokenizer match crosses such a boundary."""
    data, text_bounds = concat_texts(values)
    codes = np.frombuffer(data, np.uint8)
    candidates = np.flatnonzero((codes[3:] == SPACE) | (codes[3:] == NEWLINE)) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    may_follow_whitespace = (
        (codes[candidates - 1] <= SPACE)
        | (codes[candidates - 2] == 0xC2)
        | (codes[candidates - 3] - 0xE1 < 3)
    )
    piece_bounds = np.sort(
        np.concatenate([candidates[~may_follow_whitespace], text_bounds]), kind="stable"
    )
    return to_binary_array(data, piece_bounds), np.searchsorted(
        piece_bounds, text_bounds
    )


def encode_texts(
    docs: DataFrame, tokenizer: ByteBpe, offsets: bool = False, decoded: bool = False
) -> DataFrame:
    """Return the `doc_id` and token `ids` of every row, including duplicates. Null or empty texts have no ids.

    `offsets` adds the tokens' character offsets as `starts` and `ends`. `decoded` adds the decoded
    bytes, so that a round trip can be checked in the same pass.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = tokenizer_bc.value.encode(batch["text"])
        columns = [batch["doc_id"], to_list_array(ids, bounds)]
        if offsets:
            columns += [
                to_list_array(positions, bounds)
                for positions in tokenizer_bc.value.offsets(ids, bounds)
            ]
        if decoded:
            columns.append(tokenizer_bc.value.decode(ids, bounds))
        return columns

    schema = "doc_id bigint, ids array<int>"
    schema += ", starts array<int>, ends array<int>" if offsets else ""
    schema += ", decoded binary" if decoded else ""
    return map_slices(
        select_texts(docs), encode_batch, schema, limit=ENCODING_SLICE_BYTES
    )


def decode_ids(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id`, the `decoded` bytes and their `text`.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. Characters
    truncated at either end, null ids and unknown ids become U+FFFD. A null `ids` array is treated as empty.
    """
    tokenizer_bc = broadcast_with_code(df.sparkSession, tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], tokenizer_bc.value.decode(
            *flatten_list_array(batch["ids"])
        )

    ids = F.transform("ids", lambda token: F.coalesce(token.cast("bigint"), F.lit(-1)))
    df = df.select(F.col("doc_id").cast("bigint"), ids.alias("ids"))
    decoded_df = map_slices(df, decode_batch, "doc_id bigint, decoded binary", by="ids")
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
