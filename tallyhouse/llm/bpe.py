"""Byte-level BPE encoding and decoding, using SentencePiece to apply the merges.

A vocabulary of ranked byte strings is serialized as a SentencePiece BPE model: each byte maps
to one character, a piece's score is its negative rank, and normalization is off. SentencePiece
then merges the lowest-rank adjacent pair first, the leftmost on a tie, which matches
byte-level BPE. No training or shuffle is needed; the vocabulary is shipped with each task.

The operators are column expressions, so extra columns, duplicate rows and empty tables need no
special handling. Null texts and null id lists are treated as empty. Texts are never truncated.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import filterfalse
from pathlib import Path

import numpy as np
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.documents import map_slices, encode_utf8

# Pre-tokenization pattern: contractions, then runs of letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. Tiktoken splits them like unassigned code points.
_NEWER_UNICODE_CHARACTERS = re.compile(
    "[՘֋֌࢏౜೜₏₝-₟꟎꟏꟒꟔꟝꟢"
    "꟱꭬꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff]"
)

PACKED_ID = np.dtype("<u4")

# Byte b maps to the character U+0100 + b. None of these is special to SentencePiece.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
_MAX_CACHED_PRE_TOKENS = 300_000
_MAX_CACHED_CHARACTERS = 8_000_000


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer without special tokens. A token's id is its rank."""

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if max(self.ranks.values()) > 2**24:
            raise ValueError("ranks above 2**24 cannot be told apart as 32-bit scores")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, split_pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Load a tokenizer from a driver-local file with one base64 token and rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""

        def make_encoder():
            codec = _Codec(self)
            return lambda texts: [_unpack_ids(ids) for ids in codec.encode(texts)]

        return map_slices(make_encoder, "array<int>", encode_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, returning null if any id is null or out of vocabulary."""

        def make_decoder():
            codec = _Codec(self)
            return lambda id_lists: [codec.decode(id_list) for id_list in id_lists]

        return map_slices(
            make_decoder, "binary", F.coalesce(ids, F.array().cast("array<int>"))
        )

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode text in one Python UDF, returning ``token_ids`` and ``decoded`` bytes.

        If ``packed`` is true, the ids are binary, as little-endian unsigned 32-bit integers.
        """

        def make_mapper():
            codec = _Codec(self)

            def build_result(packed_ids: bytes) -> tuple:
                ids = _unpack_ids(packed_ids)
                return packed_ids if packed else ids, codec.decode(ids.tolist())

            return lambda texts: [
                build_result(packed_ids) for packed_ids in codec.encode(texts)
            ]

        ids_type = "binary" if packed else "array<int>"
        return map_slices(
            make_mapper,
            f"struct<token_ids: {ids_type}, decoded: binary>",
            encode_utf8(text),
        )


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize the vocabulary as a ``ModelProto``: its pieces in order, followed by ``<unk>``."""
    pieces = [
        _encode_message_field(
            1,
            _encode_message_field(1, _bytes_to_piece(token).encode())
            + _encode_float_field(2, -rank),
        )
        for token, rank in ranks.items()
    ]
    unknown_type = _encode_integer_field(3, 2)
    bpe_type = _encode_integer_field(3, 2)
    unknown_piece = _encode_message_field(
        1, _encode_message_field(1, b"<unk>") + unknown_type
    )
    # Disable fields 3 to 5, which would add a leading space, collapse spaces and escape them.
    normalizer_spec = (
        _encode_message_field(1, b"identity")
        + _encode_integer_field(3, 0)
        + _encode_integer_field(4, 0)
        + _encode_integer_field(5, 0)
    )
    return b"".join(
        [
            *pieces,
            unknown_piece,
            _encode_message_field(2, bpe_type),
            _encode_message_field(3, normalizer_spec),
        ]
    )


class _Codec:
    """A per-task SentencePiece processor with a bounded cache of encoded pre-tokens."""

    def __init__(self, tokenizer: ByteBpe):
        self._ranks = {token: rank for token, rank in tokenizer.ranks.items() if token}
        self._rank_of_piece = list(self._ranks.values())
        self._pattern = regex.compile(tokenizer.split_pattern)
        model = build_sentencepiece_model(self._ranks)
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(len(self._ranks))))
        self._tokens = dict(
            zip(self._rank_of_piece, map(_piece_to_bytes, pieces), strict=True)
        )
        self._known: dict[str, bytes] = {}
        self._known_characters = 0

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as packed token ids, replacing invalid UTF-8 with U+FFFD."""
        if (
            len(self._known) > _MAX_CACHED_PRE_TOKENS
            or self._known_characters > _MAX_CACHED_CHARACTERS
        ):
            self._known, self._known_characters = {}, 0
        split_texts, pre_tokens = self._split(
            [text.decode(errors="replace") for text in texts]
        )
        self._merge(list(pre_tokens.difference(self._known)))
        return [b"".join(map(self._known.__getitem__, split)) for split in split_texts]

    def decode(self, ids: Sequence[int]) -> bytes | None:
        try:
            return b"".join(map(self._tokens.__getitem__, ids))
        except KeyError:
            return None

    def _split(self, texts: Sequence[str]) -> tuple[list[list[str]], set[str]]:
        """Return each text's pre-tokens and the distinct set, using Unicode 16 categories."""

        def split_with_unicode_mask(text: str) -> list[str]:
            matches = self._pattern.finditer(_NEWER_UNICODE_CHARACTERS.sub("￿", text))
            return [text[match.start() : match.end()] for match in matches]

        split_texts = list(map(self._pattern.findall, texts))
        pre_tokens = set().union(*split_texts)
        if _NEWER_UNICODE_CHARACTERS.search(
            "".join(filterfalse(str.isascii, pre_tokens))
        ):
            split_texts = list(map(split_with_unicode_mask, texts))
            pre_tokens = set().union(*split_texts)
        return split_texts, pre_tokens

    def _merge(self, pre_tokens: list[str]) -> None:
        raw = [pre_token.encode() for pre_token in pre_tokens]
        merged = self._processor.encode(
            [_bytes_to_piece(token) for token in raw], num_threads=1
        )
        for pre_token, token, pieces in zip(pre_tokens, raw, merged, strict=True):
            # A pre-token in the vocabulary is a single token, even if no merges produce it.
            rank = self._ranks.get(token)
            ids = (
                [self._rank_of_piece[piece] for piece in pieces]
                if rank is None
                else [rank]
            )
            self._known[pre_token] = struct.pack(f"<{len(ids)}I", *ids)
        self._known_characters += sum(map(len, pre_tokens))


def _unpack_ids(packed_ids: bytes) -> np.ndarray:
    return np.frombuffer(packed_ids, PACKED_ID).astype(np.int32)


def _bytes_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _piece_to_bytes(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_integer_field(field: int, value: int) -> bytes:
    return _encode_varint(field << 3) + _encode_varint(value)


def _encode_message_field(field: int, payload: bytes) -> bytes:
    return _encode_varint(field << 3 | 2) + _encode_varint(len(payload)) + payload


def _encode_float_field(field: int, value: float) -> bytes:
    return _encode_varint(field << 3 | 5) + struct.pack("<f", value)
