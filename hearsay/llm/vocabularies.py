"""A common interface to byte-level BPE and SentencePiece tokenizers that also exposes each token's bytes.

Both encode text with a leading space, which SentencePiece normally adds itself. Special token strings
are treated as plain text.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearsay.llm.arrays import (
    binary_array,
    flatten_values,
    sizes_to_offsets,
    concat_ranges,
)
from hearsay.llm.tokens import Encoder

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"


class Vocabulary(ABC):
    # The bytes of each token, indexed by token id.
    spellings: pa.LargeBinaryArray

    @abstractmethod
    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets of non-empty texts prefixed with a space."""


class ByteLevel(Vocabulary):
    """A byte-level BPE from the `tokenizers` library, whose vocabulary maps each byte to a printable character."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._encoder = Encoder(json.dumps(config))
        unprintable = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        vocab_items = config["model"]["vocab"].items()
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in vocab_items
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encoder.encode(prefixed_texts)


class SentencePiece(Vocabulary):
    """A SentencePiece model. Words are deduplicated before encoding if no piece spans a word and the next space."""

    def __init__(self, model_proto: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self.spellings = pa.array(
            [self._spelling(*id_and_piece) for id_and_piece in enumerate(pieces)],
            pa.large_binary(),
        )
        self._by_words = not any(
            map(re.compile(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}").search, pieces)
        )

    def _spelling(self, token_id: int, piece: str) -> bytes:
        if piece.startswith("<0x") and self._processor.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARKER, " ").encode()

    def encode(self, prefixed_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_values(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
            # Keep a trailing space with its word, because the model adds no prefix space to an empty string.
            is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(boundaries, data).dictionary_encode()
        unprefixed_chunks = pc.binary_replace_slice(chunks.dictionary, 0, 1, b"")
        encoded = self._processor.encode(
            unprefixed_chunks.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
        indices = chunks.indices.to_numpy()
        sizes = np.diff(offsets)[indices]
        return (
            ids[concat_ranges(offsets[indices], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)],
        )


@dataclass(frozen=True)
class VocabularyFile:
    """The contents of a tokenizer file, broadcast to tasks so that executors need no local copy."""

    family: type[Vocabulary]
    content: bytes

    @classmethod
    def read(cls, path: str | None, default_name: str) -> VocabularyFile:
        """Read `path`, or `default_name` in `TOKENIZER_DIR`, as byte-level BPE if `.json`, else as SentencePiece."""
        file_path = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
        return cls(
            ByteLevel if file_path.suffix == ".json" else SentencePiece,
            file_path.read_bytes(),
        )

    def load(self) -> Vocabulary:
        return self.family(self.content)
