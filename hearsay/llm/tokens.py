"""Turning many texts into the ids of a `tokenizers` vocabulary at once."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa

from hearsay.llm.arrays import (
    binary_array,
    slice_by_size,
    flatten_values,
    sizes_to_offsets,
    concat_ranges,
)
from hearsay.llm.words import byte_class

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_MAX_BYTES_PER_CALL = 1 << 18
_CHUNKS_PER_STRING = 128
# The first bytes of all white space in UTF-8, ASCII control characters included.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file; by default the byte-level BPE in the folder `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text("utf-8")


def _splits_on_word_boundaries(settings: dict) -> bool:
    """Whether no token reaches across the space before a word, and each character of a token is one byte."""
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            added["rstrip"] or " " in added["content"]
            for added in settings["added_tokens"]
        )
    )


class Encoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, never truncated or padded.

    A byte-level vocabulary encodes each word regardless of its neighbours, so only the distinct words of
    a call are handed to it, which is several times faster. Other vocabularies get the whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, so the library must not start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_words = _splits_on_word_boundaries(settings)
        if self._by_words:
            added = {
                token["id"]: token["content"].encode()
                for token in settings["added_tokens"]
            }
            spellings = {
                number: token for token, number in settings["model"]["vocab"].items()
            } | added
            self._token_bytes = np.zeros(max(spellings) + 1, np.int32)
            self._token_bytes[list(spellings)] = list(map(len, spellings.values()))
            self._starts_word = ~byte_class(
                _WHITESPACE_LEAD_BYTES + bytes(content[0] for content in added.values())
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, laid end to end, and each text's offset in them."""
        if not self._by_words:
            return self._encode_each(texts)
        data, text_offsets = flatten_values(texts)
        is_cut = self._word_starts(data, text_offsets)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        chunks = binary_array(cuts, data).dictionary_encode()
        ids, offsets = self._encode_chunks(chunks.dictionary)
        numbers = chunks.indices.to_numpy()
        sizes = np.diff(offsets)[numbers]
        return (
            ids[concat_ranges(offsets[numbers], sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(cuts, text_offsets)],
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Marks each space that a word of the same text follows."""
        marks = np.zeros(len(data) + 1, bool)
        marks[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        marks[offsets[1:] - 1] = False
        return marks

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """`_encode_each` for short chunks, which are joined where that changes nothing, to save calls."""
        data, offsets = flatten_values(chunks)
        begins = ~self._word_starts(data, offsets)[offsets]
        begins[::_CHUNKS_PER_STRING] = True
        ids, _ = self._encode_each(
            binary_array(offsets[begins], data).cast(pa.string())
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, sizes = [np.empty(0, "<u4")], []
        for some in slice_by_size(
            np.diff(flatten_values(texts)[1]), _MAX_BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[some].to_pylist(), add_special_tokens=False
            )
            parts.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
                )
            )
            sizes.extend(map(len, encodings))
        return np.concatenate(parts), sizes_to_offsets(np.array(sizes, np.int64))
