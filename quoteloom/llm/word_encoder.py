"""Tokenize a block of texts within a task, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quoteloom.llm.blocks import PackedStrings
from quoteloom.llm.merges import ID_TYPE, BpeMerges

ENCODING_BLOCK_BYTES = 2 * 1024 * 1024

_MAX_PLAIN_WORD_LENGTH = 32
_WORDS_PER_CALL = 4096

# Tokenizer steps that can run word by word, and a probe text to verify that a given tokenizer's steps actually do.
_WORD_LOCAL_STEPS = {"NFC", "NFD", "Lowercase", "Replace", "Split", "ByteLevel"}
_PROBE_TEXT = "It's 12 345,6 naïve  Cafés - (a b) ... \n\n x\ty 's end.\nNew_line3 中 文 ! ?\r\n\u00a0 e-mail\n(so)\n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _step_types(step: dict | None) -> Iterator[str]:
    if step and step["type"] == "Sequence":
        for substep in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _step_types(substep)
    elif step:
        yield step["type"]


def _is_byte_level(config: dict) -> bool:
    """Return whether a tokenizer config is plain byte-level BPE with no added token that could be part of a word."""
    model = config["model"]
    steps = {*_step_types(config["normalizer"]), *_step_types(config["pre_tokenizer"])}
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            token["content"].strip().isalpha(),
        ]
    return (
        model["type"] == "BPE"
        and {"ByteLevel"} <= steps <= _WORD_LOCAL_STEPS
        and not any(unsupported)
    )


def _build_suffix_lookup(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table, indexed by two trailing UTF-8 bytes, of whether they could end one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        table[..., *character.encode()[-2:]] = True
    return table


class WordEncoder:
    """Encoder that reproduces a tokenizer file's ids exactly, without adding special tokens, truncating or padding.

    A byte-level tokenizer splits where whitespace begins, where letters end and after a single line break, so a
    text's ids are the concatenated ids of the resulting words. Words of plain letters use a vectorized BPE fast path;
    the few others fall back to the ``tokenizers`` library. Malformed UTF-8 is decoded as U+FFFD. The encoder is
    serialized with the tasks, so executors do not need the tokenizer file.

    Raises ``ValueError`` for unsupported tokenizers.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        error_message = f"The tokenizer in {path} is not byte-level BPE that encodes a text word by word."
        if not _is_byte_level(config):
            raise ValueError(error_message)
        self._merges = BpeMerges(config["model"])
        self._lowers = self._pieces("A") == self._pieces("a")
        self._keeps_space = self._pieces(" a") != self._pieces("a")

        letters = self._plain_letters()
        self._plain_word = f"^ ?[{letters}]+$"
        self._is_letter = _build_suffix_lookup(letters)
        self._may_be_space = _build_suffix_lookup(
            filter(str.isspace, map(chr, range(0x3001)))
        )
        reserved = "".join(token["content"] for token in config["added_tokens"])
        self._may_begin_word = np.array(
            [byte < 128 and chr(byte) not in letters + reserved for byte in range(256)]
        )

        probe = PackedStrings.of(pa.array([_PROBE_TEXT]))
        words = PackedStrings(probe.data, self.word_bounds(probe)).to_list()
        if [
            piece for word in words for piece in self._pieces(word.decode())
        ] != self._pieces(_PROBE_TEXT):
            raise ValueError(error_message)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _pieces(self, text: str) -> list[str]:
        normalized = (
            self.tokenizer.normalizer.normalize_str(text)
            if self.tokenizer.normalizer
            else text
        )
        return [
            piece
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _plain_letters(self) -> str:
        """Return the Latin, Greek and Cyrillic letters for which the fast path matches the library's output."""
        letters = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
        probes = pa.array([f" a{letter}{letter}a" for letter in letters])
        return "".join(
            compress(
                letters,
                pc.equal(
                    self._plain_ids(probes), self._library_ids(probes)
                ).to_pylist(),
            )
        )

    def word_bounds(self, texts: PackedStrings) -> np.ndarray:
        """Return each word's start offset and the last word's end offset. Text boundaries are always included."""
        candidates = np.flatnonzero(self._may_begin_word.take(texts.data))
        prev_bytes = tuple(
            texts.data.take(candidates - lag, mode="clip") for lag in (2, 1)
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_space, is_newline = (texts.data[candidates] == byte for byte in b" \n")
        is_boundary[candidates] = np.where(
            is_space | is_newline,
            ~self._may_be_space[prev_bytes],
            self._is_letter[prev_bytes],
        )
        line_starts = candidates[is_newline & is_boundary[candidates]] + 1
        is_boundary[line_starts] |= self._is_letter[
            0, texts.data.take(line_starts, mode="clip")
        ]
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def _plain_ids(self, words: pa.Array) -> pa.Array:
        words = words if self._keeps_space else pc.ascii_ltrim(words, " ")
        return self._merges.apply(
            PackedStrings.of(pc.utf8_lower(words) if self._lowers else words)
        ).to_arrow()

    def _library_ids(self, words: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in PackedStrings.of(
                    words.slice(start, _WORDS_PER_CALL)
                ).to_list()
            ]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * ID_TYPE.itemsize
            )
            encoded.append(
                PackedStrings(
                    np.array(encoding.ids, ID_TYPE).view(np.uint8), offsets
                ).to_arrow()
            )
        return pa.concat_arrays(encoded)

    def encode(self, texts: PackedStrings) -> PackedStrings:
        """Return the token ids of each text as little-endian 32-bit integers."""
        offsets = self.word_bounds(texts)
        words = PackedStrings(texts.data, offsets).to_arrow().dictionary_encode()
        unique_words = words.dictionary.view(pa.string())
        is_short = pc.binary_length(unique_words).to_numpy() <= _MAX_PLAIN_WORD_LENGTH
        is_plain = is_short & pc.match_substring_regex(
            unique_words, self._plain_word
        ).to_numpy(zero_copy_only=False)
        encoded = [
            self._library_ids(unique_words.filter(~is_plain)),
            self._plain_ids(unique_words.filter(is_plain)),
        ]
        encoded_idx = (
            np.where(
                is_plain, len(encoded[0]) + is_plain.cumsum(), (~is_plain).cumsum()
            )
            - 1
        )
        ids = PackedStrings.of(
            pa.concat_arrays(encoded).take(encoded_idx[words.indices.to_numpy()])
        )
        return PackedStrings(
            ids.data, ids.bounds[np.searchsorted(offsets, texts.bounds)]
        )
