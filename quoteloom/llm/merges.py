"""Vectorized byte-level byte-pair encoding (BPE) merges for batches of short words."""

from __future__ import annotations

import numpy as np
import pandas as pd

from quoteloom.llm.blocks import PackedStrings, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# The vocabulary maps these bytes to their own code points, and all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


class BpeMerges:
    """BPE merge rules, built from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        extra_code_points = iter(range(256, 512))
        byte_to_char = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        self._byte_ids = np.array([vocab[char] for char in byte_to_char])
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in byte_to_char]
        )
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in rules]
        ).T
        self._pairs = pd.Index(left << 32 | right)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or the number of rules if no rule matches."""
        ranks = self._pairs.get_indexer((left << 32 | right).ravel())
        return np.where(ranks < 0, len(self._pairs), ranks).reshape(left.shape)

    def apply(self, words: PackedStrings) -> PackedStrings:
        """Encode each word as token ids by merging its leftmost lowest-ranked pair until no rule applies.

        Words of equal length are processed as one matrix. Each merge shortens them by one token, which moves them into
        the batch for the next length. Every row ends in the sentinel -1, which never merges.
        """
        lengths, finished = np.diff(words.bounds), []
        max_length = lengths.max(initial=0)
        word_indices = np.empty(0, int)
        ids = np.empty((0, max_length + 1), int)
        ranks = np.empty((0, max_length + 1), int)
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            word_bytes = words.data[words.bounds[new_indices, None] + np.arange(length)]
            end_columns = self._last_byte_ids[word_bytes[:, -1]], np.full(
                len(new_indices), -1
            )
            new_ids = np.column_stack(
                [self._byte_ids[word_bytes[:, :-1]], *end_columns]
            )
            word_indices = np.append(word_indices, new_indices)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(word_indices)), merge_pos]
            can_merge = min_rank < len(self._pairs)
            finished.append((word_indices[~can_merge], ids[~can_merge, :-1]))
            keep_mask = can_merge[:, None] & (
                np.arange(length + 1) != merge_pos[:, None]
            )
            word_indices = word_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            ids = ids[keep_mask].reshape(-1, length)
            ranks = ranks[keep_mask].reshape(-1, length)
            rows = np.arange(len(word_indices))
            ids[rows, merge_pos] = self._merged[min_rank[can_merge]]
            for pos in (merge_pos - 1, merge_pos):
                ranks[rows, pos] = self._ranks(ids[rows, pos], ids[rows, pos + 1])

        for word_indices, ids in finished:
            lengths[word_indices] = ids.shape[1]
        offsets = lengths_to_offsets(lengths)
        flat_ids = np.empty(lengths.sum(), ID_TYPE)
        for word_indices, ids in finished:
            flat_ids[offsets[word_indices, None] + np.arange(ids.shape[1])] = ids
        return PackedStrings(flat_ids.view(np.uint8), offsets * ID_TYPE.itemsize)
