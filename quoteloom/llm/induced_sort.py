"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

from __future__ import annotations

import numpy as np

from quoteloom.llm.blocks import find_group_starts, expand_ranges

_EMPTY = -1
_MIN_SWEEP_SIZE = 128


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, those smaller than the next. The last is L-type: it is larger than the empty suffix."""
    run_starts = find_group_starts(text)
    return np.repeat(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], False),
        np.diff(run_starts, append=len(text)),
    )


def _append_to_buckets(
    suffixes: np.ndarray,
    buckets: np.ndarray,
    next_slot: np.ndarray,
    suffix_array: np.ndarray,
) -> None:
    """Append suffixes to their buckets in place, preserving order. ``next_slot`` is each bucket's next free index."""
    sort_order = np.argsort(buckets, kind="stable")
    buckets = buckets[sort_order]
    starts = find_group_starts(buckets)
    unique_buckets = buckets[starts]
    counts = np.diff(starts, append=len(buckets))
    suffix_array[
        np.arange(len(buckets)) + np.repeat(next_slot[unique_buckets] - starts, counts)
    ] = suffixes[sort_order]
    next_slot[unique_buckets] += counts


def _induce(
    suffix_array: np.ndarray, prev_bucket: np.ndarray, next_slot: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, appending each suffix's predecessor to ``prev_bucket[suffix]`` unless that is -1.

    All entries before the first empty slot are final, so they are processed as one vectorized batch. When batches
    are small, as in runs of a single symbol, the scan falls back to a scalar loop.
    """
    suffix_view = memoryview(suffix_array)
    prev_bucket_view = memoryview(prev_bucket)
    next_slot_view = memoryview(next_slot)
    pos, batch_size = 0, _MIN_SWEEP_SIZE
    while pos < len(suffix_array):
        batch = suffix_array[pos : pos + 4 * batch_size]
        if batch[first_empty := batch.argmin()] == _EMPTY:
            batch = batch[:first_empty]
        if len(batch) >= _MIN_SWEEP_SIZE:
            buckets = prev_bucket.take(batch)
            valid_indices = np.flatnonzero(buckets >= 0)
            _append_to_buckets(
                batch.take(valid_indices) - 1,
                buckets.take(valid_indices),
                next_slot,
                suffix_array,
            )
        else:
            for suffix in suffix_view[pos : pos + _MIN_SWEEP_SIZE]:
                if (bucket := prev_bucket_view[suffix]) >= 0:
                    suffix_view[next_slot_view[bucket]] = suffix - 1
                    next_slot_view[bucket] += 1
        batch_size = max(len(batch), _MIN_SWEEP_SIZE)
        pos += batch_size


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the leftmost S-type (LMS) suffixes: L-type first, then S-type."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    s_sizes = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    s_slots = expand_ranges(bucket_ends - s_sizes, s_sizes)

    # Suffix 0 has no predecessor, so it is a safe placeholder that stops unfilled S slots blocking the first scan.
    suffix_array = np.full(len(text), _EMPTY, np.int32)
    suffix_array[s_slots] = 0
    _append_to_buckets(
        lms_suffixes, text[lms_suffixes], bucket_ends - s_sizes, suffix_array
    )
    bucket_heads = bucket_ends - bucket_sizes
    _append_to_buckets(np.array([len(text) - 1]), text[-1:], bucket_heads, suffix_array)
    _induce(
        suffix_array, np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1), bucket_heads
    )

    suffix_array[s_slots] = _EMPTY
    reversed_suffixes = suffix_array[::-1].copy()
    _induce(
        reversed_suffixes,
        np.insert(np.where(is_s_type, text, -1)[:-1], 0, -1),
        len(text) - bucket_ends,
    )
    return reversed_suffixes[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to sorted substrings, so that equal substrings share a rank."""
    text = np.append(text, -1)
    equals_prev = np.append(False, lengths[1:] == lengths[:-1])
    candidates = np.flatnonzero(equals_prev)
    positions = expand_ranges(starts[candidates], lengths[candidates])
    substring_ids = np.repeat(candidates, lengths[candidates])
    equals_prev[
        substring_ids[
            text[positions]
            != text[
                positions
                + np.repeat(
                    starts[candidates - 1] - starts[candidates], lengths[candidates]
                )
            ]
        ]
    ] = False
    return np.cumsum(~equals_prev, dtype=np.int32) - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. ``text`` must hold small non-negative values of a signed dtype."""
    if len(text) < 2:
        return np.zeros(len(text), np.int32)
    is_s_type = _s_type_mask(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_suffixes = np.flatnonzero(is_lms)
    if len(lms_suffixes) > 1:
        initial_order = _induced_sort(text, is_s_type, lms_suffixes)
        lms_order = (
            np.cumsum(is_lms, dtype=np.int32)[initial_order[is_lms[initial_order]]] - 1
        )
        ranks = _rank_substrings(
            text,
            lms_suffixes[lms_order],
            np.diff(lms_suffixes, append=len(text))[lms_order] + 1,
        )
        if ranks[-1] + 1 < len(lms_suffixes):
            reduced_text = np.empty(
                len(lms_suffixes), np.int16 if ranks[-1] < 2**15 else np.int32
            )
            reduced_text[lms_order] = ranks
            lms_order = build_suffix_array(reduced_text)
        lms_suffixes = lms_suffixes[lms_order]
    return _induced_sort(text, is_s_type, lms_suffixes)


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``suffix_array`` and their longest common prefix (LCP) length, in text order.

    Only irreducible LCP values are computed by comparison; every other is the previous value minus one (Kärkkäinen,
    Manzini and Puglisi, 2009). The predecessor of the smallest suffix is the empty suffix.
    """
    positions = np.arange(len(text), dtype=np.int32)
    padded = np.append(text, text.dtype.type(-1))
    predecessors = np.empty_like(positions)
    predecessors[suffix_array] = np.append(len(text), suffix_array[:-1])
    is_reducible = np.append(
        False,
        (text[:-1] == padded[predecessors[1:] - 1])
        & (predecessors[1:] == predecessors[:-1] + 1),
    )

    match_end = positions.copy()
    active = np.flatnonzero(~is_reducible)
    suffix_pos = active
    predecessor_pos = predecessors[active]
    while (
        matches := np.flatnonzero(
            padded.take(suffix_pos) == padded.take(predecessor_pos)
        )
    ).size:
        active = active.take(matches)
        suffix_pos = suffix_pos.take(matches) + 1
        predecessor_pos = predecessor_pos.take(matches) + 1
        match_end[active] = suffix_pos
    return predecessors, np.maximum.accumulate(match_end) - positions
