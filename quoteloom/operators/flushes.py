"""Replay a message log to rebuild the bars produced by a collector with time-based flushing.

Each connection's flush clock starts at its first message. The first message to arrive at least one interval later
is included in the current flush, closes it and resets the clock, so every flush depends on the previous one. To avoid
processing a skewed connection in a single task, its messages are split into blocks. Each block computes its state
transition for every possible entry clock, and these compact transitions are then chained.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.bars import aggregate_second_bars
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.operators.ordered import (
    BLOCK,
    UNCUT,
    preceding_window,
    find_block_boundaries,
)
from quoteloom.operators.trades import FLUSH_SECONDS, judge_messages, explode_trades
from quoteloom.sources.symbols import Symbols

_BLOCK_KEY = ["connection_id", BLOCK]
_ENTRY_STATE_COLUMNS = ("entry_clock", "flushes_before", "flushes_in_all")


def _sort_by_arrival(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the block in arrival order and its running maximum receive time. Only a new maximum can close a flush."""
    block = block.sort_by("msg_seq")
    return block, np.maximum.accumulate(block["received_us"].to_numpy())


def _build_keyed_table(
    group: pa.Table, keys: list[str], **values: np.ndarray
) -> pa.Table:
    n_rows = len(next(iter(values.values())))
    return pa.table(
        {**{key: pa.repeat(group[key][0], n_rows) for key in keys}, **values}
    )


def _find_chain_ends(next_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last in-bounds index reachable from each index and the number of steps to it, by pointer jumping."""
    has_next = next_idx < len(next_idx)
    last = np.where(has_next, next_idx, np.arange(len(next_idx)))
    steps = has_next.astype(np.int64)
    while (last != last[last]).any():
        last, steps = last[last], steps + steps[last]
    return last, steps


def _compute_block_transitions(block: pa.Table, interval_us: int) -> pa.Table:
    """Compute the number of closed flushes and the exit clock for each possible ``first_close`` time in a block."""
    times = np.unique(_sort_by_arrival(block)[1])
    latest_before = block["latest_before"][0].as_py()
    max_entry_clock = times[0] if latest_before is None else latest_before
    n_candidates = min(
        np.searchsorted(times, max_entry_clock + interval_us) + 1, len(times)
    )
    last, steps = (
        values[:n_candidates]
        for values in _find_chain_ends(np.searchsorted(times, times + interval_us))
    )
    # Adjacent candidates quickly converge to the same outcome, so keep only the last of each run.
    run_ends = np.flatnonzero(
        np.append((np.diff(last) != 0) | (np.diff(steps) != 0), True)
    )
    return _build_keyed_table(
        block,
        _BLOCK_KEY,
        first_close=times[run_ends],
        closes=steps[run_ends] + 1,
        exit_clock=times[last[run_ends]],
        first_time=np.full(len(run_ends), times[0]),
    )


def _propagate_entry_states(transitions: pa.Table, interval_us: int) -> pa.Table:
    """Apply one connection's transitions in block order to compute each block's entry state."""
    transitions = transitions.sort_by(
        [(BLOCK, "ascending"), ("first_close", "ascending")]
    )
    first_close, closes, exit_clock = (
        transitions[name].to_numpy() for name in ("first_close", "closes", "exit_clock")
    )
    blocks, starts = np.unique(transitions[BLOCK].to_numpy(), return_index=True)
    clock = transitions["first_time"][0].as_py()
    n_flushes = 0
    entry_states = []
    for start, end in zip(starts, [*starts[1:], len(transitions)]):
        entry_states.append((clock, n_flushes))
        transition_idx = start + np.searchsorted(
            first_close[start:end], clock + interval_us
        )
        if transition_idx < end:
            clock = exit_clock[transition_idx]
            n_flushes = n_flushes + closes[transition_idx]
    clocks, flushes_before = np.array(entry_states, np.int64).T
    state = dict(
        zip(
            _ENTRY_STATE_COLUMNS,
            (clocks, flushes_before, np.full(len(blocks), n_flushes, np.int64)),
        )
    )
    return _build_keyed_table(
        transitions, ["connection_id"], **{BLOCK: blocks}, **state
    )


def _compute_entry_states(arrivals: DataFrame, interval_us: int) -> DataFrame:
    """Compute the entry state for each block of a split connection. Returns at most ``2 * MAX_CUTS`` rows."""
    latest = arrivals.groupBy(*_BLOCK_KEY).agg(F.max("received_us").alias("latest"))
    latest_before = F.max("latest").over(preceding_window(["connection_id"], [BLOCK]))
    key_schema = f"connection_id long, {BLOCK} int"
    return (
        arrivals.join(
            F.broadcast(
                latest.select(*_BLOCK_KEY, latest_before.alias("latest_before"))
            ),
            _BLOCK_KEY,
        )
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(
            lambda block: _compute_block_transitions(block, interval_us),
            f"{key_schema}, first_close long, closes long, exit_clock long, first_time long",
        )
        .groupBy("connection_id")
        .applyInArrow(
            lambda transitions: _propagate_entry_states(transitions, interval_us),
            f"{key_schema}, {', '.join(f'{name} long' for name in _ENTRY_STATE_COLUMNS)}",
        )
    )


def _number_flushes(block: pa.Table, interval_us: int) -> pa.Table:
    """Add ``push_count`` and ``flushed`` to a block. A null entry state means the block is an entire connection."""
    block, running_max = _sort_by_arrival(block)
    clock, flushes_before, total_flushes = (
        block[name][0].as_py() for name in _ENTRY_STATE_COLUMNS
    )
    next_idx = np.searchsorted(running_max, running_max + interval_us).tolist()
    closing_rows = []
    row = int(
        np.searchsorted(
            running_max, (running_max[0] if clock is None else clock) + interval_us
        )
    )
    while row < len(next_idx):
        closing_rows.append(row)
        row = next_idx[row]
    msg_seq = block["msg_seq"].to_numpy()
    push_count = np.searchsorted(msg_seq[closing_rows], msg_seq) + (flushes_before or 0)
    flushed = push_count < (
        len(closing_rows) if total_flushes is None else total_flushes
    )
    numbered = block.drop_columns(list(_ENTRY_STATE_COLUMNS)).append_column(
        "push_count", pa.array(push_count)
    )
    return numbered.append_column("flushed", pa.array(flushed))


def replay_flushes(
    messages: DataFrame, symbols: Symbols, flush_seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Rebuild the one-second bars for each connection and flush.

    ``push_count`` is the zero-based flush index within a connection, counting empty flushes. ``flushed`` is false
    for a final flush that no message closed; those bars would have been lost on disconnect.
    """
    if flush_seconds <= 0:
        raise ValueError("flush_seconds must be positive")
    interval_us = flush_seconds * 1_000_000
    received_us = F.unix_micros("received_at").alias("received_us")
    arrivals = messages.select("connection_id", "msg_seq", received_us)
    boundaries = find_block_boundaries(arrivals, ["connection_id"], ["msg_seq"])

    trade_columns = ["list_index", "company", "seconds_timestamp", "price", "volume"]
    exploded = explode_trades(
        judge_messages(deduplicate_by_id(messages, "msg_seq")), keep_empty=True
    )
    trades = exploded.select("connection_id", "msg_seq", received_us, *trade_columns)
    if boundaries is None:
        trades = trades.withColumns(
            {
                BLOCK: F.lit(UNCUT),
                **dict.fromkeys(_ENTRY_STATE_COLUMNS, F.lit(None).cast("long")),
            }
        )
    else:
        entry_states = _compute_entry_states(
            boundaries.with_block(
                deduplicate_by_id(arrivals.where(boundaries.is_cut), "msg_seq")
            ),
            interval_us,
        )
        trades = boundaries.with_block(trades).join(
            F.broadcast(entry_states), _BLOCK_KEY, "left"
        )

    schema = (
        trades.drop(*_ENTRY_STATE_COLUMNS)
        .schema.toNullable()
        .add("push_count", "long")
        .add("flushed", "boolean")
    )
    numbered = trades.groupBy(*_BLOCK_KEY).applyInArrow(
        lambda block: _number_flushes(block, interval_us), schema
    )
    bars = aggregate_second_bars(
        symbols.keep(numbered), "connection_id", "push_count", "flushed"
    )
    return bars.select(
        "connection_id",
        "push_count",
        "company",
        "seconds_timestamp",
        "price",
        "volume",
        "flushed",
    )
