"""Detect record boundaries in CSV files that are split into blocks and read in parallel.

A line starts either outside or inside a quoted value, and for each start state its text alone determines
the end state. Because these transitions compose, the first pass can summarize each block for both start
states without knowing which one applies. Chaining the summaries gives each block's actual start state and
the number of preceding records. In the second pass, each task assembles the records of its own block.

The functions in this module receive a block's lines in order, as Arrow batches with these columns:
``block``, a numeric block ID; ``is_blank``; and ``opens`` and ``stays_open``, which indicate whether the line
ends inside a quoted value when it starts outside or inside one, respectively.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SUMMARY_SCHEMA = "file string, start long, block long, ends_inside array<boolean>, n_records array<long>"
FRAGMENT_SCHEMA = (
    "line_no long, start long, text string, spans_lines boolean, is_whole boolean"
)


class BlockState(NamedTuple):
    """A block's file offset, its start and end quote states, and the number of preceding records."""

    start: int
    begins_inside: bool
    ends_inside: bool
    n_before: int


def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's end state and the number of records starting in it, for both start states (unquoted, quoted).

    The batches must also include the block's ``file`` and ``start`` columns.
    """
    for _, block_batches in _group_by_block(batches):
        states = [False, True]
        n_records = [0, 0]
        block_metadata = None
        for lines in block_batches:
            has_header = block_metadata is None and lines["start"][0].as_py() == 0
            block_metadata = lines.select(["file", "start", "block"])[:1]
            for i, in_quotes in enumerate(states):
                line_states = compute_line_quote_states(lines, in_quotes)
                states[i] = bool(line_states[-1])
                n_records[i] += int(
                    _record_start_mask(lines, line_states, has_header).sum()
                )
        yield block_metadata.append_column(
            "ends_inside", pa.array([states])
        ).append_column("n_records", pa.array([n_records]))


def resolve_block_states(summaries: pa.Table) -> dict[int, BlockState]:
    """Return the state of each block by block ID. Record counts accumulate across files in path order."""
    block_states, record_offset = {}, 0
    sorted_summaries = summaries.sort_by(
        [("file", "ascending"), ("start", "ascending")]
    ).to_pylist()
    for file, blocks in groupby(sorted_summaries, lambda block: block["file"]):
        in_quotes = False
        for block in blocks:
            ends_in_quotes = block["ends_inside"][in_quotes]
            block_states[block["block"]] = BlockState(
                block["start"], in_quotes, ends_in_quotes, record_offset
            )
            in_quotes, record_offset = (
                ends_in_quotes,
                record_offset + block["n_records"][in_quotes],
            )
        if in_quotes:
            raise ValueError(f"{file} has an unclosed quote in record {record_offset}")
    return block_states


def record_pieces(
    batches: Iterable[pa.RecordBatch], entries: Mapping[int, tuple], header: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines' ``text`` into records. A record that spans blocks yields one fragment per block."""
    for block, block_batches in _group_by_block(batches):
        if block not in entries:
            raise ValueError(
                "the CSV files, or the settings that split them, have changed since they were opened"
            )
        start, in_quotes, _, record_offset = entries[block]
        has_header = start == 0
        for lines in _rebatch_at_record_boundaries(block_batches, in_quotes):
            if has_header and _normalize_header(
                lines["text"][0].as_py()
            ) != _normalize_header(header):
                raise ValueError(f"a file has another header: {lines['text'][0]}")
            line_states = compute_line_quote_states(lines, in_quotes)
            is_record_start = _record_start_mask(lines, line_states, has_header)
            fragment_starts = np.flatnonzero(np.append(True, ~line_states[1:-1]))
            offsets = np.append(fragment_starts, len(lines))
            fragment_lines = pa.ListArray.from_arrays(
                offsets.astype(np.int32), lines["text"].cast(pa.string())
            )
            fragments = {
                "line_no": record_offset + is_record_start.cumsum()[fragment_starts],
                "start": np.full(len(fragment_starts), start),
                "text": pc.binary_join(fragment_lines, "\n"),
                "spans_lines": np.diff(offsets) > 1,
                "is_whole": ~line_states[fragment_starts] & ~line_states[offsets[1:]],
            }
            yield pa.record_batch(fragments).filter(
                is_record_start[fragment_starts] | line_states[fragment_starts]
            )
            in_quotes = bool(line_states[-1])
            has_header = False
            record_offset = record_offset + int(is_record_start.sum())


def compute_line_quote_states(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line starts inside a quoted value, followed by whether the last line ends inside one.

    Each line either resets the state to a fixed value, toggles it, or leaves it unchanged. The current state
    is therefore the value from the most recent reset, flipped once for each toggle since then.
    """
    opens, stays_open = (
        np.append(in_quotes, _boolean_column(lines, name))
        for name in ("opens", "stays_open")
    )
    last_reset_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    n_toggles = np.cumsum(opens & ~stays_open)
    return opens[last_reset_index] ^ (
        (n_toggles - n_toggles[last_reset_index]) % 2 == 1
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    def split_at_block_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            offsets = [
                0,
                *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1,
                len(block_ids),
            ]
            yield from (
                batch[start:end] for start, end in pairwise(offsets) if start < end
            )

    return groupby(split_at_block_boundaries(), lambda lines: lines["block"][0].as_py())


def _rebatch_at_record_boundaries(
    block_batches: Iterable[pa.RecordBatch], in_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Rebatch the lines so that only the last batch can end inside a quoted value."""
    pending = []
    for lines in block_batches:
        ends_in_quotes = compute_line_quote_states(lines, in_quotes)[1:]
        in_quotes = bool(ends_in_quotes[-1])
        split_index = np.flatnonzero(~ends_in_quotes).max(initial=-1) + 1
        if split_index:
            yield (
                pa.concat_batches([*pending, lines[:split_index]])
                if pending
                else lines[:split_index]
            )
            pending = []
        if in_quotes:
            pending.append(lines[split_index:])
    if pending:
        yield pa.concat_batches(pending)


def _record_start_mask(
    lines: pa.RecordBatch, line_states: np.ndarray, has_header: bool
) -> np.ndarray:
    is_record_start = ~line_states[:-1] & ~_boolean_column(lines, "is_blank")
    is_record_start[0] &= not has_header
    return is_record_start


def _boolean_column(lines: pa.RecordBatch, name: str) -> np.ndarray:
    return lines[name].to_numpy(zero_copy_only=False)


def _normalize_header(header: str) -> str:
    return header.replace('"', "").removesuffix("\r").lower()
