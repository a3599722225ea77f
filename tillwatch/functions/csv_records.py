"""Detect CSV record boundaries in Spark tasks that each see only one split of a file.

Two flags indicate whether a line ends inside quotes: `opens` applies if it starts outside quotes,
and `stays_open` if it starts inside. Lines arrive in order, tagged with their `file` and `split`.
"""

import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FileSplit = tuple[str, int]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, pa.RecordBatch]]:
    for batch in batches:
        ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in ("file", "split"))
        )
        for start, end in zip([0, *ends], ends, strict=False):
            yield (batch["file"][start].as_py(), batch["split"][start].as_py()), batch[
                start:end
            ]


def _track_quote_state(
    lines: pa.RecordBatch, in_quotes: bool
) -> tuple[np.ndarray, ...]:
    """Return masks of the lines that start inside quotes, end inside quotes and start a record."""
    opens, stays_open, is_blank = (
        lines[name].to_numpy(zero_copy_only=False)
        for name in ("opens", "stays_open", "is_blank")
    )
    # Each line sets, toggles or preserves the quote state.
    toggled = np.logical_xor.accumulate(opens & ~stays_open)
    last_set = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    ends_inside = (
        np.where(last_set >= 0, (opens ^ toggled)[last_set], in_quotes) ^ toggled
    )
    starts_inside = np.concatenate([[in_quotes], ends_inside[:-1]])
    return starts_inside, ends_inside, ~starts_inside & ~is_blank


def split_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and record count for both possible initial states."""
    outcomes = {}
    for split, lines in _group_by_split(batches):
        for starts_inside in (False, True):
            in_quotes, record_count = outcomes.get(
                (*split, starts_inside), (starts_inside, 0)
            )
            _, ends_inside, starts_record = _track_quote_state(lines, in_quotes)
            outcomes[*split, starts_inside] = bool(ends_inside[-1]), record_count + int(
                starts_record.sum()
            )
    names = ["file", "split", "starts_inside", "ends_inside", "records"]
    for key, outcome in outcomes.items():
        yield pa.record_batch([[value] for value in (*key, *outcome)], names=names)


def number_lines(
    batches: Iterator[pa.RecordBatch],
    entries: Mapping[FileSplit, tuple[bool, int, int]],
) -> Iterator[pa.RecordBatch]:
    """Assign each line its record's `row_seq` and drop blank lines between records.

    `entries` maps each split to its initial quote state, the number of preceding records in its
    file (including the header), and the number of payments in earlier files.
    """
    current_split = None
    for split, lines in _group_by_split(batches):
        if split != current_split:
            current_split, line_offset, (in_quotes, record_count, seq_offset) = (
                split,
                0,
                entries[split],
            )
        starts_inside, ends_inside, starts_record = _track_quote_state(lines, in_quotes)
        record_numbers = record_count + np.cumsum(starts_record)
        columns = {
            "row_seq": seq_offset + record_numbers - 1,
            "header_of": pc.if_else(record_numbers == 1, split[0], None),
            "is_whole": ~starts_inside & ~ends_inside,
            "split": lines["split"],
            "place": np.arange(line_offset, line_offset + len(lines)),
            "text": lines["text"],
        }
        yield pa.record_batch(columns).filter(starts_inside | starts_record)
        in_quotes = ends_inside[-1]
        record_count = record_numbers[-1]
        line_offset = line_offset + len(lines)
