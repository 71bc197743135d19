"""Counts of hashes kept in two rows of cells: never too low, too high only when other hashes share both cells.

Every task counts its own hashes and hands on the numbers of the cells it touched. The parts are added up cell
by cell, and what goes back to the tasks is one bit a cell: whether its count reached two. Counts stop at two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 20
PART_SCHEMA = "block int, cells binary"
_MERGE_AT = 1 << 22


def row_width(expected: int, most: int = 1 << 29) -> int:
    """Cells of one row for so many hashes: eight each, a power of two, at most ``most``.

    Two rows of ``most`` cells are ``most / 4`` bytes to broadcast. With more
    hashes than that serves, more of them are taken for repeated; none is missed.
    """
    return min(most, max(BLOCK, 1 << (8 * max(1, expected) - 1).bit_length()))


def _cells(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(width - 1), ((hashes >> np.uint64(32)) & np.uint64(width - 1)) + np.uint64(width)


def count_part(hashes: Iterable[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    """The cells that one task's hashes fall into, in blocks; cells counted more than once stand there twice."""
    own = list(hashes)
    if not own:
        return
    cells = np.sort(np.concatenate(_cells(np.concatenate(own), width)))
    keep = np.ones(len(cells), bool)
    keep[2:] = cells[2:] != cells[:-2]
    cells = cells[keep]
    blocks, at = np.unique(cells // np.uint64(BLOCK), return_index=True)
    parts = np.split((cells % np.uint64(BLOCK)).astype(np.uint32), at[1:])
    yield pa.record_batch([pa.array(blocks.astype(np.int32)[:len(parts)], pa.int32()),
                           pa.array([p.tobytes() for p in parts][:len(blocks)], pa.binary())], ["block", "cells"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the parts of each block; rows arrive sorted by block, so one block is held at a time."""
    def bits(block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array([block], pa.int32()),
                                pa.array([np.packbits(counts >= 2, bitorder="little").tobytes()], pa.binary())],
                               ["block", "bits"])

    def added(counts: np.ndarray, waiting: list[np.ndarray]) -> np.ndarray:
        return np.minimum(counts + np.bincount(np.concatenate(waiting), minlength=BLOCK), 2).astype(np.uint8)

    current, counts, waiting = None, np.zeros(BLOCK, np.uint8), []
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if block != current:
                if waiting:
                    counts = added(counts, waiting)
                if current is not None:
                    yield bits(current, counts)
                current, counts, waiting = block, np.zeros(BLOCK, np.uint8), []
            waiting.append(np.frombuffer(cells, np.uint32))
            if sum(map(len, waiting)) > _MERGE_AT:
                counts, waiting = added(counts, waiting), []
    if current is not None:
        yield bits(current, added(counts, waiting) if waiting else counts)


def repeated_cells(parts: DataFrame, width: int) -> np.ndarray:
    """Merge the tasks' parts: a bit for each of the 2 * width cells, set if its count reached two."""
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(_add_up, "block int, bits binary")
    out = np.zeros(2 * width // 8, np.uint8)
    size = BLOCK // 8
    for row in merged.toLocalIterator():
        out[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def maybe_repeated(hashes: np.ndarray, bits: np.ndarray, width: int) -> np.ndarray:
    """Whether each hash may have been counted twice; always true for those that were."""
    out = np.ones(len(hashes), bool)
    for cells in _cells(hashes, width):
        out &= (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out
