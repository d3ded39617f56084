"""Compare rows within groups of any size, and join linked rows to components.

Large groups are cut into tiles, and every pair of tiles is compared in a task of its own, so a
group never has to fit one task.  Tasks return counts and one link to a common root for each row,
not the linked pairs, so their output grows with the rows and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voyagelens.runtime import stage

Rows = dict[str, np.ndarray]
# Whether each left row and each right row are similar.
Compare = Callable[[Rows, Rows], np.ndarray]
_ROWS_AT_ONCE = 512


def in_tiles(rows: DataFrame, group: Column, size: Column, tile_rows: int) -> DataFrame:
    """Deal rows with a unique ``id`` to the cells in which they meet all others of their ``group``.

    ``size`` is the row count of the group.  Adds ``cell`` and ``side``: 0 in a cell that compares
    one tile with itself, otherwise 1 or 2 for the tiles that the cell compares with each other.
    """
    tiles = F.ceil(size / tile_rows)
    dealt = rows.select("*", group.alias("_group"), F.pmod(F.xxhash64("id"), tiles).alias("_tile"),
                        F.explode(F.sequence(F.lit(0), tiles - 1)).alias("_other"))
    low, high = F.least("_tile", "_other"), F.greatest("_tile", "_other")
    side = F.when(low == high, 0).when(F.col("_tile") == low, 1).otherwise(2)
    return dealt.select("*", F.xxhash64("_group", low, high).alias("cell"), side.alias("side")).drop("_group", "_tile", "_other")


def _link_cell(rows: Rows, compare: Compare) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids, link counts and roots of the rows that have links in one cell."""
    ids, copies, side = rows["id"], rows["copies"], rows["side"]
    within = side[0] == 0
    left = np.arange(len(ids)) if within else np.flatnonzero(side == 1)
    right = left if within else np.flatnonzero(side == 2)
    right_rows = rows if within else {name: values[right] for name, values in rows.items()}
    count, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for start in range(0, len(left), _ROWS_AT_ONCE):
        own = left[start:start + _ROWS_AT_ONCE]
        linked = compare({name: values[own] for name, values in rows.items()}, right_rows)
        if within:
            linked[np.arange(len(own)), own] = False
        if not linked.any():
            continue
        count[own] += linked @ copies[right]
        if not within:
            count[right] += copies[own] @ linked
        for row in np.flatnonzero(linked.any(axis=1)):
            roots = np.unique(np.r_[root[own[row]], root[right[linked[row]]]])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    found = count > 0
    if not found.any():
        return None
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, root, ids)
    return ids[found], count[found], lowest[root[found]]


def link(cells: DataFrame, compare: Compare) -> DataFrame:
    """Compare the rows of each ``cell`` and return ``id``, ``links`` and ``root`` for linked rows.

    ``links`` adds up the ``copies`` of the rows linked in the cell; ``root`` is the smallest id
    that the row reaches there.
    """
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: Rows | None = None
        for batch in batches:
            rows = {name: batch[name].to_numpy() for name in batch.columns}
            if rest is not None:
                rows = {name: np.concatenate([rest[name], values]) for name, values in rows.items()}
            cell = rows["cell"]
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]) if len(cell) else np.zeros(1, dtype=int)
            # the last cell may go on in the next batch
            yield from _linked(rows, starts, compare)
            rest = {name: values[starts[-1]:] for name, values in rows.items()}
        if rest is not None:
            yield from _linked(rest, np.array([0, len(rest["id"])]), compare)

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(linked, "id long, links long, root long"))


def _linked(rows: Rows, starts: np.ndarray, compare: Compare) -> Iterator[pd.DataFrame]:
    """Links in the cells between each start and the next one."""
    found = []
    for at in np.flatnonzero(np.diff(starts) > 1):
        part = slice(starts[at], starts[at + 1])
        links = _link_cell({name: values[part] for name, values in rows.items()}, compare)
        if links:
            found.append(links)
    if found:
        yield pd.DataFrame(dict(zip(("id", "links", "root"), map(np.concatenate, zip(*found)))))


def components(edges: DataFrame, name: str) -> DataFrame:
    """``id`` and ``component``, the smallest id it is joined with, for each id in ``a`` or ``b``.

    Every id moves to its smallest neighbour and the edges move along, until none is left.  Each
    round at least halves the ids that still have edges.
    """
    rounds = []
    edges = stage(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), name)
    while not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to"))
                      .select("id", F.least("id", "to").alias("to")), name)
        rounds.append(moves)
        moved = (edges.join(moves.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a")
                 .join(moves.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b").where("to_a != to_b"))
        edges = stage(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), name)
    if not rounds:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = rounds[-1].select("id", F.col("to").alias("component"))
    for moves in reversed(rounds[:-1]):
        later = found.select(F.col("id").alias("to"), "component")
        found = stage(moves.join(later, "to", "left").select("id", F.coalesce("component", "to").alias("component")), name)
    return found
