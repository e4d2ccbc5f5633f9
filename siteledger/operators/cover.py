"""Covers polygons with square cells of several sizes, so that a point reads only the edges that matter to it.

Large cells lie inside a shape, small ones along its border. Whether a ray from a point crosses an edge is
settled for a whole cell wherever the edge passes it by: those crossings are counted once, when the cell is
made. A cell keeps two lists: edges near it, and edges beside it that end at a height within it. Most cells
inside a shape have neither, and a point there needs no edge at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siteledger.session import run_folder

LEVELS = 4  # the sides of cells grow by a factor of four
_MARGIN = 1e-9  # degrees; a point may lie this far outside its cell by rounding
_FEW_EDGES = 16  # a large shape's border cells are not divided further than this needs


def crossed(edges: np.ndarray, x: float, y: float) -> np.ndarray:
    """Which edges (rows of x1, y1, x2, y2) a ray from a point towards +x crosses."""
    x1, y1, x2, y2 = edges.T
    side = (x - x1) * (y2 - y1) - (x2 - x1) * (y - y1)
    return ((y1 > y) != (y2 > y)) & np.where(y2 > y1, side < 0, side > 0)


def _touch(edges: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each edge may touch each box, given by its corners: boxes by edges."""
    x1, y1, x2, y2 = edges.T
    over = (np.minimum(x1, x2) <= high[:, :1]) & (np.maximum(x1, x2) >= low[:, :1]) & (np.minimum(y1, y2) <= high[:, 1:]) & (np.maximum(y1, y2) >= low[:, 1:])
    sides = [(x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) for x in (low[:, :1], high[:, :1]) for y in (low[:, 1:], high[:, 1:])]
    return over & (np.minimum.reduce(sides) <= 0) & (np.maximum.reduce(sides) >= 0)


def cover_part(edges: np.ndarray, finest: float, pad: float) -> Iterator[tuple[int, int, int, int, np.ndarray, np.ndarray]]:
    """The cells of one polygon part: level, column, row, crossings settled, edges near the cell, edges beside it.

    Every point inside the part, or less than ``pad`` from its border, lies in exactly one of these cells. All
    edges within ``pad`` of a point in the cell are among the near ones.
    """
    xs, ys = edges[:, ::2], edges[:, 1::2]
    low, high = np.array([xs.min(), ys.min()]), np.array([xs.max(), ys.max()])
    extent = (high - low).max()

    def visit(level: int, cells: np.ndarray, candidates: np.ndarray) -> Iterator[tuple]:
        size = finest * 4**level
        corner = cells * size
        touching = _touch(edges[candidates], corner - pad - _MARGIN, corner + size + pad + _MARGIN)
        for (cx, cy), near in zip(cells.tolist(), touching):
            near = candidates[near]
            middle = (cx + 0.5) * size, (cy + 0.5) * size
            if not len(near):
                if crossed(edges, *middle).sum() % 2:
                    yield level, cx, cy, 1, near, near
            elif level and (size > extent / 16 or len(near) > _FEW_EDGES):
                steps = np.stack(np.meshgrid(range(4), range(4)), axis=-1).reshape(-1, 2)
                yield from visit(level - 1, np.array([cx, cy]) * 4 + steps, near)
            else:
                beside = np.ones(len(edges), bool)
                beside[near] = False
                bottom, top = cy * size - _MARGIN, (cy + 1) * size + _MARGIN
                whole = (ys.min(axis=1) <= bottom) & (ys.max(axis=1) > top)
                partly = (ys.min(axis=1) <= top) & (ys.max(axis=1) > bottom) & ~whole & (xs.max(axis=1) >= cx * size - _MARGIN)
                yield level, cx, cy, int(crossed(edges[beside & whole], *middle).sum() % 2), near, np.flatnonzero(beside & partly)

    largest = finest * 4 ** (LEVELS - 1)
    (x0, y0), (x1, y1) = np.floor((low - pad) / largest).astype(int), np.floor((high + pad) / largest).astype(int)
    cells = np.stack(np.meshgrid(range(x0, x1 + 1), range(y0, y1 + 1)), axis=-1).reshape(-1, 2)
    yield from visit(LEVELS - 1, cells, np.arange(len(edges)))


def cover_parts(parts: DataFrame, finest: float, pad: float) -> DataFrame:
    """``key``, ``level``, ``cx``, ``cy``, ``settled``, ``near``, ``beside``: the cells of all parts (see :func:`cover_part`).

    ``parts`` has ``key`` and ``edges``. The cells are written to the run's shared folder: they are made once,
    and Spark knows their size when it decides whether to send them to every task.
    """
    edge = "array<struct<x1: double, y1: double, x2: double, y2: double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, listed = batch.columns
            for i in range(batch.num_rows):
                own = listed.slice(i, 1).flatten()
                cells = list(cover_part(np.stack([own.field(c).to_numpy() for c in range(4)], axis=1), finest, pad))
                if cells:
                    level, cx, cy, settled, *lists = zip(*cells)
                    pick = lambda chosen: pa.ListArray.from_arrays(np.cumsum([0, *map(len, chosen)]).astype(np.int32), own.take(pa.array(np.concatenate(chosen))))
                    key = pa.array([keys[i].as_py()] * len(cells), keys.type)
                    yield pa.RecordBatch.from_arrays([key, *(pa.array(c, pa.int32()) for c in (level, cx, cy, settled)), *map(pick, lists)], ["key", "level", "cx", "cy", "settled", "near", "beside"])

    key_type = parts.schema["key"].dataType.simpleString()
    cells = parts.select("key", "edges").mapInArrow(run, f"key {key_type}, level int, cx int, cy int, settled int, near {edge}, beside {edge}")
    path = run_folder(parts.sparkSession, "shape-cells")
    cells.write.parquet(path)
    return parts.sparkSession.read.schema(cells.schema).parquet(path)
