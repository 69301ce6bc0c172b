"""Dense areas of points on the globe, found tile by tile.

Points lie in cubic cells so small that all points of one cell are near each
other; near points are at most two cells apart.  A tile holds its own cells
and the four around them, so it can tell which of its points and of their
neighbours are dense without asking another tile.  Most cells are settled by
counts: too few points around, or enough of them in the cell itself.  Only in
the others are points compared, and there in boxes, halved until every other
point is surely near, surely not, or left for a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_CELLS = 24
#: Near points are at most so many cells apart.
REACH = 2
WIDTH = TILE_CELLS + 6 * REACH
#: Squared length of a cell's diagonal, in cells, and so the limit for near points, with room for rounding.
LIMIT = 3.0 * (1 + 1e-10)
#: Pairs compared at once.
PAIRS = 1 << 16
STEPS = np.arange(-REACH, REACH + 1)
ROWS = sorted(((abs(x) + abs(y), x * WIDTH * WIDTH + y * WIDTH) for x in STEPS.tolist() for y in STEPS.tolist()))
SCHEMA = "node string, other string, point string, n long, lethal long"
OUT = pa.schema([("node", pa.string()), ("other", pa.string()), ("point", pa.string()), ("n", pa.int64()), ("lethal", pa.int64())])


class Tile:
    """Points sorted by cell, `at` their coordinates in cells, `start` the first point of each cell."""

    def __init__(self, at: np.ndarray, cell: np.ndarray, n: np.ndarray):
        self.at, self.cell, self.n = at, cell, n
        self.start = np.searchsorted(cell, np.arange(WIDTH ** 3 + 1))

    def around(self, cell: int) -> np.ndarray:
        """All points of a cell and those up to two cells away, the closest rows of cells first."""
        ends = [(self.start[cell + row - REACH], self.start[cell + row + REACH + 1]) for _, row in ROWS]
        return np.concatenate([np.arange(a, b) for a, b in ends if a < b])

    def with_enough_near(self, own: np.ndarray, others: np.ndarray, need: int, sure: int = 0) -> np.ndarray:
        """Those of the points `own` near which `others` count at least `need`, with `sure` counted before."""
        mine, theirs = self.at[:, own], self.at[:, others]
        low, high = mine.min(axis=1)[:, None], mine.max(axis=1)[:, None]
        inside = (np.maximum(theirs - low, high - theirs) ** 2).sum(axis=0) <= LIMIT
        sure += int(self.n[others[inside]].sum())
        if sure >= need:
            return own
        open_ = ~inside & ((np.maximum(np.maximum(low - theirs, theirs - high), 0) ** 2).sum(axis=0) <= LIMIT)
        others = others[open_]
        if sure + int(self.n[others].sum()) < need:
            return own[:0]
        if len(own) * len(others) > PAIRS and len(own) > 1:
            order = own[np.argsort(mine[int(np.argmax(high - low))], kind="stable")]
            half = len(order) // 2
            return np.concatenate([self.with_enough_near(part, others, need, sure) for part in (order[:half], order[half:])])
        theirs = theirs[:, open_]
        apart = (mine[0][:, None] - theirs[0]) ** 2
        for axis in (1, 2):
            apart += (mine[axis][:, None] - theirs[axis]) ** 2
        return own[sure + (apart <= LIMIT) @ self.n[others] >= need]


def _dense(tile: Tile, inner: np.ndarray, need: int) -> np.ndarray:
    """Which points of the cells `inner` are dense."""
    counts = np.bincount(tile.cell, tile.n, WIDTH ** 3).astype(np.int64)
    about = sum(counts[inner + row + step] for _, row in ROWS for step in STEPS.tolist())
    dense = np.zeros(len(tile.cell), dtype=bool)
    for cell in inner[about >= need].tolist():
        own = np.arange(tile.start[cell], tile.start[cell + 1])
        dense[own if counts[cell] >= need else tile.with_enough_near(own, tile.around(cell), need)] = True
    return dense


def tile_areas(need: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """What a tile knows of the areas: their parts, which of these belong together, and their members.

    A part is the dense points of one cell, named by the smallest key.  Rows
    with `other` link two parts.  The rest count members of a part's area; a
    member of several parts that this tile can't link has its key in `point`.
    """

    def find(tile_key: tuple, table: pa.Table) -> pa.Table:
        if pa.compute.sum(table.column("n")).as_py() < need:
            return pa.Table.from_pylist([], schema=OUT)
        at = np.stack([table.column(c).to_numpy() for c in "xyz"])
        places = np.floor(at).astype(np.int64) - np.array([k.as_py() for k in tile_key])[:, None] * TILE_CELLS + 3 * REACH
        cell = (places[0] * WIDTH + places[1]) * WIDTH + places[2]
        order = np.argsort(cell, kind="stable")
        keys, n, lethal = table.column("key").take(pa.array(order)), *(table.column(c).to_numpy()[order] for c in ("n", "lethal"))
        tile = Tile(np.ascontiguousarray(at[:, order]), cell[order], n)
        used, first = np.unique(tile.cell, return_index=True)
        border = np.minimum(places, WIDTH - 1 - places).min(axis=0)[order][first]
        home = used[border >= 3 * REACH]
        rows: list[tuple] = []
        dense = _dense(tile, used[border >= 2 * REACH], need)
        at_dense = np.flatnonzero(dense)
        if not len(at_dense):
            return pa.Table.from_pylist([], schema=OUT)

        parts = np.split(at_dense, np.flatnonzero(np.diff(tile.cell[at_dense])) + 1)
        part_of = {int(tile.cell[p[0]]): i for i, p in enumerate(parts)}
        names = [pa.compute.min(keys.take(pa.array(p))).as_py() for p in parts]
        root = list(range(len(parts)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        def beside(cell: int) -> list[int]:
            return [part_of[c] for _, row in ROWS for step in STEPS.tolist() if (c := cell + row + step) in part_of]

        for cell in home.tolist():
            if (i := part_of.get(cell)) is not None:
                for j in beside(cell):
                    if top(i) != top(j) and len(tile.with_enough_near(parts[i], parts[j], 1)):
                        root[top(i)] = top(j)
                        rows.append((names[i], names[j], None, None, None))

        for cell in home.tolist():
            own = np.arange(tile.start[cell], tile.start[cell + 1])
            if (i := part_of.get(cell)) is not None:
                rows.append((names[i], None, None, int(n[parts[i]].sum()), int(lethal[parts[i]].sum())))
            own = own[~dense[own]]
            groups: dict[int, list[int]] = {}
            for j in beside(cell) if len(own) else ():
                groups.setdefault(top(j), []).append(j)
            members = [(names[area], tile.with_enough_near(own, np.concatenate([parts[j] for j in group]), 1))
                       for area, group in groups.items()]
            joined = np.bincount(np.concatenate([np.empty(0, np.int64), *(m for _, m in members)]) - tile.start[cell], minlength=1)
            for name, found in members:
                several = joined[found - tile.start[cell]] > 1
                once = found[~several]
                if len(once):
                    rows.append((name, None, None, int(n[once].sum()), int(lethal[once].sum())))
                rows.extend((name, None, keys[p].as_py(), int(n[p]), int(lethal[p])) for p in found[several].tolist())
        columns = list(zip(*rows, strict=True)) or [()] * len(OUT)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, OUT, strict=True)], schema=OUT)

    return find


def parts_of_areas(places: DataFrame, metres: float, radius: float, need: int) -> DataFrame:
    """Parts, links and members (see `tile_areas`) of the dense areas of places: lat, lon, key, n and lethal.

    Places are dealt to tiles with their degrees alone, and get their axes in
    the tile: three axes of full precision would double what is shuffled.
    Tiles take much work for their size, so small partitions aren't merged.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    cells = math.sqrt(3) / (2 * math.sin(metres / radius / 2))  # along the radius
    axes = {"x": F.cos(lat) * F.cos(lon) * cells, "y": F.cos(lat) * F.sin(lon) * cells, "z": F.sin(lat) * cells}
    tile = [f"tile_{name}" for name in axes]
    tiled = places.select("key", "n", "lethal", "lat", "lon")
    for name, axis in zip(tile, axes.values()):
        tiled = tiled.withColumn(name, F.explode(F.array_distinct(F.array(*(
            F.floor((F.floor(axis) + reach) / TILE_CELLS) for reach in (-2 * REACH, 2 * REACH))))))
    dealt = tiled.repartition(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), *tile)
    placed = dealt.select("key", "n", "lethal", *(axis.alias(name) for name, axis in axes.items()), *tile)
    return placed.groupBy(*tile).applyInArrow(tile_areas(need), SCHEMA)
