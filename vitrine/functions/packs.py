"""Packs of word sets as bitmaps, compared with each other inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


class Pack:
    """Sets of one shop and size, and the most similar set that each has met in every other shop."""

    def __init__(self, shop: str, size: int, sets: pa.StructArray):
        self.shop, self.size, self.ids = shop, size, sets.field("first_id").to_numpy(zero_copy_only=False)
        self.maps = [sets.field(f"own_{half}").to_numpy().view(np.uint64) for half in (0, 1)]
        self.best: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def meet(self, other: Pack, least: float) -> None:
        """Compare with the sets of ``other``, but for those that already have a better match than any of its size can be."""
        if other.shop not in self.best:
            self.best[other.shop] = np.full(len(self.ids), least), np.full(len(self.ids), None)
        best, match = self.best[other.shop]
        common = np.arange(min(self.size, other.size) + 1)
        similarity = common / (self.size + other.size - common)
        rows = np.flatnonzero(best <= similarity[-1])
        for low in range(0, len(rows), 16):  # 16 sets against 4,096 fit the cache of a core
            some = rows[low:low + 16]
            for start in range(0, len(other.ids), 4096):
                few, many = (np.bitwise_count(a[some, None] & b[start:start + 4096]) for a, b in zip(self.maps, other.maps))
                shared = np.add(few, many, out=few)
                first = shared.argmax(axis=1)
                found, ids = similarity[shared[np.arange(len(some)), first]], other.ids[start + first]
                better = found > best[some]
                for at in np.flatnonzero(found == best[some]):
                    better[at] = match[some[at]] is None or ids[at] < match[some[at]]
                best[some[better]], match[some[better]] = found[better], ids[better]

    def matches(self) -> Iterator[pa.RecordBatch]:
        for shop, (best, match) in self.best.items():
            rows = np.flatnonzero([one is not None for one in match])
            yield pa.RecordBatch.from_arrays(
                [pa.array([self.shop] * len(rows), pa.string()), pa.array(self.ids[rows], pa.string()), pa.array([shop] * len(rows), pa.string()),
                 pa.array(match[rows], pa.string()), pa.array(best[rows])], names=["shop", "first_id", "match_shop", "match_id", "similarity"])


def closest(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapper over rows ``most, shop, size, sets``: a pack with ``most`` over 1, then all packs that it meets, then the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            sets = batch.column("sets")
            for at, (most, shop, size) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("most", "shop", "size")))):
                one = Pack(shop, size, sets.slice(at, 1).flatten())
                if most <= 1:
                    current.meet(one, least)
                    continue
                if current:
                    yield from current.matches()
                current = one
        if current:
            yield from current.matches()

    return run
