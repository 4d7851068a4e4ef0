"""A family of sorted runs whose sizes grow geometrically."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from claimsight.llm.workspace import Workspace


class Levels:
    """Runs of an index that grows batch by batch.

    Each batch adds a run at level 0. Two runs of one level merge into one of the next, so
    a row is rewritten at most once per level and the number of runs stays logarithmic in
    the number of batches.
    """

    def __init__(self, space: Workspace, key: str, merge: Callable[[DataFrame], DataFrame]):
        self.space, self.key, self.merge = space, key, merge
        self.runs: dict[int, DataFrame] = {}

    def add(self, rows: DataFrame) -> None:
        level, run = 0, self._write(rows, 0)
        while level in self.runs:
            older, newer = self.runs.pop(level), run
            level += 1
            run = self._write(self.merge(older.unionByName(newer)), level)
            self.space.drop(older)
            self.space.drop(newer)
        self.runs[level] = run

    def all(self) -> DataFrame:
        """The rows of all runs as one merged run."""
        runs = list(self.runs.values())
        return runs[0] if len(runs) == 1 else self.merge(reduce(DataFrame.unionByName, runs))

    def _write(self, rows: DataFrame, level: int) -> DataFrame:
        return self.space.store(rows.sortWithinPartitions(self.key), f"level-{level}")
