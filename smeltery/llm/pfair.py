"""Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996), computed in parallel over slot ranges.

For a source with share w, block k is released at slot floor(k / w) and is due before slot ceil((k + 1) / w).
Each slot is assigned to the released block with the earliest deadline. Ties go to the lowest source index.

Each range needs the blocks still pending at its start. No deadline is missed, so only a source's latest block can
be pending, and those blocks have lower priority than all the ones released earlier. They are therefore scheduled
only when the backlog falls below their count. The backlog depends only on release times, so a first pass finds
its suffix minima and a second produces exactly the same slots as a sequential run from slot 0.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime import ship_library

_BLOCKS_PER_TASK = 1 << 17
_BATCH_ROWS = 1 << 14

# (slot, level), where level is the number of blocks released before the slot minus the number of elapsed slots.
Level = tuple[int, int]


class SourceGroup(NamedTuple):
    """Consecutive sources with the same weight and block count."""

    weight: int
    n_blocks: int
    n_sources: int = 1


class _Job(NamedTuple):
    """The blocks with the same index in ``size`` consecutive sources. Jobs sort by deadline, then source."""

    deadline: int
    source: int
    block: int
    release: int
    size: int


class Schedule:
    """Assigns a slot to each block of each source. Sources are indexed from 0, and zero-weight sources get no slots."""

    def __init__(self, groups: Sequence[SourceGroup]) -> None:
        first_sources = accumulate((group.n_sources for group in groups), initial=0)
        self._groups = {
            first_source: group
            for first_source, group in zip(first_sources, groups, strict=False)
            if group.weight
        }
        self.period = sum(group.weight * group.n_sources for group in groups)
        last_jobs = (
            self._job(first_source, group.n_blocks - 1)
            for first_source, group in self._groups.items()
        )
        self.length = max((job.deadline for job in last_jobs), default=0)
        if self.length >= 1 << 63:
            raise ValueError(
                "the weights are so far apart that a deadline does not fit into a bigint"
            )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per block: ``stream`` (source index), ``block``, ``release``, ``deadline`` and ``slot``."""
        n_blocks = sum(
            group.n_blocks * group.n_sources for group in self._groups.values()
        )
        slot_ranges = self.stretches(
            max(spark.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK + 1)
        )
        minima = _generate_rows(
            spark,
            len(slot_ranges),
            lambda i: self.low_points(*slot_ranges[i]),
            ("slot", "level"),
        )
        levels = sorted(map(tuple, minima.collect()), reverse=True)
        prior_minima = [[]]
        for _, stop in slot_ranges:
            range_minima = []
            while levels and levels[-1][0] <= stop:
                range_minima.append(levels.pop())
            prior_minima.append(_suffix_minima(prior_minima[-1] + range_minima))
        columns = ("stream", "block", "release", "deadline", "slot")
        return _generate_rows(
            spark,
            len(slot_ranges),
            lambda i: self.slots(*slot_ranges[i], prior_minima[i]),
            columns,
        )

    def stretches(self, n_ranges: int) -> list[tuple[int, int]]:
        """Split the schedule into at most ``n_ranges`` (start, stop) slot ranges with roughly equal block counts."""
        end_slots = [0.0]
        cumulative_blocks = [0.0]
        active_weight = self.period
        for group in sorted(
            self._groups.values(),
            key=lambda group: group.n_blocks * self.period / group.weight,
        ):
            end_slots.append(group.n_blocks * self.period / group.weight)
            cumulative_blocks.append(
                cumulative_blocks[-1]
                + (end_slots[-1] - end_slots[-2]) * (active_weight / self.period)
            )
            active_weight -= group.weight * group.n_sources
        start_slots = np.interp(
            np.linspace(0, cumulative_blocks[-1], n_ranges, endpoint=False),
            cumulative_blocks,
            end_slots,
        )
        return list(pairwise(sorted({*map(int, start_slots), self.length})))

    def low_points(self, start: int, stop: int) -> list[Level]:
        """Return the strict suffix minima of the levels from ``start`` to ``stop`` inclusive."""
        levels = {}
        n_released = sum(
            self._n_released(group, start) * group.n_sources
            for group in self._groups.values()
        )
        for job in self._jobs(start, stop):
            levels.setdefault(job.release, n_released - job.release)
            n_released += job.size
        return _suffix_minima([*levels.items(), (stop, n_released - stop)])

    def slots(
        self, start: int, stop: int, prior_minima: Sequence[Level] = ()
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (source, block, release, deadline, slot) for a range, given the suffix minima from 0 to ``start``."""
        ready_queue, jobs, slot = (
            self._waiting(start, prior_minima),
            self._jobs(start, stop)[::-1],
            start,
        )
        while slot < stop:
            while jobs and jobs[-1].release == slot:
                heapq.heappush(ready_queue, jobs.pop())
            next_release = jobs[-1].release if jobs else stop
            for job in _pop_most_urgent(ready_queue, next_release - slot):
                yield from (
                    (job.source + i, job.block, job.release, job.deadline, slot + i)
                    for i in range(job.size)
                )
                slot += job.size
            slot = next_release

    def _waiting(self, start: int, prior_minima: Sequence[Level]) -> list[_Job]:
        """Rebuild the heap of jobs that were released but not scheduled before ``start``."""
        latest_jobs = (
            self._job(first_source, self._n_released(group, start) - 1)
            for first_source, group in self._groups.items()
        )
        jobs = sorted(
            (job for job in latest_jobs if job.deadline > start),
            key=lambda job: -job.release,
        )
        ready_queue, n_ready = [], 0
        for slot, level in prior_minima:
            while jobs and jobs[-1].release < slot:
                n_ready += jobs[-1].size
                heapq.heappush(ready_queue, jobs.pop())
            # The first suffix minimum is the lowest level so far, where the backlog was zero.
            backlog = level - prior_minima[0][1]
            n_ready -= sum(
                job.size for job in _pop_most_urgent(ready_queue, n_ready - backlog)
            )
        return ready_queue

    def _jobs(self, start: int, stop: int) -> list[_Job]:
        """Return the jobs released within a slot range, sorted by release time."""
        jobs = (
            self._job(first_source, block)
            for first_source, group in self._groups.items()
            for block in range(
                self._n_released(group, start), self._n_released(group, stop)
            )
        )
        return sorted(jobs, key=lambda job: job.release)

    def _job(self, first_source: int, block: int) -> _Job:
        weight, _, n_sources = self._groups[first_source]
        return _Job(
            -(-(block + 1) * self.period // weight),
            first_source,
            block,
            block * self.period // weight,
            n_sources,
        )

    def _n_released(self, group: SourceGroup, slot: int) -> int:
        return min(-(-slot * group.weight // self.period), group.n_blocks)


def _pop_most_urgent(ready_queue: list[_Job], n_slots: int) -> Iterator[_Job]:
    """Pop up to ``n_slots`` blocks from the heap, earliest deadline first, splitting a job that does not fit."""
    while ready_queue and n_slots > 0:
        job = heapq.heappop(ready_queue)
        if job.size > n_slots:
            heapq.heappush(
                ready_queue,
                job._replace(source=job.source + n_slots, size=job.size - n_slots),
            )
            job = job._replace(size=n_slots)
        n_slots -= job.size
        yield job


def _suffix_minima(levels: Iterable[Level]) -> list[Level]:
    minima = []
    for slot, level in levels:
        while minima and minima[-1][1] >= level:
            minima.pop()
        minima.append((slot, level))
    return minima


def _generate_rows(
    spark: SparkSession,
    n_tasks: int,
    make_rows: Callable[[int], Iterable[tuple[int, ...]]],
    columns: Sequence[str],
) -> DataFrame:
    """Build a DataFrame of bigint columns by calling ``make_rows`` with each task id on the executors."""
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for task_id in batch["id"].to_pylist()
            for row in make_rows(task_id)
        )
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch_rows, pa.struct(schema))
            )

    ship_library(spark)
    tasks = spark.range(n_tasks, numPartitions=max(n_tasks, 1))
    return tasks.mapInArrow(
        generate_batches, ", ".join(f"{name} bigint" for name in columns)
    )
