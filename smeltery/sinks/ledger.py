"""Track a table's committed batches and the input versions they were built from.

A partition directory does not prove that a write finished, and an empty batch has no directory at all.
Jobs therefore write their data first and commit it here last. If a job crashes in between, the batch
remains pending and is rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from smeltery.locations import Location
from smeltery.tables import Versions

CHANGES_PER_FOLDER = 250


def split_into_steps(pending: Versions, step_size: int | None = None) -> list[Versions]:
    """Split pending batches into steps that are committed separately. Defaults to a single step."""
    entries = list(pending.items())
    size = step_size or len(entries) or 1
    return [
        dict(entries[start : start + size]) for start in range(0, len(entries), size)
    ]


class ProgressFile:
    """A small, atomically updated JSON object stored in a hidden directory of a table.

    Each update writes a new numbered file. Files are grouped into subdirectories so that finding the
    latest stays fast for long-running streams. A group's first file is a full snapshot and the rest are
    cumulative diffs against it, so loading the current state reads at most two files; the others are
    history. Only one writer per table is supported at a time.
    """

    def __init__(self, table_folder: Location, name: str = "_progress") -> None:
        self.folder = table_folder / name

    def load(self) -> dict[str, Any]:
        """Return the current state, which is empty before the first update."""
        _, snapshot, changes = self._latest()
        return snapshot | changes

    def update(self, updates: Mapping[str, Any]) -> None:
        """Upsert the given entries, skipping the write if the state is unchanged."""
        last_version, snapshot, changes = self._latest()
        version = last_version + 1
        new_state = snapshot | changes | dict(updates)
        if new_state != snapshot | changes:
            content = (
                changes | dict(updates)
                if last_version and version % CHANGES_PER_FOLDER
                else new_state
            )
            file = (
                self.folder
                / f"{version // CHANGES_PER_FOLDER:09d}"
                / f"{version:012d}.json"
            )
            file.write_text(json.dumps(content, indent=1, sort_keys=True))

    def _latest(self) -> tuple[int, dict[str, Any], dict[str, Any]]:
        """Return the latest version number, its group's snapshot, and the changes since that snapshot."""
        for group in reversed(self.folder.children()):
            if files := group.children():
                changes = json.loads(files[-1].read_text()) if len(files) > 1 else {}
                return (
                    int(files[-1].name.removesuffix(".json")),
                    json.loads(files[0].read_text()),
                    changes,
                )
        return 0, {}, {}


class Ledger:
    """A table's batch commit log. Each committed batch records its input version and its own version."""

    def __init__(self, table_folder: Location) -> None:
        self.file = ProgressFile(table_folder)

    def versions(self) -> Versions:
        """Return the version of each committed batch. The version changes whenever the batch is rewritten."""
        return {
            batch: entry["version"]
            for batch, entry in self.file.load().items()
            if entry
        }

    def unfinished(self) -> set[str]:
        """Return the batches whose latest write is in progress or was interrupted."""
        return {batch for batch, entry in self.file.load().items() if not entry}

    def pending(self, input_versions: Versions) -> Versions:
        """Return the input batches that are new, uncommitted or changed since their last commit, in sorted order."""
        built_from = {
            batch: entry["built_from"]
            for batch, entry in self.file.load().items()
            if entry
        }
        return {
            batch: version
            for batch, version in sorted(input_versions.items())
            if built_from.get(batch) != version
        }

    def record(self, input_versions: Versions) -> None:
        """Commit batches, recording the input versions they were built from."""
        version = uuid.uuid4().hex
        self.file.update(
            {
                batch: {"built_from": input_version, "version": version}
                for batch, input_version in input_versions.items()
            }
        )

    def touch(self, batches: Collection[str]) -> None:
        """Assign a new version to committed batches so that downstream jobs reprocess them."""
        entries = self.file.load()
        self.record(
            {
                batch: entries[batch]["built_from"]
                for batch in batches
                if entries.get(batch)
            }
        )

    def reopen(self, batches: Collection[str]) -> None:
        """Mark batches as uncommitted, which makes them pending."""
        self.file.update(dict.fromkeys(batches))

    @contextmanager
    def building(self, input_versions: Versions) -> Iterator[None]:
        """Keep batches pending while the ``with`` block writes them, and commit them if it succeeds."""
        self.reopen(input_versions)
        yield
        self.record(input_versions)
