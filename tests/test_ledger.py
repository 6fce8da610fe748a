"""Test that recorded progress survives interrupted writes and persists across runs."""

import pytest

from smeltery.locations import Location
from smeltery.sinks.ledger import Ledger, ProgressFile


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("smeltery.sinks.ledger.CHANGES_PER_FOLDER", 3)
    return Location(spark, tmp_path)


def test_batch_is_pending_until_built_and_after_input_changes(folder):
    ledger = Ledger(folder)
    with ledger.building({"a": "1", "b": "1"}):
        assert ledger.versions() == {}
    assert ledger.pending({"c": "1", "b": "2", "a": "1"}) == {"b": "2", "c": "1"}

    with pytest.raises(OSError), ledger.building({"a": "1"}):
        raise OSError
    assert list(ledger.versions()) == ["b"]
    assert ledger.unfinished() == {"a"}


def test_updates_are_grouped_and_latest_value_is_loaded(folder, tmp_path):
    for i in range(7):
        ProgressFile(folder).update({"last": i})
    assert ProgressFile(folder).load() == {"last": 6}
    assert [
        len(list(group_dir.glob("*.json")))
        for group_dir in sorted(tmp_path.glob("_progress/*"))
    ] == [2, 3, 2]


def test_incremental_updates_omit_unchanged_entries(folder, tmp_path):
    initial_entries = {f"batch {i}": "old" for i in range(100)}
    for updates in (initial_entries, {"new": 1}, {"new": 2}, {"new": 3}, {"newer": 4}):
        ProgressFile(folder).update(updates)
    assert ProgressFile(folder).load() == initial_entries | {"new": 3, "newer": 4}
    sizes = [
        file.stat().st_size for file in sorted(tmp_path.glob("_progress/*/*.json"))
    ]
    assert [size < 50 for size in sizes] == [False, True, False, True, True]


@pytest.mark.parametrize(
    "n_changes", [1, 2], ids=["within a group", "first of a group"]
)
def test_interrupted_update_preserves_last_committed_state(
    folder, monkeypatch, n_changes
):
    progress_file = ProgressFile(folder)
    for i in range(1, n_changes + 1):
        progress_file.update({"kept": i})
    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_to", lambda source, target: None)
        progress_file.update({"lost": True})
    assert progress_file.load() == {"kept": n_changes}
    progress_file.update({"later": True})
    assert progress_file.load() == {"kept": n_changes, "later": True}
