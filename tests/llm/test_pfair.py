"""Test a Pfair schedule computed in slot ranges against a slot-by-slot reference schedule."""

from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.pfair import SourceGroup, Schedule

PEERS = st.builds(
    SourceGroup, st.integers(0, 12), st.integers(1, 12), st.integers(1, 4)
)


def reference_schedule(groups):
    sources = [group for group in groups for _ in range(group.n_sources)]
    period, slot, slots = sum(group.weight for group in sources), 0, []
    blocks = sorted(
        (-(-(block + 1) * period // weight), source, block, block * period // weight)
        for source, (weight, n_blocks, _) in enumerate(sources)
        for block in range(n_blocks if weight else 0)
    )
    while blocks:
        if next_block := next((block for block in blocks if block[3] <= slot), None):
            blocks.remove(next_block)
            slots.append((*next_block[1:], next_block[0], slot))
        slot += 1
    return slots


@settings(max_examples=300, deadline=None)
@given(st.lists(PEERS, max_size=6), st.integers(1, 30))
def test_schedule_matches_reference_for_any_number_of_slot_ranges(groups, n_ranges):
    schedule, slots = Schedule(groups), []
    for start, stop in schedule.stretches(n_ranges):
        slots += schedule.slots(start, stop, schedule.low_points(0, start))
    assert slots == reference_schedule(groups)
