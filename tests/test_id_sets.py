"""Tests that membership checks and distinct counts on bitmap-encoded IDs match plain set operations."""

import pytest

from smeltery.operators.counting import count_distinct_ids
from smeltery.operators.joins import flag_matched, keep_matched, anti_join
from smeltery.runtime import create_small_df
from tests.rows import values

WORD_BOUNDARY_IDS = [
    -129,
    -128,
    -65,
    -64,
    -63,
    -33,
    -32,
    -1,
    0,
    1,
    31,
    32,
    33,
    63,
    64,
    65,
    127,
    128,
]
IDS_BY_TYPE = {
    "bigint": [
        *WORD_BOUNDARY_IDS,
        -(2**63),
        1 - 2**63,
        2**63 - 2,
        2**63 - 1,
        2**32,
        2**38,
    ],
    "int": [*WORD_BOUNDARY_IDS, -(2**31), 2**31 - 1],
    "string": ["", " ", "0", "00", "a", "A", "64"],
}


@pytest.fixture(params=IDS_BY_TYPE)
def id_type(request):
    return request.param


def create_ids_df(spark, id_type, rows):
    return create_small_df(spark, {"id": id_type, "batch": "string"}, rows)


@pytest.mark.parametrize("half", [0, 1])
def test_joins_match_ids_exactly_and_only_within_same_batch(spark, id_type, half):
    lookup_rows = [(value, "a") for value in IDS_BY_TYPE[id_type][half::2]]
    input_rows = [
        (value, batch)
        for value in [*IDS_BY_TYPE[id_type], None]
        for batch in ("a", "b", None)
    ]
    input_df = create_ids_df(spark, id_type, input_rows)
    lookup_df = create_ids_df(
        spark, id_type, [*lookup_rows, *lookup_rows, (None, "a"), input_rows[2]]
    )
    flagged_rows = values(flag_matched(input_df, lookup_df, ["id", "batch"], "found"))
    assert sorted(flagged_rows, key=repr) == sorted(
        ((*row, row in lookup_rows) for row in input_rows), key=repr
    )
    assert values(keep_matched(input_df, lookup_df, ["id", "batch"])) == sorted(
        lookup_rows
    )
    assert set(values(anti_join(input_df, lookup_df, ["id", "batch"]))) == set(
        input_rows
    ) - set(lookup_rows)


def test_distinct_ids_are_counted_exactly(spark, id_type):
    ids_df = create_ids_df(
        spark,
        id_type,
        [(value, "a") for value in [*IDS_BY_TYPE[id_type] * 2, None]] + [(None, "b")],
    )
    assert values(count_distinct_ids(ids_df, "id", "n", ["batch"])) == [
        ("a", len(IDS_BY_TYPE[id_type])),
        ("b", 0),
    ]
    assert values(count_distinct_ids(ids_df.limit(0), "id", "n"), "n") == [0]
