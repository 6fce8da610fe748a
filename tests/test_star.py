"""Tests that the star schema matches its reference SQL and keeps surrogate keys stable across loads."""

import pytest

from smeltery import Lake, Settings
from smeltery.queries.layers import sales_star_schema
from smeltery.queries.statements import statement
from smeltery.runtime import materialize
from tests.comparison import assert_matches_sql
from tests.rows import DAY_1, DAY_2, DAY_3, single_sale_rows, values

DIMENSION_KEY_COLUMNS = {
    "customer_key": ("customer_id", "customer_from"),
    "product_key": ("product_id", "product_from"),
    "date_key": ("sales_date",),
}


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_facts_join_effective_dimension_versions_with_unique_surrogate_keys(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    joined_df = materialize(sales_star_schema(spark, data_dir))
    assert_matches_sql(
        joined_df.drop(*DIMENSION_KEY_COLUMNS), data_dir, statement("star_lines")
    )
    for surrogate_key, natural_key_columns in DIMENSION_KEY_COLUMNS.items():
        pairs = set(values(joined_df, surrogate_key, *natural_key_columns))
        assert (
            len({pair[0] for pair in pairs} - {None})
            == len({pair[1:] for pair in pairs})
            == len(pairs)
        )


def test_out_of_order_batch_preserves_surrogate_keys(spark, inbox, tmp_path):
    paths = {f"{layer}_path": str(tmp_path / layer) for layer in ("silver", "gold")}
    lake = Lake(
        spark, Settings(inbox.path, raw_format="parquet", star_schema=True, **paths)
    )
    columns = ("batch", "state", "customer_key", "product_from")
    inbox.deliver(single_sale_rows(1, "CA", DAY_2), single_sale_rows(1, "TX", DAY_3))
    lake.run()
    assert values(lake.star.read(), *columns) == [
        (DAY_2, "CA", 1, DAY_2),
        (DAY_3, "TX", 2, DAY_2),
    ]

    inbox.deliver(single_sale_rows(1, "WA", DAY_1))
    assert lake.run().star == [DAY_1, DAY_2, DAY_3]
    expected = [
        (DAY_1, "WA", 3, DAY_1),
        (DAY_2, "CA", 1, DAY_1),
        (DAY_3, "TX", 2, DAY_1),
    ]
    assert values(lake.star.read(), *columns) == expected
    assert lake.run().idle
