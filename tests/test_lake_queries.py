"""Test that named queries return the same results from a lake's stored layers and its raw data."""

import json

import pytest

from smeltery import Lake
from smeltery.audits.lake import batch_status
from smeltery.cli import main
from smeltery.queries.catalog import named_queries
from smeltery.queries.statements import statement
from smeltery.tables import ORDERS
from tests.comparison import assert_matches_sql
from tests.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    get_file_mtimes,
    single_sale_rows,
    order_row,
    write_text_file,
    values,
)


def write_settings(base_dir, raw_path, raw_format, **overrides):
    layer_settings = {
        layer: {f"{layer}_path": str(base_dir / layer)}
        for layer in ("bronze", "silver", "gold")
    }
    settings_path = base_dir / "settings.json"
    settings_path.write_text(
        json.dumps(
            {
                "raw": {"raw_path": raw_path, "format": raw_format},
                **layer_settings,
                **overrides,
            }
        )
    )
    return str(settings_path)


@pytest.fixture(scope="module")
def settings_file(spark, awkward_dir, tmp_path_factory):
    settings_path = write_settings(
        tmp_path_factory.mktemp("lake"), awkward_dir, "parquet"
    )
    Lake.from_file(spark, settings_path).run()
    return settings_path


@pytest.mark.parametrize(
    "name",
    [
        *(
            "sales_detail",
            "sales_rollup",
            "cohort_retention",
            "enrich_silver",
            "column_profile",
            "customers_upsert",
        ),
        *("gold_run_audit", "skipped_batches", "items_lost_before_gold"),
    ],
)
def test_query_on_stored_layers_matches_reference_sql(
    spark, settings_file, awkward_dir, name
):
    result_df = named_queries()[name](spark, settings_file)
    assert not any(awkward_dir in file for file in result_df.inputFiles())
    assert_matches_sql(result_df, awkward_dir, statement(name))


def test_state_audits_use_lake_settings(spark, inbox, tmp_path):
    inbox.deliver(
        single_sale_rows(1, "AK"), single_sale_rows(2, "CA"), single_sale_rows(3, None)
    )
    settings_path = write_settings(
        tmp_path, inbox.path, "parquet", expected_states=["AK"], default_state="Nowhere"
    )
    Lake.from_file(spark, settings_path).run()
    assert values(
        named_queries()["unexpected_states"](spark, settings_path), "state"
    ) == ["CA"]
    assert values(
        named_queries()["missing_state_audit"](spark, settings_path), "cause"
    ) == ["null_state"]
    for name in ("top_products_by_state", "cancellation_rates"):
        assert values(named_queries()[name](spark, settings_path), "state") == [
            "AK",
            "CA",
            "Nowhere",
        ]


def test_gold_audits_use_configured_silver_rules(spark, inbox, tmp_path):
    inbox.deliver({**single_sale_rows(1), ORDERS: [order_row(1, 1, " CANCELLED")]})
    silver_settings = {"silver_path": str(tmp_path / "silver"), "standardize": True}
    settings_path = write_settings(
        tmp_path, inbox.path, "parquet", silver=silver_settings
    )
    assert Lake.from_file(spark, settings_path).run().gold.skipped == [DAY_1]
    assert values(
        named_queries()["gold_run_audit"](spark, settings_path), "n_orders", "n_facts"
    ) == [(1, 0)]
    assert values(named_queries()["skipped_batches"](spark, settings_path)) == [
        (DAY_1, "no_facts")
    ]
    assert values(
        named_queries()["items_lost_before_gold"](spark, settings_path), "outcome"
    ) == ["cancelled"]


def test_folder_audits_report_status_of_job_output(spark, tmp_path):
    def run_audit(name, *columns):
        return values(named_queries()[name](spark, settings_path), *columns)

    settings_path = write_settings(tmp_path, str(tmp_path / "raw"), "csv")
    lake = Lake.from_file(spark, settings_path)
    for batch in (DAY_1, "a+b:c"):
        write_text_file(tmp_path, f"raw/raw_orders/{batch}/a.csv", "order_id\n1\n")
    lake.load_bronze([ORDERS])
    lake.silver_job(ORDERS).run(skip=["a+b:c"])
    lake.bronze.ledger(ORDERS).reopen(["a+b:c"])
    write_text_file(
        tmp_path, f"raw/raw_orders/{DAY_1}/late_20240309_000000.csv", "order_id\n2\n"
    )
    write_text_file(tmp_path, f"raw/raw_orders/{DAY_3}/a.csv", "order_id\n3\n")
    mtimes_before = get_file_mtimes(tmp_path)

    assert run_audit("pending_batches", "layer", "batch") == [
        ("Bronze", DAY_3),
        ("Silver", "a+b:c"),
    ]
    assert run_audit("unfinished_writes", "folder") == ["Bronze/raw_orders/a+b:c/"]
    assert run_audit("late_raw_files", "path") == [
        f"Raw/raw_orders/{DAY_1}/late_20240309_000000.csv"
    ]
    assert values(batch_status(lake).drop("table_name")) == [
        (DAY_1, "done", "done", 2, 1, 1),
        (DAY_3, "pending", "pending", 1, 1, 0),
        ("a+b:c", "unfinished", "pending", 1, 1, 0),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("name", "message"), [("pending_batches", "needs a folder of tables")]
)
def test_unsupported_lake_query_exits_with_error(
    spark, settings_file, capsys, name, message
):
    with pytest.raises(SystemExit):
        main(["query", name, settings_file], spark)
    assert message in capsys.readouterr().err


def test_cli_sets_model_holdout_cutoff(spark, inbox, tmp_path, capsys):
    inbox.deliver(single_sale_rows(1, batch=DAY_1), single_sale_rows(2, batch=DAY_2))
    command = [
        "query",
        "cancellation_risk",
        inbox.path,
        "--output",
        str(tmp_path / "out"),
        "--set",
    ]
    main([*command, "held_out_from", DAY_2], spark)
    assert values(spark.read.parquet(str(tmp_path / "out")), "order_id") == [2]
    with pytest.raises(SystemExit):
        main([*command, "misspelt", DAY_2], spark)
    assert "takes the parameters ['held_out_from']" in capsys.readouterr().err
