"""Maintenance queries that roll back recalled files and erase personal data from existing layers."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits.lake import RewriteAudit, customer_details
from smeltery.operators.erasure import RECENT_BATCHES, inactive_customers
from smeltery.plans.withdrawals import erase_customers, roll_back_files
from smeltery.queries.inputs import FolderInputs
from smeltery.runtime import materialize_bounded
from smeltery.tables import CUSTOMERS, ORDERS


def delivery_rollback(
    spark: SparkSession, data_dir: str, stamps: str = "20240223,20240224,20240225"
) -> DataFrame:
    """Build all layers, roll back files matching the timestamp prefixes in ``stamps``, and count changed rows."""
    lake = FolderInputs(spark, data_dir).new_lake(with_bronze=True)
    lake.run()
    audit = RewriteAudit(lake)
    roll_back_files(lake, stamps.split(","), announce=audit.note)
    return materialize_bounded(audit.changes())


def customer_erasure(
    spark: SparkSession, data_dir: str, recent_batches: int | str = RECENT_BATCHES
) -> DataFrame:
    """Build all layers, erase customers absent from recent batches, and return all remaining customer details."""
    lake = FolderInputs(spark, data_dir).new_lake(with_bronze=True)
    lake.run()
    customers = lake.bronze.read(CUSTOMERS)
    orders = lake.bronze.read(ORDERS)
    erase_customers(lake, inactive_customers(customers, orders, int(recent_batches)))
    return customer_details(lake, CUSTOMERS)
