"""Gold star schema: one fact row per sales line, with customer, product and date dimensions.

Customers and products are SCD Type 2: one member per version, valid from the batch it arrived in. A fact
references the version effective in its own batch, or the dimension's unknown member. Surrogate keys come
from an append-only registry, so they stay stable when a batch is reloaded.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import key_date
from smeltery.locations import Location
from smeltery.operators.counting import union_by_name
from smeltery.operators.dedupe import batch_slices, top_per_group
from smeltery.operators.history import changes
from smeltery.operators.joins import keep_matched, anti_join, lookup, versions_as_of
from smeltery.operators.ranking import rank_all
from smeltery.operators.retyping import cast_for_sales
from smeltery.operators.sales import build_sales_lines
from smeltery.runtime import (
    ROWS_PER_TASK,
    coarse_joins,
    is_small,
    map_concurrently,
    materialize_bounded,
    create_small_df,
)
from smeltery.sinks.ledger import Ledger, split_into_steps
from smeltery.sinks.partitioned import PartitionedTable, rebalance_for_write
from smeltery.sources.base import BatchSource, combine_versions
from smeltery.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    ColumnTypes,
    Frames,
    Table,
    Versions,
)

UNKNOWN_KEY = 0

_MEASURES = ("order_item_id", "order_id", "quantity", "total_sales")
_KEYS = ("customer_key", "product_key", "date_key")
# Sentinel batch for the unknown member. It sorts before all other batches.
_MIN_BATCH = ""
# Slices are hash-partitioned across tasks, so each task must have capacity for several.
_ROWS_PER_SLICE = ROWS_PER_TASK // 4


class VersionedDimension:
    """SCD Type 2 customer or product dimension, partitioned by the ``batch`` in which each version starts.

    Attributes:
        key: Name of the surrogate key column.
        members: The stored dimension table.
    """

    def __init__(
        self, folder: Location, key: str, natural_key: str, types: ColumnTypes
    ) -> None:
        spark = folder.spark
        key_types = {key: "bigint", natural_key: types[natural_key]}
        self.key = key
        self.members = PartitionedTable(
            spark, folder.uri, {**key_types, **types, "batch": "string"}
        )
        self._natural_key = natural_key
        self._attributes = [name for name in types if name != natural_key]
        registry_types = {**key_types, "batch": "string", "after": "bigint"}
        self._register = PartitionedTable(
            spark, (folder / "_keys").uri, registry_types, ("after",)
        )

    def read(self) -> DataFrame:
        """Read the dimension with a ``valid_from`` column, which is null for the unknown member."""
        return self.members.read().withColumn(
            "valid_from", F.when(F.col(self.key) != UNKNOWN_KEY, F.col("batch"))
        )

    def load(self, rows: DataFrame, batches: Collection[str]) -> None:
        """Overwrite the partitions of consecutive ``batches`` with the new versions found in their silver ``rows``."""
        key_columns = [self._natural_key]
        stored_batches = self.members.parts()
        history_df = self.members.read(
            [batch for batch in stored_batches if batch < min(batches)]
        )
        effective_df = top_per_group(
            keep_matched(history_df, rows, key_columns),
            key_columns,
            [F.desc("batch")],
            1,
        )
        columns = [*key_columns, "batch", *self._attributes]
        versions_df = changes(
            effective_df.select(columns).union(rows.select(columns)),
            self._natural_key,
            self._attributes,
        )
        new_versions_df = materialize_bounded(
            versions_df.filter(F.col("batch") >= min(batches)).select(columns)
        )
        members_df = self._with_keys(new_versions_df)
        if _MIN_BATCH in batches or _MIN_BATCH not in stored_batches:
            types = {self.key: "bigint", "batch": "string"}
            members_df = union_by_name(
                [
                    members_df,
                    create_small_df(
                        rows.sparkSession, types, [(UNKNOWN_KEY, _MIN_BATCH)]
                    ),
                ]
            )
        self.members.replace(rebalance_for_write(members_df, "batch"), batches)

    def keys_in_force(self, uses: DataFrame) -> DataFrame:
        """Return the effective surrogate key for each natural key and batch in ``uses``."""
        members_df = keep_matched(self.members.read(), uses, [self._natural_key])
        return versions_as_of(
            uses, members_df, self._natural_key, {self.key: self.key}
        ).fillna({self.key: UNKNOWN_KEY})

    def with_key(self, rows: DataFrame, uses: DataFrame) -> DataFrame:
        """Add the surrogate key as of each row's batch. ``uses`` must have the same natural keys and batches."""
        return lookup(
            rows, self.keys_in_force(uses), [self._natural_key, "batch"]
        ).fillna({self.key: UNKNOWN_KEY})

    def _with_keys(self, versions_df: DataFrame) -> DataFrame:
        """Assign the next surrogate keys to unregistered versions, then look up every version's key in the registry."""
        join_keys = [self._natural_key, "batch"]
        registry_df = self._register.read()
        max_key = registry_df.agg(F.max(self.key)).first()[0] or UNKNOWN_KEY
        unregistered_df = rank_all(
            anti_join(versions_df.select(join_keys), registry_df, join_keys), join_keys
        ).rows
        self._register.append(
            unregistered_df.withColumns(
                {self.key: F.col("place") + max_key, "after": F.lit(max_key)}
            )
        )
        return lookup(versions_df, self._register.read().drop("after"), join_keys)


class StarSchema:
    """The fact table and its three dimensions, stored under ``<root>/table=<name>/``.

    Args:
        spark: Spark session.
        root: Root directory of the gold layer.
        tables: The four source tables, if their schemas differ from the defaults.
    """

    def __init__(
        self, spark: SparkSession, root: str, tables: Sequence[Table] = TABLES
    ) -> None:
        self._tables = tables
        empty_dfs = self._for_sales(
            {table: create_small_df(spark, table.stamped_types) for table in tables}
        )

        def get_location(name: str) -> Location:
            return Location(spark, root) / f"table={name}"

        def create_dimension(
            name: str, table: Table, *attributes: str
        ) -> VersionedDimension:
            types = dict(empty_dfs[table].select(table.key, *attributes).dtypes)
            return VersionedDimension(
                get_location(f"dim_{name}"), f"{name}_key", table.key, types
            )

        self.customers = create_dimension(
            "customer", CUSTOMERS, "address", "city", "state"
        )
        self.products = create_dimension(
            "product", PRODUCTS, "product_name", "category", "price"
        )
        date_types = {"date_key": "bigint", "sales_date": "date", "year": "int"}
        self.dates = PartitionedTable(
            spark, get_location("dim_date").uri, date_types, ("year",)
        )
        measure_types = dict(
            build_sales_lines(empty_dfs, details=()).select(*_MEASURES).dtypes
        )
        fact_types = {
            **measure_types,
            **dict.fromkeys(_KEYS, "bigint"),
            "batch": "string",
        }
        self.facts = PartitionedTable(
            spark, get_location("fact_sales_lines").uri, fact_types
        )
        self._ledger = Ledger(self.facts.location)

    def pending(self, silver: BatchSource) -> Versions:
        """Return the first new or changed batch and all later ones, whose dimension versions may depend on it."""
        input_versions = combine_versions(
            [silver.versions(table) for table in self._tables]
        )
        changed = self._ledger.pending(input_versions)
        return {
            batch: input_versions[batch]
            for batch in sorted(input_versions)
            if changed and batch >= min(changed)
        }

    def catch_up(self, silver: BatchSource, step_size: int | None = None) -> list[str]:
        """Load the pending batches, oldest first and ``step_size`` at a time, and return their names."""
        pending = self.pending(silver)
        self._ledger.reopen(pending)
        for step in split_into_steps(pending, step_size):
            self._load(
                self._for_sales(
                    {table: silver.read(table, step) for table in self._tables}
                ),
                step,
            )
            self._ledger.record(step)
        return list(pending)

    def read(self) -> DataFrame:
        """Read the facts of all completed batches, joined to the three dimensions."""
        customers_df = self.customers.read().selectExpr(
            "customer_key",
            "customer_id",
            "valid_from AS customer_from",
            "city",
            "state",
        )
        products_df = self.products.read().selectExpr(
            "product_key",
            "product_id",
            "valid_from AS product_from",
            "category",
            "price AS list_price",
        )
        facts_df = self.facts.read(self._ledger.versions())
        columns = ["batch", *_MEASURES]
        for key, dimension_df in zip(
            _KEYS,
            (customers_df, products_df, self.dates.read().drop("year")),
            strict=True,
        ):
            facts_df = lookup(facts_df, dimension_df, [key], "inner")
            columns = columns + dimension_df.columns
        return facts_df.select(columns)

    def _load(self, silver: Frames, batches: Collection[str]) -> None:
        """Load dimensions and facts. Orders and products are keyed first to avoid extra joins on the many sales lines."""
        dimensions = {CUSTOMERS: self.customers, PRODUCTS: self.products}
        map_concurrently(
            self.facts.spark,
            lambda table: dimensions[table].load(silver[table], batches),
            dimensions,
        )
        keyed_dfs = {
            ORDERS: self.customers.with_key(silver[ORDERS], silver[ORDERS]),
            PRODUCTS: self.products.keys_in_force(silver[PRODUCTS]),
        }
        surrogate_keys = [self.customers.key, self.products.key]
        date_key = F.coalesce(F.col("order_date").cast("bigint"), F.lit(UNKNOWN_KEY))
        with coarse_joins(self.facts.spark) as can_slice:
            partition_expr = _order_partition_expr(silver) if can_slice else None
            lines_df = build_sales_lines(
                {**silver, **keyed_dfs},
                details=(),
                also=surrogate_keys,
                slices=partition_expr,
            )
            facts_df = lines_df.withColumn("date_key", date_key).select(
                *self.facts.types
            )
            self.facts.replace(
                (
                    rebalance_for_write(facts_df, "batch")
                    if partition_expr is None
                    else facts_df
                ),
                batches,
            )
        self._add_dates(self.facts.read(batches))

    def _add_dates(self, facts_df: DataFrame) -> None:
        """Append the dates in ``facts_df`` that are missing from the date dimension."""
        unknown_df = create_small_df(
            facts_df.sparkSession, {"date_key": "bigint"}, [(UNKNOWN_KEY,)]
        )
        date_string = F.when(
            F.col("date_key") != UNKNOWN_KEY, F.format_string("%08d", "date_key")
        )
        dates_df = (
            facts_df.select("date_key")
            .union(unknown_df)
            .distinct()
            .withColumn("sales_date", key_date(date_string))
        )
        new_dates_df = anti_join(dates_df, self.dates.read(), ["date_key"])
        self.dates.append(
            rebalance_for_write(
                new_dates_df.withColumn("year", F.zeroifnull(F.year("sales_date"))),
                "year",
            )
        )

    def _for_sales(self, frames: Mapping[Table, DataFrame]) -> Frames:
        return {
            table: cast_for_sales(df, table, self._tables)
            for table, df in frames.items()
        }


def _order_partition_expr(silver: Frames) -> Column | None:
    """Return an expression that co-partitions orders and items, so their join and the write share one shuffle.

    Returns None for small inputs, or if an order is too large for a slice, which needs a join that Spark can split.
    """
    keys_df = union_by_name(
        silver[table].select(ORDERS.key, "batch") for table in (ORDERS, ITEMS)
    )
    return None if is_small(keys_df) else batch_slices(keys_df, ORDERS, _ROWS_PER_SLICE)
