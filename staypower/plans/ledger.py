"""Customer totals updated incrementally with each load, avoiding a recompute over the full history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, lit, struct, when

from staypower.functions.lines import invoiced_on_or_before
from staypower.functions.numbers import sum_or_zero
from staypower.operators.cleaning import filter_sales
from staypower.operators.countries import most_frequent_country
from staypower.operators.customers import (
    avg_order_value,
    unpivot_invoices_and_products,
    merged_line_aggregates,
    additive_customer_totals,
    value_counts,
)
from staypower.operators.features import to_profiles, aggregate_by_customer_country
from staypower.reporting import log
from staypower.sources import schemas
from staypower.sources.batches import BucketedTable, UpsertTable, key_filter

# Per-bucket limit for a shuffle hash join. At two values per line, the hash table is about 100 MB.
MAX_HASHED_LINES = 400_000


class IncrementalTotalsStore:
    """Persistent customer totals, with the distinct invoices and products already counted in them.

    Each load writes only the affected customers and previously unseen values. The counted-values table is
    nearly as large as the full line history, so a small load reads only the pages containing its customers'
    values, and a large load uses a bucketed read to avoid shuffling them.
    """

    _MEASURES = schemas.CUSTOMER_TOTALS

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{self._MEASURES}, first_load bigint, last_load bigint"
        self._totals = UpsertTable(spark, f"{path}/totals", schema, "customer_id")
        self._counted = BucketedTable.open(
            spark, f"{path}/counted", schemas.COUNTED_VALUES
        )

    def read(self) -> DataFrame:
        """Return the current totals, with the first and last load numbers in which each customer made a purchase."""
        return self._totals.read().withColumn("avg_order_value", avg_order_value())

    def merge(self, lines: DataFrame, load_no: int) -> None:
        """Upsert customer totals from a load. Loads are numbered sequentially from 0; replaying one is a no-op."""
        last_load = self._totals.last_batch()
        next_load = 0 if last_load is None else last_load + 1
        if 0 <= load_no < next_load:
            log.info("Load %d is in the totals already", load_no)
            return
        if load_no != next_load:
            raise ValueError(
                f"Load {next_load} is the next to merge, not load {load_no}"
            )

        # The totals are written last and commit the load; values from an interrupted attempt are ignored.
        new_values = self._counted.append(
            self._unseen_values(self._sales(lines), load_no), load_no
        )

        purchase_load = when(col("line_count") > 0, lit(load_no).cast("bigint"))
        updates = self._measure(lines, new_values).withColumns(
            {"first_load": purchase_load, "last_load": purchase_load}
        )
        self._totals.upsert(
            self._combine(updates, self._stored_for(lines, load_no)), load_no
        )

    def _sales(self, lines: DataFrame) -> DataFrame:
        return filter_sales(lines)

    def _measure(self, lines: DataFrame, new_values: DataFrame) -> DataFrame:
        return additive_customer_totals(self._sales(lines), new_values)

    def _combine(self, updates: DataFrame, stored: DataFrame) -> DataFrame:
        return (
            updates.unionByName(stored)
            .groupBy("customer_id")
            .agg(*_merge_aggregates("frequency", "unique_products"))
        )

    def _stored_for(self, lines: DataFrame, load_no: int) -> DataFrame:
        stored = self._totals.read()
        customer_ids = lines.select("customer_id").dropna().distinct()
        if not load_no:
            return stored
        predicate = key_filter(customer_ids, "customer_id")
        return (
            stored.join(customer_ids, "customer_id", "semi")
            if predicate is None
            else stored.where(predicate)
        )

    def _unseen_values(self, sales: DataFrame, load_no: int) -> DataFrame:
        values = self._counted.aligned(unpivot_invoices_and_products(sales).distinct())
        if not load_no:
            return values
        # If the load's rows for each bucket fit in memory, use a hash join to avoid sorting the stored values.
        join_hint = (
            "shuffle_hash"
            if sales.count() / self._counted.buckets <= MAX_HASHED_LINES
            else "merge"
        )
        stored_values = self._counted.read_near(
            unpivot_invoices_and_products(sales), before=load_no
        )
        seen_values = stored_values.join(values.hint(join_hint), values.columns, "semi")
        return values.join(seen_values.hint(join_hint), values.columns, "anti")


class IncrementalProfileStore(IncrementalTotalsStore):
    """Incremental store of each customer's churn model inputs at the `as_of` time, built from raw invoice lines."""

    _SUMS = ("frequency", "unique_products", "units_sold", "units_returned")
    _MEASURES = (
        f"{schemas.CUSTOMER_TOTALS}, units_sold bigint, units_returned bigint, "
        "country string, countries array<struct<country: string, lines: bigint>>"
    )

    def __init__(self, spark: SparkSession, path: str, as_of: datetime):
        super().__init__(spark, path)
        self._moment = as_of

    def last_changed_profiles(self) -> DataFrame:
        """Return the profiles changed by the latest load, including `last_load`."""
        return to_profiles(self._totals.last_changes(), self._moment, "last_load")

    def _sales(self, lines: DataFrame) -> DataFrame:
        return filter_sales(lines).where(invoiced_on_or_before(self._moment))

    def _measure(self, lines: DataFrame, new_values: DataFrame) -> DataFrame:
        counts = new_values.groupBy("customer_id").agg(*value_counts())
        return aggregate_by_customer_country(lines, self._moment).unionByName(
            counts, allowMissingColumns=True
        )

    def _combine(self, updates: DataFrame, stored: DataFrame) -> DataFrame:
        partials = updates.unionByName(
            stored.drop("country", "countries"), allowMissingColumns=True
        )
        partials = partials.unionByName(
            stored.select("customer_id", inline("countries")), allowMissingColumns=True
        )
        by_country = partials.groupBy("customer_id", "country").agg(
            F.sum("lines").alias("lines"), *_merge_aggregates(*self._SUMS)
        )
        countries = collect_list(struct("country", "lines")).alias("countries")
        return by_country.groupBy("customer_id").agg(
            *_merge_aggregates(*self._SUMS), most_frequent_country(), countries
        )


def _merge_aggregates(*sum_columns: str) -> list[Column]:
    """Return the aggregate expressions that merge stored metrics with those of a new load."""
    load_range = F.min("first_load").alias("first_load"), F.max("last_load").alias(
        "last_load"
    )
    return [
        *merged_line_aggregates(),
        *(sum_or_zero(col(name)).alias(name) for name in sum_columns),
        *load_range,
    ]
