"""Import externally prepared tables, enforcing primary key constraints."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    when,
)

from jobmart.execution import repartition_by_row_count, union_all
from jobmart.schema import FACT_TABLES, PRIMARY_KEYS, WAREHOUSE_SCHEMAS
from jobmart.sources.findings import report
from jobmart.sources.scratch import ScratchTable
from jobmart.sources.warehouse import IMPORT_LABEL, Warehouse

_VIOLATION_COLUMNS = {
    "null_key": "n_null_keys",
    "repeated": "n_repeated_keys",
    "stored": "n_stored_keys",
}
_COUNT_COLUMNS = ("n_offered", *_VIOLATION_COLUMNS.values())


class ImportOutcome(NamedTuple):
    """Import result, with a per-table ``summary`` and the path of any key violation ``report``."""

    accepted: bool
    summary: DataFrame
    report: str | None


def import_checked(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> ImportOutcome:
    """Atomically append rows to any of the fourteen tables if all primary keys are valid.

    For each ``table_name``, the summary counts incoming rows, rows with a null key column, and
    non-null keys that are duplicated in the input or already exist in the warehouse. A rejected
    import leaves all tables unchanged and writes each invalid ``key``, with its table and
    ``fault``, to a report.
    """
    if not tables or tables.keys() - PRIMARY_KEYS:
        raise ValueError(f"offer one or more of the tables {', '.join(PRIMARY_KEYS)}")
    pinned_warehouse = warehouse.as_of()
    typed_tables = {name: df.to(WAREHOUSE_SCHEMAS[name]) for name, df in tables.items()}
    key_audit = ScratchTable(
        _audit_keys(typed_tables, pinned_warehouse), n_faulty=count("key")
    )
    report_path = None
    if key_audit.metrics["n_faulty"]:
        reasons = array(
            *(
                when(col(count_col) > 0, reason)
                for reason, count_col in _VIOLATION_COLUMNS.items()
            )
        )
        violations = key_audit.rows.select(
            "table_name", "key", explode(array_compact(reasons))
        )
        report_path = report(
            violations.toDF("table_name", "key", "fault"),
            "refused keys",
            pinned_warehouse.report_dir,
        )
    else:
        load = pinned_warehouse.begin_load(IMPORT_LABEL)
        load.write_all(typed_tables)
        load.publish()
    table_names = warehouse.spark.tvf.explode(lit(list(PRIMARY_KEYS))).toDF(
        "table_name"
    )
    totals = key_audit.rows.groupBy("table_name").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    summary = table_names.join(totals, "table_name", "left").fillna(0)
    return ImportOutcome(report_path is None, summary, report_path)


def _audit_keys(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Return counts per invalid ``key``, grouping each table's valid keys under a null key."""

    def select_keys(name: str, df: DataFrame, is_incoming: bool) -> DataFrame:
        keys = df.select(lit(name), array(*PRIMARY_KEYS[name]), lit(is_incoming))
        return keys.toDF("table_name", "key", "is_offered")

    incoming_keys = (select_keys(name, df, True) for name, df in tables.items())
    existing_keys = (select_keys(name, warehouse.table(name), False) for name in tables)
    keys = union_all([*incoming_keys, *existing_keys])
    # Nearly all keys are distinct fact keys, so map-side aggregation would not reduce the shuffle.
    n_facts = keys.filter(col("table_name").isin(*FACT_TABLES)).count()
    key_counts = (
        repartition_by_row_count(keys, n_facts, "table_name", "key")
        .groupBy("table_name", "key")
        .agg(count_if("is_offered").alias("n_offered"), count("*").alias("n_rows"))
        .filter("n_offered > 0")
    )
    n_incoming = col("n_offered")
    has_null = exists("key", isnull)
    invalid_key = when(has_null | (col("n_rows") > 1), col("key"))
    flagged_keys = key_counts.withColumn("has_null", has_null).withColumn(
        "key", invalid_key
    )
    is_non_null = ~col("has_null")
    return flagged_keys.groupBy("table_name", "key").agg(
        F.sum(n_incoming).alias("n_offered"),
        F.sum(when(is_non_null, 0).otherwise(n_incoming)).alias("n_null_keys"),
        count_if(is_non_null & (n_incoming > 1)).alias("n_repeated_keys"),
        count_if(is_non_null & (col("n_rows") > n_incoming)).alias("n_stored_keys"),
    )
