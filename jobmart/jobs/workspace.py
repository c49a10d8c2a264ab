"""Helpers that set up the folders and warehouses used by jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from jobmart.schema import WAREHOUSE_SCHEMAS, Dimension
from jobmart.sources.folders import Directory, PackedFolder
from jobmart.sources.scratch import resolve_output_folder
from jobmart.sources.storage import Location
from jobmart.sources.tables import TableFolder, read_table, table_path
from jobmart.sources.warehouse import Warehouse


def open_supplier_folder(spark: SparkSession, data_dir: str) -> PackedFolder:
    """Open the supplier's folder, backed by the ``drop_files`` table."""
    return PackedFolder(spark, table_path(data_dir, "drop_files"), "remote")


def open_landing_folder(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> Directory:
    """Open a directory for new downloads, overlaid on the landed files in ``drop_files``."""
    packed = PackedFolder(spark, table_path(data_dir, "drop_files"), "landing")
    path = resolve_output_folder(spark, landing_dir, "landing")
    Location(spark, path).make_folder()
    return Directory(spark, path, packed)


def get_or_create_warehouse(
    spark: SparkSession, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, creating an empty one if needed."""
    return Warehouse.initialise(
        spark, resolve_output_folder(spark, warehouse_dir, "warehouse")
    )


def shallow_clone_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``; if new, make it a shallow clone of ``data_dir``."""
    root = resolve_output_folder(spark, warehouse_dir, "warehouse")
    return Warehouse.initialise(spark, root, base=data_dir)


def deep_clone_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``; if new, copy all source rows into its own files."""
    source = TableFolder(spark, data_dir)
    tables = {name: source.table(name) for name in WAREHOUSE_SCHEMAS}
    return _seed_warehouse(get_or_create_warehouse(spark, warehouse_dir), tables)


def clone_catalogue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``; if new, seed it with only the source catalogue."""
    catalogue = read_table(spark, data_dir, "dim_snapshot")
    return _seed_warehouse(
        get_or_create_warehouse(spark, warehouse_dir), {"dim_snapshot": catalogue}
    )


def clone_dimensions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    dimensions: Iterable[Dimension],
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``; if new, seed it with only the given dimensions."""
    source = TableFolder(spark, data_dir)
    tables = {
        dimension.table: source.table(dimension.table) for dimension in dimensions
    }
    return _seed_warehouse(get_or_create_warehouse(spark, warehouse_dir), tables)


def _seed_warehouse(warehouse: Warehouse, tables: dict[str, DataFrame]) -> Warehouse:
    if not warehouse.holds_data():
        warehouse.import_tables(tables)
    return warehouse
