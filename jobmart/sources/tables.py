"""Read a directory of plain Parquet tables, each named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from jobmart import schema
from jobmart.functions.values import zero_if_null
from jobmart.schema import DELIVERY_SCHEMAS, WAREHOUSE_SCHEMAS, Dimension
from jobmart.sources.star import StarSchema

# In this layout, these seven dimensions are stored in a single table, ``dim_lookups``.
_LOOKUP_DIMENSIONS = {
    dimension.table: dimension
    for dimension in (
        schema.CONTRACT,
        schema.EDUCATION,
        schema.EXPERIENCE,
        schema.WORKING_HOURS,
        schema.SALARY_BAND,
        schema.PROFESSION,
        schema.JOB_BOARD,
    )
}
_LOOKUP_ATTRIBUTES = (*schema.PROFESSION.attributes[1:], *schema.JOB_BOARD.attributes)
_ROW_COUNTS = {"n_postings": "fact_postings", "n_skills": "fact_skills"}
FILE_SCHEMAS = {
    **{
        name: table_schema
        for name, table_schema in WAREHOUSE_SCHEMAS.items()
        if name not in _LOOKUP_DIMENSIONS
    },
    **DELIVERY_SCHEMAS,
    "dim_lookups": schema.struct_of(
        "dim_table", "dim_key", "dim_label", *_LOOKUP_ATTRIBUTES
    ),
    "dim_snapshot": StructType(
        [
            field
            for field in WAREHOUSE_SCHEMAS["dim_snapshot"]
            if field.name not in _ROW_COUNTS
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(FILE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class TableFolder(StarSchema):
    """A read-only star schema over a directory of Parquet tables, as exported by another system."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        if name in _LOOKUP_DIMENSIONS:
            return self._lookup(_LOOKUP_DIMENSIONS[name])
        if name == "dim_snapshot":
            return self._counted_catalogue()
        return self._read(name)

    def calendar(self) -> DataFrame:
        return self._read("dim_snapshot").select(
            "snapshot_id", "region_code", "year", "month"
        )

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _lookup(self, dimension: Dimension) -> DataFrame:
        attribute_exprs = (
            name if name in _LOOKUP_ATTRIBUTES else f"dim_label AS {name}"
            for name in dimension.attributes
        )
        dimension_df = self._read("dim_lookups").filter(
            col("dim_table") == dimension.table
        )
        return dimension_df.selectExpr(f"dim_key AS {dimension.key}", *attribute_exprs)

    def _counted_catalogue(self) -> DataFrame:
        catalogue_df = self._read("dim_snapshot")
        for count_column, fact_table in _ROW_COUNTS.items():
            counts_df = (
                self._read(fact_table)
                .groupBy("snapshot_id")
                .agg(count("*").alias(count_column))
            )
            catalogue_df = catalogue_df.join(counts_df, "snapshot_id", "left")
        columns = WAREHOUSE_SCHEMAS["dim_snapshot"].names
        return catalogue_df.select(
            *(zero_if_null(c) if c in _ROW_COUNTS else c for c in columns)
        )
