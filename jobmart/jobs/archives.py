"""Jobs that inspect the supplier's archives without loading them into the warehouse.

Jobs that read records list every invalid archive in a table under ``report_dir`` and log the
table's path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobmart.jobs.workspace import open_supplier_folder
from jobmart.schema import COMPANIES_FILE, POSTINGS_FILE, SKILLS_FILE, ArchiveKind
from jobmart.sources.archives import unpack
from jobmart.sources.records import CsvArchives, build_header_report
from jobmart.sources.scratch import resolve_output_folder


def unpack_archives(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Extract every single-entry zip into a folder of CSV files, and report invalid archives."""
    files = open_supplier_folder(spark, data_dir).files()
    return unpack(files, resolve_output_folder(spark, csv_dir, "csv")).drop(
        "entry_path"
    )


def check_archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's required, optional and unexpected columns to detect schema drift."""
    return build_header_report(open_supplier_folder(spark, data_dir).files())


def read_postings_csv(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Read all records from valid postings archives as 52 string columns matched by name."""
    return _archives(spark, data_dir, POSTINGS_FILE, report_dir).numbered_records(
        POSTINGS_FILE
    )


def read_companies_csv(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Read all records from valid company archives, distinguishing null names from empty ones."""
    return _archives(spark, data_dir, COMPANIES_FILE, report_dir).numbered_records(
        COMPANIES_FILE
    )


def read_skills_csv(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Read valid skills archives as 33 string columns matched case-insensitively by name."""
    return (
        _archives(spark, data_dir, SKILLS_FILE, report_dir)
        .records(SKILLS_FILE)
        .drop("row_id")
    )


def _archives(
    spark: SparkSession, data_dir: str, kind: ArchiveKind, report_dir: str | None
) -> CsvArchives:
    files = open_supplier_folder(spark, data_dir).files()
    return CsvArchives(
        files.filter(col("file_name").endswith(kind.suffix)), report_dir=report_dir
    )
