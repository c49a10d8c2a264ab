"""Time-based train/test split shared by the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from jobmart.sources.star import StarSchema

FIRST_TEST_YEAR = 2026


def split_by_year(
    tables: StarSchema, facts: DataFrame, first_test_year: int
) -> DataFrame:
    """Return catalogued ``facts``, with ``is_training`` true for years before ``first_test_year``."""
    is_training = (col("year") < first_test_year).alias("is_training")
    return facts.join(
        tables.calendar().select("snapshot_id", is_training), "snapshot_id"
    )


class EmptyTrainingSetError(ValueError):
    """Raised when there are postings to score but none to train on."""
