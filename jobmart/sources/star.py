"""Storage-independent read interface for the star schema."""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, collect_set, lit

from jobmart.execution import can_broadcast, union_all
from jobmart.schema import POSTING_DIMENSIONS, POSTING_KEY, WAREHOUSE_SCHEMAS, Dimension


def _optional_isin(column: str, values: Collection | None) -> Column:
    return lit(True) if values is None else col(column).isin(list(values))


@dataclass(frozen=True)
class Selection:
    """Posting filters, combined with AND. ``None`` matches all rows and ``[]`` matches none.

    Years and months refer to the snapshot's catalogue entry, not to a posting's own dates,
    so they never match the postings of an uncatalogued snapshot.
    """

    snapshots: Collection[str] | None = None
    regions: Collection[str] | None = None
    years: Collection[int] | None = None
    months: Collection[int] | None = None

    def __post_init__(self):
        for name, value in vars(self).items():
            if isinstance(value, (str, int)):
                raise TypeError(
                    f"{name} must be a list of values, not the single value {value!r}"
                )

    @property
    def has_period(self) -> bool:
        return self.years is not None or self.months is not None

    def in_snapshots(self) -> Column:
        return _optional_isin("snapshot_id", self.snapshots)

    def in_regions(self) -> Column:
        return _optional_isin("region_code", self.regions)

    def in_period(self) -> Column:
        return _optional_isin("year", self.years) & _optional_isin("month", self.months)


SELECT_ALL = Selection()


class StarSchema(ABC):
    """Lazy access to the two fact tables, the snapshot catalogue and the eleven dimensions."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return one of the fourteen tables with its declared columns."""

    def calendar(self) -> DataFrame:
        """Return the id, region code, year and month of each catalogued snapshot."""
        return self.table("dim_snapshot").select(
            "snapshot_id", "region_code", "year", "month"
        )

    def snapshots(self) -> DataFrame:
        """Return the snapshot catalogue in chronological order."""
        return self.table("dim_snapshot").orderBy(
            "year", "month", "region_code", "snapshot_id"
        )

    def snapshot_ids(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the catalogued snapshot ids that match the snapshot, year and month filters."""
        predicate = selection.in_snapshots() & selection.in_period()
        return self.calendar().filter(predicate).select("snapshot_id")

    def postings(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the selected rows of ``fact_postings``."""
        postings_df = self._of_snapshots("fact_postings", selection)
        return (
            postings_df
            if selection.regions is None
            else postings_df.filter(selection.in_regions())
        )

    def skills(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return the selected rows of ``fact_skills``, joining postings only to filter by region."""
        skills_df = self.skills_to_join(selection)
        if selection.regions is None:
            return skills_df
        return skills_df.join(self.postings(selection), POSTING_KEY, "left_semi")

    def skills_with_postings(
        self,
        selection: Selection = SELECT_ALL,
        columns: Iterable[str] = ("region_code", "grab_date"),
    ) -> DataFrame:
        """Join skill rows to the selected postings, adding the given posting columns."""
        postings_df = self.postings(selection).select(*POSTING_KEY, *columns)
        return self.skills_to_join(selection).join(postings_df, POSTING_KEY)

    def skills_to_join(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Return skill rows pre-filtered by snapshot, for callers that join them to postings.

        Skill facts have no region column. Unless the postings can be broadcast, first find the
        snapshots that contain a selected region, so the others are neither scanned nor shuffled.
        """
        skills_df = self._of_snapshots("fact_skills", selection)
        if selection.regions is None:
            return skills_df
        posting_keys_df = self.postings(selection).select(POSTING_KEY)
        if can_broadcast(posting_keys_df):
            return skills_df
        snapshot_ids = posting_keys_df.agg(collect_set("snapshot_id")).scalar()
        return skills_df.filter(array_contains(snapshot_ids, col("snapshot_id")))

    def look_up(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Left join dimension attributes to ``df``. They are null for null or unmatched keys."""
        dimension_df = self.table(dimension.table).select(dimension.key, *attributes)
        return df.join(dimension_df, dimension.key, "left")

    def dimension_entries(
        self, dimensions: Iterable[Dimension] = POSTING_DIMENSIONS
    ) -> DataFrame:
        """Union dimensions into one DataFrame of ``dim_table``, ``dim_key`` and ``attributes``."""
        return union_all(
            self.table(dimension.table).select(
                lit(dimension.table).alias("dim_table"),
                col(dimension.key).alias("dim_key"),
                array(*dimension.attributes).alias("attributes"),
            )
            for dimension in dimensions
        )

    def register_views(self, names: Iterable[str] = tuple(WAREHOUSE_SCHEMAS)) -> None:
        """Register the current state of the given tables as temporary views in this session."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def sql(self, statement: str, *parameters) -> DataFrame:
        """Run Spark SQL over the tables. Each ``?`` is a bound parameter, never interpolated."""
        tokens = set(re.findall(r"\w+", statement.lower()))
        self.register_views(name for name in WAREHOUSE_SCHEMAS if name in tokens)
        return self.spark.sql(statement, args=list(parameters))

    def _of_snapshots(self, name: str, selection: Selection) -> DataFrame:
        """Filter a fact table to the selected snapshots, pruning all other partitions."""
        if selection.snapshots is None:
            facts_df = self.table(name)
        else:
            facts_df = self._covering(name, selection.snapshots).filter(
                selection.in_snapshots()
            )
        if selection.has_period:
            facts_df = facts_df.join(
                self.snapshot_ids(selection), "snapshot_id", "left_semi"
            )
        return facts_df

    def _covering(self, name: str, snapshot_ids: Collection[str]) -> DataFrame:
        """Return a superset of a fact table's rows for ``snapshot_ids``."""
        return self.table(name)
