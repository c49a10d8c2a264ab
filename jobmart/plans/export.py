"""Build and export the wide postings, skills and companies tables for a selection."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from jobmart.execution import can_broadcast, run_concurrently, repartition_if_small
from jobmart.functions.values import numeric_advert_id
from jobmart.operators.wide import named_companies, widen_postings, widen_skills
from jobmart.schema import POSTING_DIMENSIONS, POSTING_KEY, SKILL_DICTIONARY, Dimension
from jobmart.sources.star import SELECT_ALL, Selection, StarSchema


class WideTables(NamedTuple):
    postings: DataFrame
    skills: DataFrame
    companies: DataFrame


def wide_postings(tables: StarSchema, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return postings enriched with the labels from their ten dimensions."""
    postings = repartition_if_small(tables.postings(selection), *POSTING_KEY)
    return widen_postings(postings, _read(tables, POSTING_DIMENSIONS))


def wide_skills(tables: StarSchema, selection: Selection = SELECT_ALL) -> DataFrame:
    """Denormalize skill facts. Orphans are kept with null dates unless filtering by region."""
    return widen_skills(
        _skills_with_dates(tables, selection), _read(tables, [SKILL_DICTIONARY])
    )


def wide_companies(tables: StarSchema, selection: Selection = SELECT_ALL) -> DataFrame:
    """Return the company name of each posting that has one."""
    return named_companies(tables.postings(selection))


def wide_tables(
    tables: StarSchema, selection: Selection = SELECT_ALL, in_id_order: bool = False
) -> WideTables:
    """Lazily build all three wide tables, optionally sorted by ascending ``general_id``."""
    if not in_id_order:
        builders = (wide_postings, wide_skills, wide_companies)
        return WideTables(*(build(tables, selection) for build in builders))
    postings = tables.postings(selection)
    skills = _skills_with_dates(tables, selection)
    return WideTables(
        _denormalize_and_sort(
            widen_postings, postings, _read(tables, POSTING_DIMENSIONS)
        ),
        _denormalize_and_sort(widen_skills, skills, _read(tables, [SKILL_DICTIONARY])),
        named_companies(postings).orderBy("general_id"),
    )


def export(
    tables: StarSchema, directory: str, selection: Selection = SELECT_ALL
) -> WideTables:
    """Write the three tables under ``directory``, each globally sorted by ``general_id``.

    Returns the tables read back from Parquet. Fails rather than overwriting an existing export.
    """
    sorted_tables = wide_tables(tables, selection, in_id_order=True)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{directory}/{name}")
        return tables.spark.read.schema(df.schema).parquet(f"{directory}/{name}")

    writes = (
        partial(write_table, name, df) for name, df in sorted_tables._asdict().items()
    )
    return WideTables(*run_concurrently(tables.spark, writes))


def _read(tables: StarSchema, dimensions: Iterable[Dimension]) -> dict[str, DataFrame]:
    return {dimension.table: tables.table(dimension.table) for dimension in dimensions}


def _skills_with_dates(tables: StarSchema, selection: Selection) -> DataFrame:
    posting_dates = tables.postings(selection).select(*POSTING_KEY, "grab_date")
    join_type = "left" if selection.regions is None else "inner"
    skills = repartition_if_small(tables.skills_to_join(selection), *POSTING_KEY)
    return skills.join(posting_dates, POSTING_KEY, join_type)


def _denormalize_and_sort(
    denormalize: Callable, facts: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Join facts to their dimensions and sort the result by ``general_id``.

    A wide row is about 20 times the size of its fact row. Broadcast joins preserve partitioning and
    row order, so when every dimension can be broadcast, the narrow facts are range-partitioned and
    sorted before the join. This avoids shuffling the labels or spilling them to disk.
    """
    if not all(can_broadcast(df) for df in dimensions.values()):
        return denormalize(facts, dimensions).orderBy("general_id")
    broadcast_dims = {name: broadcast(df) for name, df in dimensions.items()}
    sorted_facts = facts.repartitionByRange(numeric_advert_id()).sortWithinPartitions(
        numeric_advert_id()
    )
    # This no-op filter depends on row order, so the optimizer cannot drop the sort below the join.
    with_sort_barrier = sorted_facts.filter(monotonically_increasing_id() >= 0)
    # The final sort guarantees the order. Spark skips it when it knows the joins preserved it.
    return denormalize(with_sort_barrier, broadcast_dims).sortWithinPartitions(
        "general_id"
    )
