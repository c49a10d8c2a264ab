"""Denormalize the star schema into wide tables for downstream consumers.

The tables use the supplier's column names and order, with a numeric ``general_id``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from jobmart.execution import can_broadcast, get_target_parallelism
from jobmart.functions.dates import split_date
from jobmart.functions.values import non_empty, numeric_advert_id
from jobmart.schema import POSTING_DIMENSIONS, SKILL, SKILL_DICTIONARY, SKILLS_FILE

# The column order that downstream consumers expect in the wide postings table.
WIDE_POSTING_COLUMNS = (
    "general_id",
    "year_grab_date",
    "month_grab_date",
    "day_grab_date",
    "year_expire_date",
    "month_expire_date",
    "day_expire_date",
    "idcity",
    "idprovince",
    "idregion",
    "idmacro_region",
    "idcountry",
    "city",
    "province",
    "region",
    "macro_region",
    "country",
    "idcontract",
    "contract",
    "ideducational_level",
    "educational_level",
    "idsector",
    "sector",
    "idmacro_sector",
    "macro_sector",
    "idcategory_sector",
    "category_sector",
    "idexperience",
    "experience",
    "idworking_hours",
    "working_hours",
    "idsalary",
    "salary",
    "salaryvalue",
    "cp2021_id_level_5",
    "cp2021_id_level_4",
    "cp2021_id_level_3",
    "cp2021_id_level_2",
    "cp2021_id_level_1",
    "cp2021_level_5",
    "cp2021_level_4",
    "cp2021_level_3",
    "cp2021_level_2",
    "cp2021_level_1",
    "source",
    "source_category_analysis",
    "source_relevance",
    "idesco_level_4",
    "idesco_level_5",
    "uri",
    "esco_level_5",
    "esco_level_4",
    "snapshot_id",
    "region_code",
    "companyname",
)

# The supplier's skill headers are uppercase, except for the "v" in ESCO_v0101_DESCRIPTION.
_SKILL_HEADERS = {column: column.upper() for column in SKILL_DICTIONARY.columns} | {
    "esco_v0101_description": "ESCO_v0101_DESCRIPTION"
}


def widen_postings(
    postings: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Denormalize postings to 55 columns. Null or unmatched codes are kept with null labels."""
    date_parts = split_date("grab_date") | split_date("expire_date")
    wide_df = postings.withColumns({"general_id": numeric_advert_id(), **date_parts})
    for dimension in POSTING_DIMENSIONS:
        wide_df = wide_df.join(dimensions[dimension.table], dimension.key, "left")
    return wide_df.selectExpr(*WIDE_POSTING_COLUMNS)


def widen_skills(
    dated_skills: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Denormalize skill facts to 34 columns. Each fact must include its posting's ``grab_date``."""
    columns = (
        f"{name} AS {_SKILL_HEADERS.get(name, name)}" for name in SKILLS_FILE.columns
    )
    facts = dated_skills.withColumns(
        {"general_id": numeric_advert_id(), **split_date("grab_date")}
    )
    skill_dim = dimensions[SKILL_DICTIONARY.table]
    join_keys = [SKILL]
    if not can_broadcast(skill_dim):
        # The join is skewed: one skill has 10% of the facts. Salt the key to spread it over tasks.
        n_salts = get_target_parallelism(facts.sparkSession) // 2 + 1
        facts = facts.withColumn("salt", pmod(F.hash("general_id"), n_salts))
        skill_dim = skill_dim.withColumn(
            "salt", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        join_keys.append("salt")
    return facts.join(skill_dim, join_keys, "left").selectExpr(*columns, "snapshot_id")


def named_companies(postings: DataFrame) -> DataFrame:
    """Return ``general_id`` and ``companyname`` for postings with a non-empty company name."""
    with_company = postings.filter(non_empty("companyname"))
    return with_company.select(numeric_advert_id().alias("general_id"), "companyname")
