"""Star schema definitions and the layout of the supplier's CSV files.

All codes are stored as strings, so ``001601`` keeps its leading zeros and ``3737.10`` differs from
``3737.1``. An *advert* is identified by ``general_id``; a *posting* is an advert in one snapshot.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POSTING_KEY = ["snapshot_id", "general_id"]
SKILL = "idescoskill_level_3"
SKILL_FACT_KEY = [*POSTING_KEY, SKILL]


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition. Keys are never null, and may be ``''`` if ``empty_is_key``."""

    table: str
    key: str
    attributes: tuple[str, ...]
    empty_is_key: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)


# The eleven dimensions. Key and attribute names match the supplier's CSV columns.
GEOGRAPHY = Dimension(
    "dim_geography",
    "idcity",
    (
        "city",
        "idprovince",
        "province",
        "idregion",
        "region",
        "idmacro_region",
        "macro_region",
        "idcountry",
        "country",
    ),
    empty_is_key=False,
)
CONTRACT = Dimension("dim_contract", "idcontract", ("contract",))
EDUCATION = Dimension("dim_education", "ideducational_level", ("educational_level",))
SECTOR = Dimension(
    "dim_sector",
    "idsector",
    (
        "sector",
        "idmacro_sector",
        "macro_sector",
        "idcategory_sector",
        "category_sector",
    ),
)
EXPERIENCE = Dimension("dim_experience", "idexperience", ("experience",))
WORKING_HOURS = Dimension("dim_working_hours", "idworking_hours", ("working_hours",))
SALARY_BAND = Dimension("dim_salary", "idsalary", ("salary",))
OCCUPATION = Dimension(
    "dim_esco_occupation",
    "idesco_level_5",
    ("esco_level_5", "idesco_level_4", "esco_level_4", "uri"),
    empty_is_key=False,
)
PROFESSION = Dimension(
    "dim_cp2021",
    "cp2021_id_level_5",
    (
        "cp2021_level_5",
        "cp2021_id_level_4",
        "cp2021_level_4",
        "cp2021_id_level_3",
        "cp2021_level_3",
        "cp2021_id_level_2",
        "cp2021_level_2",
        "cp2021_id_level_1",
        "cp2021_level_1",
    ),
    empty_is_key=False,
)
JOB_BOARD = Dimension(
    "dim_source",
    "source",
    ("source_category_analysis", "source_relevance"),
    empty_is_key=False,
)
SKILL_DICTIONARY = Dimension(
    "dim_esco_skill",
    SKILL,
    (
        "escoskill_level_3",
        "esco_v0101_obsolete",
        "esco_v0101_description",
        "onet_hier_level_1",
        "onet_hier_level_2",
        "onet_hier_level_3",
        "pillar_softskills",
        "pillar_digitalskills",
        "pillar_bigdata",
        "esco_v0101_uri",
        "esco_v0101_skillstype",
        "esco_v0101_reusetype",
        "esco_v0101_digcomp",
        "esco_v0101_green",
        "esco_v0101_ict",
        "esco_v0101_language",
        "esco_v0101_transversal",
        "esco_v0101_hier_code_3",
        "esco_v0101_hier_uri_3",
        "esco_v0101_hier_label_3",
        "esco_v0101_hier_code_2",
        "esco_v0101_hier_uri_2",
        "esco_v0101_hier_label_2",
        "esco_v0101_hier_code_1",
        "esco_v0101_hier_uri_1",
        "esco_v0101_hier_label_1",
        "esco_v0101_hier_code_0",
        "esco_v0101_hier_uri_0",
        "esco_v0101_hier_label_0",
    ),
    empty_is_key=False,
)

POSTING_DIMENSIONS = (
    GEOGRAPHY,
    CONTRACT,
    EDUCATION,
    SECTOR,
    EXPERIENCE,
    WORKING_HOURS,
    SALARY_BAND,
    OCCUPATION,
    PROFESSION,
    JOB_BOARD,
)
DIMENSIONS = (*POSTING_DIMENSIONS, SKILL_DICTIONARY)


def date_fields(date_column: str) -> tuple[str, str, str]:
    """Return the supplier's year, month and day CSV column names for a date column."""
    return (f"year_{date_column}", f"month_{date_column}", f"day_{date_column}")


@dataclass(frozen=True)
class ArchiveKind:
    """Columns and parsing options for one of the three zipped CSV files in a delivery."""

    name: str
    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    null_words: tuple[str, ...] = ("", "NA")
    quoted_can_be_null: bool = False
    header_ignores_case: bool = False

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def suffix(self) -> str:
        return f"_{self.name}.zip"


# The supplier's three file kinds and their columns.
POSTINGS_FILE = ArchiveKind(
    "postings",
    (
        "general_id",
        *date_fields("grab_date"),
        *date_fields("expire_date"),
        *GEOGRAPHY.columns,
        *CONTRACT.columns,
        *EDUCATION.columns,
        *SECTOR.columns,
        *EXPERIENCE.columns,
        *WORKING_HOURS.columns,
        *SALARY_BAND.columns,
        "salaryvalue",
        *OCCUPATION.columns,
        *PROFESSION.columns,
        *JOB_BOARD.columns,
    ),
    optional=("salaryvalue", *(dimension.key for dimension in POSTING_DIMENSIONS)),
)
COMPANIES_FILE = ArchiveKind("postings_raw", ("general_id", "companyname"))
SKILLS_FILE = ArchiveKind(
    "skills",
    ("general_id", "year_grab_date", "month_grab_date", *SKILL_DICTIONARY.columns),
    optional=("year_grab_date", "month_grab_date"),
    null_words=("",),
    quoted_can_be_null=True,
    header_ignores_case=True,
)
ARCHIVE_KINDS = {
    kind.name: kind for kind in (POSTINGS_FILE, COMPANIES_FILE, SKILLS_FILE)
}


def struct_of(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from column names or ``(name, type)`` pairs. The default type is string."""
    fields = (
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    )
    return StructType([StructField(name, data_type) for name, data_type in fields])


# Schemas of the fourteen warehouse tables, as exposed to readers.
WAREHOUSE_SCHEMAS = {
    "fact_postings": struct_of(
        *POSTING_KEY,
        "region_code",
        ("grab_date", DateType()),
        ("expire_date", DateType()),
        "idcity",
        "idcontract",
        "ideducational_level",
        "idsector",
        "idexperience",
        "idworking_hours",
        "idsalary",
        ("salaryvalue", DoubleType()),
        "idesco_level_5",
        "cp2021_id_level_5",
        "source",
        "companyname",
    ),
    "fact_skills": struct_of(*SKILL_FACT_KEY),
    "dim_snapshot": struct_of(
        "snapshot_id",
        "region_code",
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("ingested_at", TimestampNTZType()),
        ("n_postings", LongType()),
        ("n_skills", LongType()),
        "source_zip_postings",
        "source_zip_skills",
        "loader_version",
    ),
    **{dimension.table: struct_of(*dimension.columns) for dimension in DIMENSIONS},
}
FACT_TABLES = ("fact_postings", "fact_skills")
PRIMARY_KEYS = {
    "fact_postings": POSTING_KEY,
    "fact_skills": SKILL_FACT_KEY,
    "dim_snapshot": ["snapshot_id"],
    **{dimension.table: [dimension.key] for dimension in DIMENSIONS},
}

# Schemas of deliveries stored as Parquet tables, either as whole files or as extracted records.
# ``row_id`` increases in file order.
DELIVERY_SCHEMAS = {
    "drop_files": struct_of(
        "file_name",
        "folder",
        ("size_bytes", LongType()),
        ("modified_at", TimestampNTZType()),
        ("content", BinaryType()),
    ),
    "drop_postings": struct_of(
        ("row_id", LongType()), "snapshot_id", *POSTINGS_FILE.columns
    ),
    "drop_companies": struct_of(
        ("row_id", LongType()), "snapshot_id", *COMPANIES_FILE.columns
    ),
    "drop_skills": struct_of("snapshot_id", *SKILLS_FILE.columns),
}
