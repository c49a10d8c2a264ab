"""Generators for small random tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupt archives and malformed values.
"""

import math
import random
import zipfile
from datetime import date, timedelta

from jobmart import schema
from jobmart.schema import (
    COMPANIES_FILE,
    POSTING_DIMENSIONS,
    POSTINGS_FILE,
    SKILL,
    SKILLS_FILE,
)
from jobmart.sources.tables import FILE_SCHEMAS
from tests.builders import (
    catalogued,
    company,
    make_csv_bytes,
    make_delivery,
    packed,
    make_posting,
    skill,
    make_skill_rows,
    make_zip_bytes,
)

CATALOGUED_SNAPSHOT_IDS = (
    *(
        "ITC4_2025_1",
        "ITC4_2025_2",
        "ITC4_2025_3",
        "ITC4_2025_8",
        "ITC4_2025_08",
        "ITC4_2025_12",
    ),
    *(
        "ITC4_2025_13",
        "ITC4_2026_1",
        "ITC4_2026_2",
        "ITK1_2025_2",
        "ITK1_2026_2",
        "ITC7_2025_9",
    ),
)
STORED_SNAPSHOT_IDS = (*CATALOGUED_SNAPSHOT_IDS[1:], "ITC7_2026_2", "not a/valid=id%")
VALID_DELIVERY_IDS = (
    "ITC4_2026_10",
    "ITC4_2026_3",
    "ITK1_2026_05",
    "ITC4_2026_1",
    "9_0000_99",
)
CODES = (None, "", " ", "1", "01", "1.0", "2", "b", "B", "é", "unknown")
STORED_CODES = ("", "1", "01", "2", "b", "é")
LABELS = (None, "", "NA", "x", "X", "x ", "é", "é", "\U0001d4b3", "￮", 'a,"b";\\\r\nc')
FLAGS = (None, "Y", "Y", "N", "y")
COMPANY_NAMES = (
    None,
    "",
    " ",
    "Acme Srl",
    " ACME SRL ",
    "acme srl\t",
    "Caffè Spa",
    "CAFFÈ SPA",
    "NA",
)
SKILLS = ("", " ", "s", "S", "é", "\U0001d4b3", "￮", *(f"k{n}" for n in range(33)))
SALARIES = (
    None,
    0.0,
    -0.0,
    -1.0,
    math.nan,
    math.inf,
    -math.inf,
    1e-9,
    1500.0,
    3e4,
    3e4,
    30000.5,
    1e12,
)
SALARY_STRINGS = (
    None,
    "",
    " 12.5 ",
    "+1e3",
    "-.5",
    "7.",
    "1200,50",
    "NaN",
    "inf",
    "12d",
    "0x10",
    "1\n",
)
DATE_FIELDS = (
    (
        "2026",
        "2026",
        "2026",
        "2025",
        "0",
        "26",
        "0001",
        "1582",
        "12026",
        None,
        "2026\n",
    ),
    ("1", "2", "02", "10", "0002", "13", "", " 2", "٢"),
    ("1", "5", "10", "28", "29", "30", "0", "-1", "n.d.", None),
)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return (
        _make_dimensions(rng)
        | _make_facts(rng)
        | _make_raw_tables(rng)
        | {"drop_files": _files(rng)}
    )


def _make_attributes(rng: random.Random, names) -> dict:
    def is_flag(name: str) -> bool:
        return name.startswith("pillar") or name.endswith(("green", "ict"))

    return {name: rng.choice(FLAGS if is_flag(name) else LABELS) for name in names}


def _make_dimensions(rng: random.Random) -> dict[str, list[dict]]:
    tables = {"dim_snapshot": catalogued(*CATALOGUED_SNAPSHOT_IDS)}
    for dimension in (
        schema.GEOGRAPHY,
        schema.SECTOR,
        schema.OCCUPATION,
        schema.SKILL_DICTIONARY,
    ):
        keys = SKILLS[:-8] if dimension is schema.SKILL_DICTIONARY else STORED_CODES
        tables[dimension.table] = [
            {dimension.key: key, **_make_attributes(rng, dimension.attributes)}
            for key in keys
        ]
    tables["dim_lookups"] = [
        _make_attributes(rng, FILE_SCHEMAS["dim_lookups"].names)
        | {"dim_table": table, "dim_key": key}
        for table in (
            *(dimension.table for dimension in POSTING_DIMENSIONS),
            "DIM_CONTRACT",
        )
        for key in rng.sample(CODES[1:], 6)
    ]
    return tables


def _make_facts(rng: random.Random) -> dict[str, list[dict]]:
    postings, skills = [], []
    for snapshot_id in STORED_SNAPSHOT_IDS:
        for advert_id in map(str, rng.sample(range(90, 160), 45)):
            grab_date = date(2025, 1, 1) + timedelta(rng.randrange(200))
            expire_date = grab_date + timedelta(
                rng.choice((-3, 0, 1, 2, 7, 30, 27_000))
            )
            postings.append(
                {
                    "snapshot_id": snapshot_id,
                    "general_id": (
                        advert_id
                        if rng.random() < 0.5
                        else f"{len(postings)}000{advert_id}"
                    ),
                    "region_code": rng.choice((snapshot_id[:4],) * 6 + ("ITK1", "")),
                    "grab_date": rng.choice((grab_date,) * 8 + (None,)),
                    "expire_date": rng.choice((expire_date,) * 8 + (None,)),
                    "salaryvalue": rng.choice(SALARIES),
                    "companyname": rng.choice(COMPANY_NAMES),
                    **{
                        dimension.key: rng.choice(CODES)
                        for dimension in POSTING_DIMENSIONS
                    },
                    "idcity": rng.choice(("1",) * 12 + CODES),
                }
            )
        advert_ids = [row["general_id"] for row in postings[-40:]] + ["7", "8"]
        skills_by_advert = {
            a: rng.sample(SKILLS[: rng.choice((8, 40))], rng.randrange(9))
            for a in advert_ids
        }
        skills += make_skill_rows(skills_by_advert, snapshot_id)
    return {"fact_postings": postings, "fact_skills": skills + skills[::9]}


def _make_delivery_records(
    rng: random.Random,
) -> tuple[list[dict], list[dict], list[dict]]:
    """Generate messy but valid posting, company and skill records for one delivery."""
    advert_ids = [str(advert_id) for advert_id in rng.sample(range(90, 160), 12)]
    postings = []
    for advert_id in advert_ids + rng.choices(advert_ids, k=25):
        record = _make_attributes(rng, POSTINGS_FILE.columns)
        record |= {dimension.key: rng.choice(CODES) for dimension in POSTING_DIMENSIONS}
        for date_col in ("grab_date", "expire_date"):
            record |= zip(schema.date_fields(date_col), map(rng.choice, DATE_FIELDS))
        postings.append(
            record
            | {"general_id": advert_id, "salaryvalue": rng.choice(SALARY_STRINGS)}
        )
    postings += [
        record | {"city": "same day, later in the file"} for record in postings[:8]
    ]
    companies = [
        company(rng.choice([*advert_ids, None, "7"]), rng.choice(COMPANY_NAMES))
        for _ in range(16)
    ]
    skills = [
        _make_attributes(rng, SKILLS_FILE.columns)
        | {
            "general_id": rng.choice([*advert_ids, None]),
            SKILL: rng.choice((*SKILLS, None)),
        }
        for _ in range(60)
    ]
    return postings, companies, skills + skills[:5] + [skill("7", None), skill("7", "")]


def _make_raw_tables(rng: random.Random) -> dict[str, list[dict]]:
    invalid_ids = ("itc4_2026_4", "ITC4_2026_4\n", "ITC4_2026_123", "")
    edge_case_ids = (
        "ITC4_2026_2",
        "ITK1_2026_2",
        "AA_2026_1",
        "AB_2026_1",
        "AC_2026_1",
        "AD_2026_1",
    )
    records = {
        snapshot_id: _make_delivery_records(rng)
        for snapshot_id in VALID_DELIVERY_IDS + invalid_ids + edge_case_ids
    }
    for snapshot_id in ("ITC4_2026_2", "AA_2026_1"):
        records[snapshot_id][0].extend([make_posting(None), make_posting(None)])
    for snapshot_id in ("ITK1_2026_2", "AA_2026_1", "AB_2026_1"):
        records[snapshot_id][2].extend([skill("7", "k1"), skill("", "k1")])
    records["AC_2026_1"] = (records["AC_2026_1"][0], [], [])
    records["AD_2026_1"] = ([], [], records["AD_2026_1"][2])
    records["AE_2026_1"] = ([], [], [skill(None, "k1")])

    tables = {}
    for position, name in enumerate(("drop_postings", "drop_companies", "drop_skills")):
        rows = [
            {"snapshot_id": delivery_id, **row}
            for delivery_id in records
            for row in records[delivery_id][position]
        ]
        tables[name] = [row | {"row_id": i - 50} for i, row in enumerate(rows)]
        rng.shuffle(tables[name])
    return tables


def _files(rng: random.Random) -> list[dict]:
    remote = {}
    dialects = ({}, {"separator": ";"}, {"line_end": "\r\n", "byte_order_mark": True})
    intact_delivery_ids = (
        "ITC4_2026_5",
        "ITC4_2026_1",
        "ITC4_2025_12",
        "ITC4_2026_6",
        "ITC4_2026_7",
        "b_2026_1",
    )
    for i, snapshot_id in enumerate(intact_delivery_ids):
        remote |= make_delivery(
            snapshot_id, *_make_delivery_records(rng), **dialects[i % 3]
        )
    remote |= make_delivery("EMPTY_2026_1")
    remote |= make_delivery(
        "NULL_2026_1", [make_posting("1"), make_posting(None)], skills=[skill("2", "s")]
    )
    remote |= make_delivery("ORPHAN_2026_1", skills=[skill("2", "s")])

    companies_csv = make_csv_bytes(COMPANIES_FILE.columns, [company("1", "Acme")])
    invalid_archives = {
        "ZERO": b"",
        "CUT": make_zip_bytes(companies_csv)[:-9],
        "NONE": make_zip_bytes(),
        "TWO": make_zip_bytes(companies_csv, b"note"),
        "CRC": make_zip_bytes(companies_csv, method=zipfile.ZIP_STORED).replace(
            b"Acme", b"Acne"
        ),
        "BLANK": make_zip_bytes(b""),
        "CASE": make_zip_bytes(companies_csv.replace(b"companyname", b"COMPANYNAME")),
        "LATIN": make_zip_bytes(companies_csv + b"2,Caff\xe8\n"),
        "RAGGED": make_zip_bytes(companies_csv + b"2,Acme,more\n"),
        "QUOTE": make_zip_bytes(companies_csv + b'2,"Acme\n'),
    }
    for region, content in invalid_archives.items():
        remote |= make_delivery(f"{region}_2026_1", [make_posting("1")])
        remote[f"{region}_2026_1_postings_raw.zip"] = content

    remote |= make_delivery("FEW_2026_1")
    header = ["extra", *reversed(POSTINGS_FILE.required), "extra", "IDCITY"]
    partial_schema_csv = make_csv_bytes(header, _make_delivery_records(rng)[0])
    remote["FEW_2026_1_postings.zip"] = make_zip_bytes(
        partial_schema_csv, name="../up.csv"
    )
    remote |= {
        name: data
        for name, data in make_delivery("TWIN_2026_1").items()
        if "raw" not in name
    }
    remote |= {
        "LONE_2026_1_skills.zip": remote["EMPTY_2026_1_skills.zip"],
        "notes.txt": b"hello",
    }
    remote |= dict.fromkeys(
        ("AA_2026_1_postings.ZIP", "a/../b.zip", ".zip"), make_zip_bytes(companies_csv)
    )

    same_size_files = "ITC4_2026_7_skills.zip", "ITC4_2025_12_postings.zip"
    landing = {
        name: content
        for name, content in remote.items()
        if name.startswith("ITC4_2026_6")
    }
    landing |= {name: bytes(len(remote[name])) for name in same_size_files}
    landing |= {
        "ITC4_2026_5_postings.zip": b"cut",
        "gone_skills.zip": b"",
        "_hidden.part": b"x",
    }
    return packed("remote", remote) + packed("landing", landing)
