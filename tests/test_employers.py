"""Test employer entity resolution. The company names and typos are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from jobmart.analytics.employers import resolve_employers
from tests.builders import write_tables
from tests.compare import read_stored_rows

# Posting counts by name variant for each employer, with the canonical name first.
EMPLOYERS = [
    {
        "Caffè Bellavista Srl": 30,
        "CAFFÈ BELLAVISTA S.R.L.": 4,
        "Caffè Bellavista  s. r. l.": 1,
        " Caffe' Bellavista ": 2,
        "Caffè Belavista Srl": 3,
        "Caffè Bellavistta": 1,
        "Caffè Bellavosta": 1,
        "Cafèf Bellavista": 1,
        "CaffèBellavista": 1,
    },
    # Edit distance 1 from a misspelled variant, but 2 from the canonical name.
    {"Caffè Belavita Srl": 1},
    {
        "Orti & Vigne Coop": 5,
        "Orti & Vigne Soc. Coop.": 2,
        "ORTI & VIGNE Società Cooperativa": 1,
    },
    {"Officine Marini Spa": 20, "Officine Marini S.p.A.": 1},
    {"Officine Martini Spa": 18},
    {"Fonderie Marini Spa": 1000, "Fonderie Mraini Spa": 4},
    {"Fonderie Martini Spa": 500},
    *(
        {f"Studio {name}": 1}
        for name in ("Bassi", "Massi", "Mossi", "Rossi", "Russi", "Russo")
    ),
    {"Omni Spa": 200, "Onmi Spa": 1},
    {"Studio Tecnico 21": 30},
    {"Studio Tecnico 22": 1},
    {"Studio Tecnico 212": 1},
    {"Alfa Srl": 30},
    {"Alba Srl": 1},
    {"Coop": 2, "COOP": 1},
    {"***": 1},
    {" ": 1},
    {"Lunga " * 200 + "Terminale Snc": 3, "Lunga " * 200 + "Terminal Snc": 1},
    {"ab" * 160_000: 2, "ab" * 80_000 + "c" + "ab" * 80_000: 1},
    {"Lunga " * 200 + "Coda Snc": 3},
]


def test_merges_name_variants_and_typos_but_not_distinct_employers(spark, tmp_path):
    counts = {name: n for variants in EMPLOYERS for name, n in variants.items()}
    rows = [{"companyname": name} for name in [*Counter(counts).elements(), None, ""]]
    actual = defaultdict(dict)
    for row in resolve_employers(
        spark, write_tables(tmp_path, fact_postings=rows)
    ).collect():
        actual[row.employer_name, row.n_employer_postings][
            row.companyname
        ] = row.n_postings
    assert actual == {
        (next(iter(variants)), sum(variants.values())): variants
        for variants in EMPLOYERS
    }


def test_precision_and_recall_among_surnames_one_letter_apart(spark, tmp_path):
    rng = random.Random(1)
    stems = (
        "Ross",
        "Russ",
        "Bass",
        "Mass",
        "Marin",
        "Martin",
        "Ferrar",
        "Ferrer",
        "Bianch",
    )
    prefixes = (
        "Studio Legale",
        "Officine",
        "Trasporti",
        "Costruzioni",
        "Farmacia",
        "Panificio",
    )
    employers = [
        f"{prefix} {stem}{suffix}"
        for prefix in prefixes
        for stem in stems
        for suffix in "aio"
    ]
    postings = []
    for employer in employers:
        for _ in range(round(rng.lognormvariate(3, 1)) + 1):
            pos = rng.randrange(len(employer))
            letter = rng.choice(["", "x", "k", "q"])
            misspelled = (
                employer[:pos] + letter + employer[pos + rng.randint(not letter, 1) :]
            )
            postings.append((misspelled if rng.random() < 0.03 else employer, employer))
    data_dir = write_tables(
        tmp_path, fact_postings=[{"companyname": name} for name, _ in postings]
    )
    resolved = {
        row.companyname: row.employer_name
        for row in resolve_employers(spark, data_dir).collect()
    }
    typos = {(name, employer) for name, employer in postings if name != employer}
    matches = {
        (name, employer) for name, employer in resolved.items() if name != employer
    }
    assert len(matches & typos) >= 0.9 * len(matches) and len(
        matches & typos
    ) >= 0.85 * len(typos)
    assert sum(resolved[employer] == employer for employer in employers) >= 0.97 * len(
        employers
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_each_name_maps_to_exactly_one_employer_id(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    postings = read_stored_rows(data_dir, "fact_postings")
    name_counts = Counter(row["companyname"] for row in postings if row["companyname"])
    resolved = resolve_employers(spark, data_dir).collect()
    assert sorted((row.companyname, row.n_postings) for row in resolved) == sorted(
        name_counts.items()
    )
    name_id_pairs = {
        (row.companyname.strip().lower(), row.employer_id) for row in resolved
    }
    assert len(name_id_pairs) == len(dict(name_id_pairs))
