"""Parsing thousands of small archives must not create one wide record batch per archive."""

import pyarrow as pa

from jobmart.schema import COMPANIES_FILE
from jobmart.sources.deliveries import _parse_batches


def test_small_archives_are_coalesced_into_bounded_batches():
    def make_block(index: int) -> dict:
        csv_bytes = f"{index},Acme\n".encode()
        return {
            "file_name": f"R{index}_2026_1{COMPANIES_FILE.suffix}",
            "snapshot_id": f"R{index}_2026_1",
            "kind": COMPANIES_FILE.name,
            "block_no": 0,
            "header": ["general_id", "companyname"],
            "separator": ",",
            "n_bytes": len(csv_bytes),
            "compressed": pa.compress(csv_bytes, "zstd", asbytes=True),
            # Simulate one corrupt archive.
            "problem": "is damaged" if index == 7 else None,
        }

    batches = list(
        _parse_batches(
            iter([pa.RecordBatch.from_pylist([make_block(n) for n in range(600)])])
        )
    )
    assert len(batches) < 10 and max(map(len, batches)) < 300
    rows = pa.Table.from_batches(batches).select(
        ["snapshot_id", "general_id", "problem"]
    )
    expected = [(f"R{n}_2026_1", str(n), None) for n in range(600)]
    expected[7] = ("R7_2026_1", None, "is damaged")
    assert sorted(tuple(row.values()) for row in rows.to_pylist()) == sorted(expected)
