"""Five synthetic patients with hand-calculated expected measures as of 2025-08-06."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

from tests.support import SCHEMAS


def _make_table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "patients": _make_table(
        "id birthdate deathdate gender",
        ("p1", "06-08-1960", None, "F"),
        ("p2", "1960-08-07", None, "M"),
        ("p3", "1940-01-01", "15-03-2025", "F"),
        ("p4", "1950/01/01", None, "f"),
        ("p5", "29-02-1952", None, "F"),
    ),
    "encounters": _make_table(
        "id patient start stop code reasoncode reasondescription",
        ("e1", "p1", "2025-01-01", "2025-01-02", "X", "I10", "Hypertension"),
        ("e2", "p1", "2025-02-01", "2025-02-02", "X", None, "Diabetes with SEPSIS"),
        ("e3", "p1", "2025-03-01", "2025-03-08", "X"),
        ("e4", "p2", "2025-01-01", "2025-01-02", "X", "185347001"),
        ("e5", "p2", "2025-02-01", "2025-02-02", "X", "J18"),
        ("e6", "p2", "2025-03-01", "2025-03-02", "X", "E11.9"),
        ("e7", "p1", "2025-04-01", None, "X"),
        ("e8", "p3", "2019-01-01", "2019-01-03", None, "A41"),
        ("e9", "p4", "2025-01-02", "2025-01-01", "Y"),
    ),
    "observations": _make_table(
        "patient date code description",
        ("p1", "2015-08-06T00:00:00Z", "73761001", "Procedure"),
        ("p1", "2023-08-05T23:59:59Z", "24606-6", "Imaging"),
        ("p1", "2025-01-01T00:00:00Z", "K1", "HOSPICE referral"),
        ("p2", "2024-01-10T09:00:00Z", "K2", "Screening Colonoscopy"),
        ("p3", "2025-02-01T00:00:00Z", "Z51.5", "Palliative"),
        ("p3", "2024-06-01", "39156-5", "Imaging"),
    ),
}

EXPECTED_RISK_SCORES = [
    ("p1", 2, 1, 7),
    ("p2", 1, 1, 5),
    ("p3", 0, 1, 3),
    ("p4", 0, 0, 0),
]
EXPECTED_MEASURES = [
    ("p1", 65, 1, 1),
    ("p2", 64, 0, 0),
    ("p3", 85, 0, 1),
    ("p4", None, 0, 0),
    ("p5", 73, 1, 0),
]
EXPECTED_CARE_GAPS = [
    ("p1", 0, 1, date(2015, 8, 6), date(2023, 8, 5)),
    ("p2", 0, 1, date(2024, 1, 10), None),
    ("p3", 1, 1, None, None),
]
EXPECTED_MART = [
    ("p1", 65, "F", None, None, None, 7, 1, 1, 1, 0, 1),
    ("p2", 64, "M", None, None, None, 3, 0, 0, 0, 1, 0),
    ("p3", 85, "F", None, None, None, 3, 0, 0, 1, 1, 0),
    ("p4", None, "f", None, None, None, 0, None, 0, 0, 1, 0),
    ("p5", 73, "F", None, None, None, 0, None, 1, 0, 1, 1),
]


def write_csv_sources(folder: Path, **extra_rows: list[dict]) -> dict[str, str]:
    """Write the three tables, plus any extra rows, as CSV files and return their paths by table name."""
    paths = {}
    for name, rows in TABLES.items():
        paths[name] = str(folder / f"{name}.csv")
        with open(paths[name], "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, [column for column, _ in SCHEMAS[name]])
            writer.writerow({column: column.upper() for column in writer.fieldnames})
            writer.writerows(rows + extra_rows.get(name, []))
    return paths
