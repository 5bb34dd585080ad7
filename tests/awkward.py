"""Generate small test extracts with a high rate of dirty data and edge cases.

All people, identity documents and corrupted files are synthetic. Values are sampled from short
lists to produce ties, duplicate keys, boundary values and a hot patient key.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

MISSING = [None, None, "", " ", "\t", "NA", "null", "NULL", " NA", "null\n"]
PADDING = [" ", "  ", "\t", "\r\n", NO_BREAK_SPACE, "\N{IDEOGRAPHIC SPACE}"]
DAYS = [
    *(
        "06-08-1960",
        "1960-08-07",
        "1960-08-06",
        "29-02-1952",
        "1940-01-01",
        "31-12-1955",
    ),
    *(
        "1956-01-01",
        "2020-12-31",
        "01-02-2024",
        "2026-08-05",
        "2026-08-06",
        "1582-10-10",
    ),
    *(
        "0001-01-01",
        "31-02-2020",
        "2023-02-29",
        "0000-01-01",
        "2/29/1960",
        "1950/01/01",
        "1963",
    ),
]
EDGE_CASE_TIMES = [
    *(
        "2015-08-06",
        "2015-08-05T23:59:59.999999Z",
        "2023-08-06T00:00:00-08:00",
        "2023-08-05",
    ),
    *(
        "2024-03-10T02:30:00",
        "2024-11-03 01:30:00.5",
        "2020-02-29T12:00:00Z",
        "2022-02-28",
    ),
    *(
        "2018-02-28T09:00:00Z",
        "2019-12-31T23:59:59+05:30",
        "2009-12-31",
        "2025-08-07T00:00:00Z",
    ),
    *(
        "2025-08-06T23:59:59Z",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:60",
        "2024-01-01T10:00",
    ),
    *(
        "2024-02-30T10:00:00Z",
        "2024-01-01T10:00:00.1234567",
        "2024-01-01Z",
        "2024-01-01t10:00:00",
    ),
    *(
        "05-06-2024",
        "05-06-2024 10:30",
        "05-06-20245",
        "31-04-2024 T",
        "3/4/2024",
        "8302-2",
    ),
]
NUMBERS = [
    *(
        "12",
        "12.",
        ".5",
        "+7",
        "-3.25",
        "1e3",
        "1.5E-2",
        "0",
        "-0",
        "007",
        "120",
        "120.0",
        "99.99",
    ),
    *(
        "0.00000000005",
        "-0.00000000015",
        "1.0000000001",
        "1e-400",
        "1e28",
        "1e400",
        "1,234.50",
    ),
    *(
        "$5",
        "12d",
        "NaN",
        "Infinity",
        "-",
        ".",
        "1e",
        "0x1F",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ),
]
REASON_CODES = [
    "I10",
    "E11",
    "J18",
    "A41",
    "185347001",
    "162673000",
    "i10",
    "E11.9",
    "R1",
    "R2",
]
REASONS = [
    "HYPERTENSION",
    "Prediabetes",
    "Viral pneumonia",
    "Diabetes, SEPSIS",
    "Burn (2% of arm)",
]
CODES = ["Z66", "Z51.5", "73761001", "46680005", "24606-6", "39156-5", "z66", "K1"]
FINDINGS = [
    "HOSPICE",
    "Colonoscopy and mammogram",
    "Mammogram",
    "Größe",
    "b.ne% scan",
    "Pulse",
]
FIRST_NAMES = [
    "Ana",
    "Anna",
    "ANNA",
    "Änna",
    "Hanna",
    "A",
    "\N{MATHEMATICAL BOLD SMALL A}na",
]
LAST_NAMES = ["Oro", "Orro", "Oros", "Roo", "B", "Oro Vale", "Quillfeather-Marsh"]
CELLS = [
    *("", "NA", "NULL", " 1", "0", "y", "M", "40000", "2.5", "2024-01-01", "3/4/2024"),
    *(
        "2024-01-01T10:00:00Z",
        '"a,b"',
        '"say ""hi"""',
        '"two\r\nlines"',
        '""',
        "back\\slash",
        "é",
    ),
]
HEADERS = [
    "Id",
    " id ",
    "Total Cost ($)",
    "2nd__Visit",
    "???",
    '"a,""b"""',
    "größe",
    "x" * 70,
    "",
]
EDGE_CASE_FILES = [
    *(
        None,
        "",
        BYTE_ORDER_MARK,
        "\n\r\n",
        "a,b",
        "a,b\n\n",
        'a,b\n1,"cut',
        'a,b\n1,2"x\n',
    ),
    *(
        'a,b\n"1" ,2\n',
        "a,b\r1,2\r",
        "a,b\n1,2\r",
        "a,b\n1,2,\n",
        'a\n""\n \n',
        "\n\na,b\n\n1\n,",
    ),
    *(
        '<html lang="en">Not found</html>',
        f"{BYTE_ORDER_MARK * 2}a\n1",
        "n\n9223372036854775808",
    ),
    "n\n-32768\n32767\n",
    "n\n-9223372036854775808\n+0012\n",
    "b\ny\nn\nYES\nno\ntrue\n",
    "d\n" + "2024-01-01\n" * 9 + "bad\n",
    "d\n" + "2024-01-01\n" * 8 + "bad\nbad\n",
    'note\n"' + 'a "" , \n' * 5_000 + '"',
]
RULES = [
    ("chronic", "encounters", "code", "I10", 2, None),
    ("chronic", "encounters", "code", "I10", 5, None),
    ("chronic", "encounters", "keyword", "DIABET", None, None),
    ("chronic", "encounters", "keyword", "diabet", 1, None),
    ("chronic", "encounters", "pattern", ".*", 7, None),
    ("chronic", "observations", "code", "K1", 9, None),
    ("injury", "encounters", "keyword", "burn (2%", None, None),
    ("credit", "encounters", "code", "R1", -4, 3),
    ("anything", "encounters", "keyword", "", 1, None),
    ("bone", "observations", "keyword", "B.NE%", None, 5),
    ("bone", "observations", "keyword", "p_lse", None, 101),
    ("size", "observations", "keyword", "GRÖ", None, 1),
    ("mammogram", "observations", "code", "24606-6", None, 2),
    ("mammogram", "observations", "keyword", "mammogram", None, None),
    ("never", "observations", "pattern", "Z66", None, 1),
    ("not_a_screening", "observations", "code", "Z66", None, 0),
    ("elsewhere", "claims", "code", "I10", 1, 1),
]
DUE_SOON_PATIENT = {"id": "due", "birthdate": "1950-01-01", "gender": "F"}
LAST_SCREENINGS = [
    {"patient": "due", "code": "24606-6", "date": "2024-02-01T23:59:59"},
    {"patient": "due", "code": "73761001", "date": "2016-02-02"},
]


class _Generator(random.Random):
    def dirty(self, *choices: str) -> str | None:
        value, draw = self.choice(choices), self.random()
        if draw < 0.07:
            return self.choice(MISSING)
        if draw < 0.11:
            return self.choice(PADDING) + value
        return value + self.choice(PADDING) if draw < 0.15 else value

    def patient_id(self) -> str | None:
        return self.dirty("p0", *(f"p{self.randrange(70)}" for _ in range(2)))

    def time(self, timestamp: datetime) -> str | None:
        formats = ["%Y-%m-%dT%H:%M:%SZ"] * 4 + [
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S.25+01:00",
        ]
        return self.dirty(timestamp.strftime(self.choice(formats)))

    def visit_start(self, visit_index: int) -> datetime:
        return datetime(2022, 1, 1) + timedelta(days=5 * (visit_index % 200))

    def patient(self) -> dict:
        return {
            "id": self.dirty(f"p{self.randrange(60)}"),
            "birthdate": self.dirty(*DAYS[:5] * 6, *DAYS),
            "deathdate": self.dirty(*DAYS) if self.random() < 0.3 else None,
            "ssn": self.dirty(f"paper{self.randrange(150)}", "000-00-0000"),
            "drivers": self.dirty(f"paper{self.randrange(300)}"),
            "passport": self.dirty(f"paper{self.randrange(300)}"),
            "first": self.dirty(*FIRST_NAMES),
            "last": self.dirty(*LAST_NAMES),
            "prefix": self.choice(["M", " f", "male", "NA"]),
            "suffix": self.choice(["007", "7", "-12 ", None]),
            "birthplace": self.choice(
                ["1950-01-01T06:00:00.5+01:00", "1/1/1950"] * 15 + ["home"]
            ),
            "marital": self.dirty("M", "M", "S"),
            "race": self.dirty("white", "other"),
            "gender": self.dirty("F", "F", "M", "f", "Female"),
            "address": self.dirty('1 "Old" Way,\nUnit \\2', "#2 New Road"),
            "state": self.dirty("North", "South/East"),
            "zip": self.dirty("02134", "1e3", "2.5", "2147483648", "12.0"),
            "healthcare_expenses": self.dirty(*NUMBERS, "9" * 28),
            "healthcare_coverage": self.dirty(*NUMBERS),
            "mrn": self.dirty(
                "9223372036854775807", "9223372036854775808", "9007199254740993.0"
            ),
            "household": self.dirty(
                "3", "32768", "-32768", "1.00000000000001", "300e-2"
            ),
            "income": self.dirty("1,200", "1,200.5", ",", "1,2e3"),
            "consent": self.dirty("YES", "n", "m", "f", "0", "maybe"),
            "registered": self.dirty(*DAYS, *EDGE_CASE_TIMES),
        }

    def encounter(self) -> dict:
        visit_index = self.randrange(400)
        start = self.visit_start(visit_index) + timedelta(
            days=self.choice([0, 0, 0, 10])
        )
        code = self.choice(["X", "X", "X", "Y", "QUARTER", f"RARE{self.randrange(40)}"])
        hours = self.choice(
            [-24, 0, 1, 7, 24, 24, 24, 36, 48, 120, 120, 720 * self.randrange(4)]
        )
        stop = start + timedelta(hours=0.25 if code == "QUARTER" else hours)
        format_timestamp = datetime.isoformat if code == "QUARTER" else self.time
        is_edge_case = code != "QUARTER" and self.random() < 0.08
        return {
            "id": self.dirty(f"e{visit_index}"),
            "start": (
                self.dirty(*EDGE_CASE_TIMES)
                if is_edge_case
                else format_timestamp(start)
            ),
            "stop": format_timestamp(stop),
            "patient": self.owner(visit_index),
            "organization": self.dirty("o1", "o1", "o2"),
            "provider": self.dirty("d0", "d1", "D1", f"d{self.randrange(90)}"),
            "payer": self.dirty("public", "private"),
            "encounterclass": self.dirty("inpatient", "INPATIENT", "wellness"),
            "code": self.dirty(code),
            "base_encounter_cost": self.dirty(*NUMBERS),
            "total_claim_cost": self.dirty(*NUMBERS),
            "payer_coverage": self.dirty(*NUMBERS),
            "reasoncode": self.dirty(*REASON_CODES),
            "reasondescription": self.dirty(*REASONS, "Sprain", "Sprain"),
        }

    def owner(self, visit_index: int) -> str | None:
        default_patient_id = "p0" if visit_index % 3 == 0 else f"p{visit_index % 65}"
        return (
            self.dirty(default_patient_id) if self.random() < 0.9 else self.patient_id()
        )

    def observation(self) -> dict:
        visit_index = self.randrange(420)
        timestamp = self.visit_start(visit_index) + timedelta(
            hours=self.choice([0, 0, 1, 24, 130, 250])
        )
        is_vital = self.random() < 0.85
        is_edge_case = self.random() < (0.1 if is_vital else 0.7)
        return {
            "date": (
                self.dirty(*EDGE_CASE_TIMES) if is_edge_case else self.time(timestamp)
            ),
            "patient": self.owner(visit_index),
            "encounter": self.dirty(f"e{visit_index}"),
            "category": self.dirty("vital-signs", "laboratory"),
            "code": self.dirty("7101-1", "72011-3") if is_vital else self.dirty(*CODES),
            "description": "Pulse" if is_vital else self.dirty(*FINDINGS),
            "value": self.dirty(*NUMBERS, 'A note, "quoted",\nin two lines'),
            "units": self.dirty("mm", "mm", "cm"),
        }

    def change(self, values: dict) -> dict:
        changed_at = datetime(2025, 8, 10) + timedelta(days=self.randrange(6))
        return {"update_id": self.randrange(2**40), "changed_at": changed_at, **values}

    def encounter_update(self) -> dict:
        change_type = self.choice(
            ["upsert", "upsert", "upsert", "delete", "DELETE", "NA"]
        )
        encounter_id = self.dirty(f"e{self.randrange(350, 450)}")
        return self.change(
            self.encounter() | {"change_type": change_type, "id": encounter_id}
        )

    def patient_update(self) -> dict:
        channel = self.dirty("phone", "letter")
        return self.change(
            self.patient() | {"id": self.patient_id(), "contact_channel": channel}
        )

    def csv_text(self) -> str:
        header = self.sample(HEADERS, self.randint(1, 4))
        widths = [len(header)] * 12 + [1, len(header) + 1]
        records = [
            self.choices(CELLS, k=self.choice(widths)) for _ in range(self.randrange(5))
        ]
        line_end = self.choice(["\n", "\r\n"])
        text = line_end.join(",".join(record) for record in [header, *records])
        return self.choice(["", BYTE_ORDER_MARK]) + text + self.choice(["", line_end])

    def table(self, row_factory: Callable[[], dict], size: int) -> list[dict]:
        rows = [row_factory() for _ in range(size)]
        rows += self.choices(rows, k=size // 10)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all seven source tables."""
    gen = _Generator(seed)
    contents = [*EDGE_CASE_FILES, *(gen.csv_text() for _ in range(60))]
    sources = ["Ward List (beds)", " WARD list beds", "24h Log", "???"]
    rule_columns = (
        "concept",
        "applies_to",
        "match_kind",
        "term",
        "weight",
        "lookback_years",
    )
    return {
        "patients": [*gen.table(gen.patient, 90), DUE_SOON_PATIENT, DUE_SOON_PATIENT],
        "encounters": gen.table(gen.encounter, 700),
        "observations": [*gen.table(gen.observation, 2_500), *LAST_SCREENINGS],
        "encounter_updates": gen.table(gen.encounter_update, 250),
        "patient_updates": gen.table(gen.patient_update, 150),
        "extract_files": [
            {"file_id": file_id, "source_name": gen.choice(sources), "content": content}
            for file_id, content in enumerate(contents)
        ],
        "concept_rules": [dict(zip(rule_columns, rule)) for rule in RULES + RULES[:2]],
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge case tables to ``output_dir`` and return its path."""
    return write_tables(output_dir, **generate_edge_case_tables(seed))
