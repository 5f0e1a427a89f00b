"""Builders for small test exports. All people, identity documents, chat messages and malformed lines are synthetic."""

import random
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from caregraph.deliveries.lines import DELIVERY_FILES
from caregraph.sources.schemas import CLINICAL_DATASETS, DATASETS, parse_schema

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(rows: Sequence[dict], columns: dict[str, str]) -> pa.Table:
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a schema string such as ``"id, zip bigint"``."""
    columns = parse_schema(schema)
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(columns, row, strict=True)) for row in rows], columns)
    )


def write_table(path: Path, dataset: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, DATASETS[dataset].columns), path)


def write_export(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table to ``folder``. Omitted tables are written empty."""
    for dataset in DATASETS.keys() - set(CLINICAL_DATASETS):
        write_table(folder / f"{dataset}.parquet", dataset, tables.pop(dataset, []))
    assert not tables, f"no such tables: {list(tables)}"
    return str(folder)


def add_line_numbers(*rows: dict) -> list[dict]:
    """Add a sequential ``line_no`` to each row, starting at 1."""
    return [{"line_no": line_no, **row} for line_no, row in enumerate(rows, start=1)]


def make_export_lines(*lines: tuple[int, str, str]) -> list[dict]:
    """Build ``export_lines`` rows from (delivery, dataset, text) tuples."""
    return add_line_numbers(
        *(
            {"delivery": delivery, "file_name": f"{dataset}.csv", "line_text": text}
            for delivery, dataset, text in lines
        )
    )


# Keep column cardinality low so that duplicates, ties and boundary cases occur frequently.
_SAMPLE_TIMESTAMPS = [
    utc(text)
    for text in (
        "1900-01-01",
        "1969-12-31 23:30",
        "2023-05-05 01:00",
        "2023-05-20",
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2024-01-31",
        "2024-01-31 00:00:01",
        "2024-03-10 02:30",
        "2024-10-03",
        "2024-11-02 05:00",
        "2024-12-01",
        "2024-12-02",
        "2025-01-01",
        "2025-02-01 12:00",
    )
]
_VALUES_BY_TYPE = {
    "string": [
        "alpha",
        "Alpha",
        "alpha ",
        "beta",
        "Unknown",
        "UNKNOWN",
        "Zoë",
        "",
        " ",
        'a,"b"\\\nc',
    ],
    "bigint": [-999, -5, 0, 9, 10, 11, 100, 30247895207000123, 30247895207000124],
    "double": [-999.0, -12.5, 0.0, 0.07, 1.15, 19.99, 100.0],
    "date": [
        date(1960, 1, 1),
        date(1960, 1, 2),
        date(2007, 1, 1),
        date(2007, 1, 2),
        date(2025, 1, 1),
    ],
    "timestamp": _SAMPLE_TIMESTAMPS,
}
_STATES = ["OH", "OH", "TX", "oh", "TX ", "DC", "Ohio", "UNKNOWN", "unknown"]
# Synthetic identity document numbers.
_IDENTITY_NUMBERS = [
    "000-00-0000",
    "n/a",
    "x1",
    "X1",
    *(f"9{number}" for number in range(60)),
]
_DIAGNOSES = [
    None,
    None,
    None,
    "9",
    "10",
    " 10 ",
    "+11",
    "011",
    "-999",
    "-5",
    "1.0",
    "\t9",
    "n/a",
    "9" * 20,
    "777",
]
_VALUES_BY_COLUMN = {
    "gender": ["F", "M", "f", "X"],
    "state": _STATES,
    "state_headquartered": _STATES,
    "first_name": ["Ann", "ANN", "Anna", " Ann", "Änn", "Bo", "Жан", "Jo-Jo", "R2", ""],
    "last_name": ["Lee", "lee", "Leo", "Leeds", "O'Lee"],
    "deathdate": [None, None, None, date(2024, 12, 31), date(2025, 1, 1)],
    **dict.fromkeys(["ssn", "drivers", "passport"], _IDENTITY_NUMBERS),
    **{f"diagnosis{number}": _DIAGNOSES for number in range(1, 9)},
    **dict.fromkeys(["status1", "status2", "statusp"], ["BILLED", "CLOSED", "closed"]),
    **dict.fromkeys(["severity1", "severity2"], ["MILD", "Severe", "MODERATE"]),
    **dict.fromkeys(["chargeid", "transferoutid"], list(range(90))),
    "encounterclass": ["inpatient", "Inpatient", "emergency", "wellness"],
    "tx_type": [
        "CHARGE",
        "charge",
        "PAYMENT",
        "TRANSFERIN",
        "TransferIn",
        "TRANSFEROUT",
    ],
    "obs_value": [
        "7",
        "7.0",
        "-3.25",
        "120",
        "12.",
        " 7.2",
        "<0.5",
        "1,200",
        "NaN",
        "1e3",
        "7\n",
        "yes",
        "YES",
    ],
    "code_system": [
        "RxNorm",
        "RxNorm",
        "RXNORM",
        "Unknown",
        "unknown",
        "SnomedCT",
        "loinc",
        "",
        "a/b=c é",
    ],
    "stop_text": [
        "2024-01-31 00:00:00",
        "2024-03-10 02:30:00",
        "2024-02-30 00:00:00",
        "2024-01-31",
        "resolved",
    ],
    "intent": ["history", "general", "admin", "History"],
    # Synthetic assistant replies.
    "follow_up": [
        "a - One?\nb - Two?\r\nc - Two?",
        "spa - no? éb - no? 𝒜a - no? _c - no? 1a - no? 🙂a - yes?",
        "a - broken\nline? b - ? c - with\rreturn?",
        "a - outer b - inner? d - other? A - upper? c - unfinished",
        "",
    ],
    "sent_at": [
        utc("2024-11-30 22:00") + timedelta(seconds=offset)
        for offset in (0, 1800, 3601, 5400, 7200, 9001, 20000)
    ],
}
# Synthetic patient questions.
_QUESTIONS = [
    "what is a fever?",
    "ALPHA, beta or zoë?",
    "is a-b c unknown? alphabet",
    "Please Close my account.",
]
_FOREIGN_KEY_COLUMNS = {
    "patients": ["patient", "patientid"],
    "organizations": ["organization", "placeofservice"],
    "providers": [
        "provider",
        "providerid",
        "referringproviderid",
        "supervisingproviderid",
    ],
    "payers": [
        "payer",
        "secondary_payer",
        "primarypatientinsuranceid",
        "secondarypatientinsuranceid",
    ],
    "encounters": ["encounter", "appointmentid"],
    "claims": ["claimid"],
}
_ID_COUNTS = {
    "patients": 30,
    "organizations": 8,
    "providers": 25,
    "payers": 6,
    "encounters": 90,
    "claims": 70,
    "claims_transactions": 250,
}
# Deliberately corrupted CSV fields.
_MALFORMED_FIELDS = [
    "1.",
    "+1",
    "1e3",
    " 1",
    "9" * 19,
    "2024-02-30",
    "2024-1-01",
    "2024-01-01T24:00:00Z",
    '"open',
    'a"b',
]


class _DirtyExportGenerator:
    """Generates random rows with only a real export's guarantees: ids are non-null, and equal ids mean exact duplicates."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = {
            table: [self.new_id() for _ in range(count)]
            for table, count in _ID_COUNTS.items()
        }
        self.stray_ids = [self.new_id() for _ in range(6)]

    def new_id(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def refer_to(self, table: str) -> str:
        if self.chance(0.1):
            return self.random.choice(["0", *self.stray_ids])
        foreign_key = (
            self.ids[table][0]
            if self.chance(0.3)
            else self.random.choice(self.ids[table])
        )
        return foreign_key.upper() if self.chance(0.2) else foreign_key

    def value(self, column: str, dtype: str) -> object:
        if self.chance(0.1):
            return None
        for table, columns in _FOREIGN_KEY_COLUMNS.items():
            if column in columns:
                return self.refer_to(table)
        return self.random.choice(_VALUES_BY_COLUMN.get(column, _VALUES_BY_TYPE[dtype]))

    def row(self, table: str, **overrides: object) -> dict:
        return {
            column: self.value(column, dtype)
            for column, dtype in DATASETS[table].columns.items()
        } | overrides

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))

    def lines(self, count: int, make_row: Callable[[], dict]) -> list[dict]:
        """Generate rows with line numbers, including exact duplicates and corrections that change a few values."""
        rows = [make_row() for _ in range(count)]
        for original in self.random.choices(rows, k=count // 3):
            other_row = self.random.choice(
                [row for row in rows if row.get("dataset") == original.get("dataset")]
            )
            rows.append(
                {
                    name: other_row[name] if self.chance(0.25) else value
                    for name, value in original.items()
                }
            )
        return [
            row | {"line_no": 3 * index + 1}
            for index, row in enumerate(self.with_copies(rows))
        ]

    def clinical_record(self) -> dict:
        dataset = self.random.choice(
            [*CLINICAL_DATASETS, "conditions", "conditions", "medications", "allergies"]
        )
        record = self.row(dataset, dataset=dataset)
        return (
            record | {"id": self.random.choice([None, *self.stray_ids])}
            if "id" in record
            else record
        )

    def chat_message(self, message_id: int) -> dict:
        """Generate a synthetic chat message."""
        request = f"Encounter Summary = '{self.refer_to('encounters')}'"
        question = _QUESTIONS[message_id % len(_QUESTIONS)]
        texts = [
            None,
            "",
            question,
            request,
            request.lower(),
            f"Encounter Summary = 'x' or\n{request} 🙂",
        ]
        sender = self.random.choice(["login", "user", "user", "assistant"])
        message = self.random.choice(texts)
        return self.row(
            "chat_messages",
            message_id=message_id,
            session_id=1,
            sender=sender,
            message=message,
        )

    def csv_field(self, column: str, dtype: str) -> str:
        if self.chance(0.015):
            return self.random.choice(_MALFORMED_FIELDS)
        value = self.value("encounter" if column == "id" else column, dtype)
        text = (
            ""
            if value is None
            else f"{value:%Y-%m-%dT%H:%M:%SZ}" if dtype == "timestamp" else str(value)
        )
        text = text.replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.chance(0.1)
            else text
        )

    def delivered_line(self) -> dict:
        file = self.random.choice(DELIVERY_FILES)
        text = ",".join(
            self.csv_field(column, dtype) for column, dtype in file.columns.items()
        )
        if self.chance(0.15):
            text = self.random.choice(
                [None, "", " ", ",".join(file.headings), text[:30], f"{text},"]
            )
        return {
            "delivery": self.random.choice([1, 2, 5]),
            "file_name": file.name,
            "line_text": text,
        }


def generate_dirty_export(seed: int) -> dict[str, list[dict]]:
    """Generate a full export with nulls, placeholders, duplicates, corrections, orphaned foreign keys and hot keys."""
    generator = _DirtyExportGenerator(seed)
    tables = {
        table: [generator.row(table, id=row_id) for row_id in ids]
        for table, ids in generator.ids.items()
    }
    for table in ("encounters", "claims", "claims_transactions"):
        tables[table] = generator.with_copies(tables[table])
    return tables | {
        "observations": generator.lines(300, lambda: generator.row("observations")),
        "payer_transitions": generator.lines(
            120, lambda: generator.row("payer_transitions")
        ),
        "clinical_records": generator.lines(700, generator.clinical_record),
        "export_lines": generator.lines(200, generator.delivered_line),
        "chat_messages": generator.with_copies(
            [generator.chat_message(message_id) for message_id in range(250)]
        ),
    }
