"""Run jobs on small inputs, with each row targeting one rule, and compare against hand-computed results.

All people and chat messages in these tests are synthetic.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from caregraph.jobs import JOBS
from caregraph.sources.schemas import CLINICAL_DATASETS
from tests.exports import make_export_lines, add_line_numbers, utc, write_export
from tests.helpers import to_multiset

SECONDS_PER_DAY = 86_400
EXAMPLES: dict[str, tuple[list[tuple], dict[str, list[dict]]]] = {}


def example(job: str, gives: list[tuple], **tables: list[dict]) -> None:
    EXAMPLES[job] = (gives, tables)


def table(columns: str, *rows: tuple, **common_values: object) -> list[dict]:
    """Build row dicts from space-separated column names and tuples. Omitted trailing columns are null."""
    return [
        dict(zip(columns.split(), row, strict=False)) | common_values for row in rows
    ]


def date_from_offset(days: float) -> datetime:
    """Return the UTC timestamp `days` days after 2025-01-01, the as-of date for reports."""
    return utc("2025-01-01") + timedelta(days=days)


def make_encounter_summary_query(encounter_id: str) -> str:
    return f"Encounter Summary = '{encounter_id}'"


example(
    "patient_login_lookup",
    patients=table(
        "id first_name last_name",
        ("p", "Zoë", "McKay"),
        ("q", "Bo", "Li"),
        ("r", "BO", "li"),
        ("s", "Jo-Jo", "Li"),
    ),
    chat_messages=table(
        "message_id sender first_name last_name",
        (1, "login", "zOË", "MCKAY"),
        (1, "login", "zOË", "MCKAY"),
        (2, "login", "bo", "li"),
        (3, "login", "Zoe", "McKay"),
        (4, "login", "Jo-Jo", "Li"),
        (5, "login", "Zoë ", "McKay"),
        (6, "login", "", "R2"),
        (7, "login", "Bo", None),
        (8, "user", "Zoë", "McKay"),
    ),
    gives=[
        (1, "matched", 1, "P", "Zoë Mckay"),
        (2, "ambiguous", 2, None, None),
        (3, "no_match", 0, None, None),
        (4, "invalid", 0, None, None),
        (5, "invalid", 0, None, None),
        (6, "missing", 0, None, None),
        (7, "missing", 0, None, None),
    ],
)

_FIRST = "List my claims with their all details?"
_LAST = "List my encounters with ids, start and end dates?"
example(
    "welcome_messages",
    patients=table("id first_name last_name", ("p", "Ann", "Lee"), ("q", "Bo", "Li")),
    organizations=table("id org_name", ("o", "Clinic")),
    encounters=table(
        "id start_time organization",
        ("e1", None),
        ("e2", date_from_offset(0), "o"),
        patient="p",
    ),
    chat_messages=table(
        "message_id first_name last_name",
        (1, "ann", "lee"),
        (2, "Bo", "Li"),
        (3,),
        sender="login",
    ),
    gives=[
        (
            1,
            "P",
            "Ann Lee",
            "Encounter E2; on 2025-01-01; at CLINIC\nEncounter E1",
            f"{_FIRST}\n{make_encounter_summary_query('E2')}\n{_LAST}",
        ),
        (2, "Q", "Bo Li", "", f"{_FIRST}\n{_LAST}"),
    ],
)

example(
    "claim_reconciliation",
    claims=table(
        "id outstanding1 outstanding2 outstandingp",
        ("a", 1.15, None, 6.0),
        ("b", -1.0),
        ("c",),
        ("c",),
    ),
    claims_transactions=table(
        "id claimid tx_type amount payments adjustments",
        ("1", "A", "charge", 10.0),
        ("1", "A", "charge", 10.0),
        ("2", "a", "PAYMENT", None, 3.0, -0.15),
        ("3", "a", "TRANSFERIN", 99.0),
        ("4", "b", "TRANSFERIN", 1.0),
        ("5", "stray", "PAYMENT", None, 2.0),
        ("6", None, "CHARGE", 5.0),
    ),
    gives=[
        ("A", 715, 715, "agrees"),
        ("B", -100, 0, "differs"),
        ("C", 0, None, "no_transactions"),
        ("STRAY", None, -200, "no_claim"),
    ],
)

example(
    "receivables_aging",
    payers=table("id", ("y",)),
    claims=[
        *table(
            "id status1 outstanding1 lastbilleddate1 servicedate",
            ("a", "BILLED", 1.0, date_from_offset(-29.5), date_from_offset(-200)),
            ("a", "BILLED", 1.0, date_from_offset(-29.5), date_from_offset(-200)),
            ("b", None, 2.0, date_from_offset(5)),
            ("c", "BILLED", 4.0, None, date_from_offset(-30.5)),
            ("d", "closed", 8.0, date_from_offset(-1)),
            ("e", "BILLED", -8.0, date_from_offset(-1)),
            primarypatientinsuranceid="Y",
        ),
        *table(
            "id outstanding2 lastbilleddate2 outstandingp",
            ("f", 0.07, date_from_offset(-90), 3.0),
            ("g", 5.0, date_from_offset(-91), 0.0),
        ),
    ],
    gives=[
        ("PRIMARY", "Y", "0-30", 2, 300),
        ("PRIMARY", "Y", "31-60", 1, 400),
        ("SECONDARY", "UNKNOWN", "61-90", 1, 7),
        ("SECONDARY", "UNKNOWN", "91+", 1, 500),
        ("PATIENT", "PATIENT", "undated", 1, 300),
    ],
)

example(
    "organization_top_diagnoses",
    organizations=table("id", ("o",)),
    encounters=table("id organization", ("e", "O"), ("e", "O"), ("f", "stray")),
    claims=table(
        "id appointmentid diagnosis1 diagnosis2 diagnosis3 diagnosis4 diagnosis8",
        ("a", "E", "10", " +10 ", "9", "-999", "n/a"),
        ("a", "E", "10", " +10 ", "9", "-999", "n/a"),
        ("b", "e", "100", "11", "12", "13", "10"),
        ("c", "e", "9" * 20),
        ("d", "e"),
        ("x", "f", "10"),
    ),
    gives=[
        ("O", 1, 10, 2, 0.5),
        *(
            ("O", rank, code, 1, 0.25)
            for rank, code in enumerate((9, 11, 12, 13), start=2)
        ),
    ],
)

example(
    "yearly_patient_costs",
    patients=table("id", ("p",)),
    encounters=table(
        "id patient start_time total_claim_cost payer_coverage",
        ("a", "p", date_from_offset(-0.01), 10.0, 4.0),
        ("a", "p", date_from_offset(-0.01), 10.0, 4.0),
        ("b", "P", date_from_offset(-9), None, 3.0),
        ("c", "p", date_from_offset(0), 1.15, None),
        ("d", "p", None, 50.0),
        ("e", "stranger", date_from_offset(0), 50.0),
    ),
    gives=[("P", 2024, 2, 1, 1000, 700, 600, 600), ("P", 2025, 1, 0, 115, 0, 115, 715)],
)

example(
    "payer_spend_totals",
    payers=table("id", ("y",)),
    encounters=table(
        "id payer start_time encounterclass patient total_claim_cost payer_coverage",
        ("a", "y", date_from_offset(0), "er", "p", 1.0, 0.5),
        ("a", "y", date_from_offset(0), "er", "p", 1.0, 0.5),
        ("b", "Y", date_from_offset(1), None, "P", 2.0),
        ("c", "stray", None, "er"),
    ),
    gives=[
        (3, "Y", 2025, "ER", 1, 1, 100, 50),
        (3, "Y", 2025, "UNKNOWN", 1, 1, 200, 0),
        (3, "UNKNOWN", -999, "ER", 1, 0, 0, 0),
        (2, "Y", 2025, None, 2, 1, 300, 50),
        (2, "UNKNOWN", -999, None, 1, 0, 0, 0),
        (1, "Y", None, None, 2, 1, 300, 50),
        (1, "UNKNOWN", None, None, 1, 0, 0, 0),
        (0, None, None, None, 3, 1, 300, 50),
    ],
)

example(
    "coverage_at_encounter",
    payer_transitions=add_line_numbers(
        *table(
            "payer secondary_payer memberid start_date end_date",
            ("open", None, "m1", date_from_offset(0), None),
            ("replaced", None, "m2", date_from_offset(10), date_from_offset(20)),
            ("inner", "extra", "m3", date_from_offset(10), date_from_offset(20)),
            (None, None, "m4", date_from_offset(15), None),
            patient="P",
        )
    ),
    encounters=table(
        "id start_time payer",
        *[
            ("a", date_from_offset(-1), "open"),
            ("b", date_from_offset(0), "OPEN"),
            ("c", date_from_offset(10), "extra"),
            ("d", date_from_offset(19), "open"),
        ],
        *[("e", date_from_offset(20), None), ("f", None, "open")],
        patient="p",
    ),
    gives=[
        ("A", "OPEN", None, None, "uncovered"),
        ("B", "OPEN", "OPEN", "M1", "primary"),
        ("C", "EXTRA", "INNER", "M3", "secondary"),
        ("D", "OPEN", "INNER", "M3", "mismatch"),
        ("E", None, "OPEN", "M1", "mismatch"),
        ("F", "OPEN", None, None, "uncovered"),
    ],
)

example(
    "coverage_spells",
    payer_transitions=add_line_numbers(
        *table(
            "payer start_date end_date",
            *[
                ("y", date_from_offset(0), date_from_offset(10)),
                ("Y", date_from_offset(0), date_from_offset(10)),
                ("y", date_from_offset(2), date_from_offset(3)),
                ("y", date_from_offset(10), date_from_offset(12)),
            ],
            *[
                ("y", date_from_offset(14), None),
                ("y", date_from_offset(20), date_from_offset(30)),
                ("y", date_from_offset(13), date_from_offset(13)),
                ("z", date_from_offset(1), date_from_offset(2)),
            ],
            (None, date_from_offset(0), date_from_offset(50)),
            patient="p",
        )
    ),
    gives=[
        ("P", "Y", date_from_offset(0), date_from_offset(12), 3, None),
        ("P", "Y", date_from_offset(14), None, 2, 2 * SECONDS_PER_DAY),
        ("P", "Z", date_from_offset(1), date_from_offset(2), 1, None),
    ],
)

example(
    "charge_transfer_chains",
    claims_transactions=table(
        "id tx_type chargeid transferoutid",
        *[
            ("a", "charge", 1),
            ("b", "TRANSFERIN", 2, 1),
            ("c", "TransferIn", 3, 2),
            ("d", "TRANSFERIN", 3, 9),
        ],
        *[
            ("e", "TRANSFERIN", 4, 9),
            ("f", "TRANSFERIN", 5, 5),
            ("g", "TRANSFERIN", 6, 5),
            ("h", "TRANSFEROUT", 9, 1),
        ],
    ),
    gives=[
        (2, 1, 1, True),
        (3, 1, 2, True),
        (4, 9, 1, False),
        (5, None, None, False),
        (6, None, None, False),
    ],
)

example(
    "patient_timeline",
    encounters=table(
        "id patient start_time code",
        ("a", "p", date_from_offset(0), 9),
        ("b", "P", date_from_offset(0), 10),
        ("c", "p"),
    ),
    observations=add_line_numbers(
        *table(
            "patient obs_time code",
            ("p", date_from_offset(2), "a"),
            ("p", date_from_offset(2), "A"),
            (None, date_from_offset(0), "a"),
        )
    ),
    clinical_records=add_line_numbers(
        {
            "dataset": "imaging_studies",
            "patient": "p",
            "start_time": date_from_offset(0),
            "code": 1,
            "procedure_code": 2,
        },
        {"dataset": "conditions", "patient": "p", "start_time": date_from_offset(0)},
    ),
    gives=[
        ("P", 1, date_from_offset(0), "conditions", "UNKNOWN", None),
        ("P", 2, date_from_offset(0), "encounters", "10", 0),
        ("P", 3, date_from_offset(0), "encounters", "9", 0),
        ("P", 4, date_from_offset(0), "imaging_studies", "2", 0),
        ("P", 5, date_from_offset(2), "observations", "A", 2 * SECONDS_PER_DAY),
    ],
)

example(
    "active_care_list",
    patients=table(
        "id deathdate", ("p", date(2025, 1, 1)), ("dead", date(2024, 12, 31))
    ),
    clinical_records=add_line_numbers(
        *table(
            "patient dataset code start_time stop_time",
            ("p", "conditions", 1, date_from_offset(-9), None),
            ("P", "conditions", 1, date_from_offset(-9), date_from_offset(0)),
            ("p", "conditions", 1, date_from_offset(-5), date_from_offset(1)),
            ("p", "conditions", 1, date_from_offset(0), None),
            ("p", "devices", 1, date_from_offset(-3), date_from_offset(1)),
            ("p", "medications", 2, date_from_offset(1), None),
            ("p", "procedures", 3, date_from_offset(-1), None),
            ("dead", "conditions", 1, date_from_offset(-9), None),
        )
    ),
    gives=[
        ("P", "conditions", 1, date_from_offset(-5), 2, True),
        ("P", "devices", 1, date_from_offset(-3), 1, False),
    ],
)

example(
    "observation_trends",
    observations=add_line_numbers(
        *table(
            "units obs_time obs_value",
            *[
                ("kg", date_from_offset(3), "100"),
                ("KG", date_from_offset(3), "4.5"),
                ("kg", date_from_offset(1), "-2"),
                ("kg", date_from_offset(2), "5"),
            ],
            *[
                ("kg", date_from_offset(3), " 7"),
                ("kg", date_from_offset(4), "12."),
                ("kg", None, "1"),
                (None, date_from_offset(0), "8"),
            ],
            patient="p",
            code="w",
        )
    ),
    gives=[
        ("P", "W", "KG", 3, date_from_offset(3), 4.5, 5.0, -2.0, 5.0, 2.5),
        ("P", "W", "UNKNOWN", 1, date_from_offset(0), 8.0, None, 8.0, 8.0, 8.0),
    ],
)

example(
    "allergy_medication_alerts",
    clinical_records=add_line_numbers(
        *table(
            "code code_system start_time stop_text severity2",
            (1, "RxNorm", date_from_offset(0), "2025-01-11 00:00:00", "Severe"),
            (1, "RXNORM", date_from_offset(5), "2025-01-07", "MILD"),
            (2, "SnomedCT", date_from_offset(0)),
            dataset="allergies",
            patient="p",
        ),
        *table(
            "code start_time",
            *[
                (1, date_from_offset(-1)),
                (1, date_from_offset(0)),
                (1, date_from_offset(0)),
                (1, date_from_offset(6)),
                (1, date_from_offset(10)),
                (2, date_from_offset(1)),
            ],
            dataset="medications",
            patient="P",
        ),
    ),
    gives=[
        ("P", 1, date_from_offset(0), date_from_offset(0), True),
        ("P", 1, date_from_offset(6), date_from_offset(0), True),
        ("P", 1, date_from_offset(10), date_from_offset(5), False),
    ],
)

example(
    "concurrent_medications",
    clinical_records=add_line_numbers(
        *table(
            "code start_time stop_time",
            *[
                (1, date_from_offset(0), date_from_offset(5)),
                (1, date_from_offset(1), date_from_offset(4)),
                (2, date_from_offset(5), None),
                (3, date_from_offset(6), date_from_offset(7)),
                (4, date_from_offset(7), date_from_offset(9)),
            ],
            *[
                (5, date_from_offset(6), date_from_offset(6)),
                (None, date_from_offset(6), None),
            ],
            dataset="medications",
            patient="p",
        )
    ),
    gives=[("P", 4, 2, date_from_offset(6))],
)

example(
    "condition_prevalence",
    patients=table(
        "id gender birthdate deathdate",
        ("adult", "F", date(2007, 1, 1)),
        ("well", "F", date(1980, 1, 2), date(2025, 1, 1)),
        ("minor", "f", date(2007, 1, 2)),
        ("dead", "F", date(2000, 1, 1), date(2024, 12, 31)),
        state="Ohio",
    ),
    encounters=table(
        "id patient", ("a", "ADULT"), ("b", "adult"), ("m", "minor"), ("d", "dead")
    ),
    clinical_records=add_line_numbers(
        *table(
            "encounter code",
            ("A", 1),
            ("b", 1),
            ("b",),
            ("m", 1),
            ("d", 1),
            dataset="conditions",
            patient="well",
        )
    ),
    gives=[
        ("OHIO", "FEMALE", "18-44", 1, 1, 2, 0.5),
        ("OHIO", "OTHERWISE", "0-17", 1, 1, 1, 1.0),
    ],
)

example(
    "infer_csv_schema",
    export_lines=make_export_lines(
        (1, "conditions", "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION"),
        (1, "conditions", '2024-03-09,2024-03-09,,1,1,"2024-03-09T17:05:00Z"'),
        (1, "conditions", '2024-03-10,2024-02-30,"",2,1.5,'),
        (1, "conditions", "too,short"),
        (2, "conditions", ""),
    ),
    gives=[
        (1, "conditions.csv", "START", 2, 0, "date", False),
        (1, "conditions.csv", "STOP", 2, 0, "string", True),
        (1, "conditions.csv", "PATIENT", 0, 2, "string", False),
        (1, "conditions.csv", "ENCOUNTER", 2, 0, "bigint", True),
        (1, "conditions.csv", "CODE", 2, 0, "double", True),
        (1, "conditions.csv", "DESCRIPTION", 1, 1, "timestamp", True),
    ],
)

example(
    "merged_link_losses",
    payers=table("id", ("y",)),
    encounters=table("id", ("e",)),
    claims=table(
        "id primarypatientinsuranceid secondarypatientinsuranceid",
        ("a", "y", "Y"),
        ("b", "y", "stray"),
    ),
    observations=add_line_numbers(
        *table(
            "encounter obs_value",
            ("e", "1"),
            ("e", "1"),
            ("E", "2"),
            ("e", "3"),
            ("x", "4"),
            ("x", "5"),
            code="w",
        )
    ),
    gives=[("IS_PAYER_FOR", 2, 1, 1), ("RECORDED_OBSERVATION", 1, 1, 2)],
)

example(
    "referral_paths",
    providers=table("id", *zip("abcdefxyz")),
    claims=table(
        "referringproviderid providerid id",
        *(
            (*edge, str(claim_id))
            for claim_id, edge in enumerate(
                "ac aB cd bd de ea fa fa fa yx xy zz zq".split()
            )
        ),
    ),
    gives=[
        ("A", "A", 0, "A"),
        ("B", "A", 1, "A,B"),
        ("C", "A", 1, "A,C"),
        ("D", "A", 2, "A,B,D"),
        ("E", "A", 3, "A,B,D,E"),
        ("F", "A", None, None),
        ("X", "X", 0, "X"),
        ("Y", "X", 1, "X,Y"),
        ("Z", "Z", 0, "Z"),
    ],
)

example(
    "treatment_pathways",
    patients=table("id", ("p",), ("q",)),
    encounters=table(
        "id patient", ("e1", "P"), ("e2", "p"), ("e3", "q"), ("e4", "stranger")
    ),
    clinical_records=add_line_numbers(
        *table(
            "dataset encounter code start_time",
            ("medications", "e1", 9, date_from_offset(1)),
            ("medications", "E2", 9, date_from_offset(8)),
            ("procedures", "e2", 3, date_from_offset(3.5)),
            ("medications", "e3", 9, date_from_offset(2)),
            ("medications", "e3", 10, date_from_offset(2)),
            ("careplans", "e3", 1, None),
            ("careplans", "e4", 1, date_from_offset(1)),
            reasoncode=7,
            patient="q",
        )
    ),
    gives=[
        (7, 1, "START", "medications:9", 1, 0.5, None),
        (7, 1, "START", "medications:10", 1, 0.5, None),
        (7, 2, "medications:9", "procedures:3", 1, 0.5, 2.5),
        (7, 2, "medications:10", "medications:9", 1, 0.5, 0.0),
    ],
)

example(
    "load_allergies",
    encounters=table("id", ("e",)),
    clinical_records=add_line_numbers(
        *table(
            "encounter code_system start_time stop_text reaction1 severity1 reaction2 severity2",
            (
                "e",
                "Unknown",
                date_from_offset(0.5),
                "resolved",
                10,
                "mild",
                9,
                "severe",
            ),
            (
                "E",
                "SnomedCT",
                date_from_offset(0),
                "2025-01-02",
                9,
                "mild",
                None,
                "fatal",
            ),
            ("e", "snomedct", date_from_offset(0), None, 10),
            (None, "unknown", date_from_offset(0), "2025-01-02 00:00:00"),
            ("e", "RxNorm", None),
            dataset="allergies",
            code=5,
        )
    ),
    gives=[
        (
            "E",
            5,
            "SNOMEDCT",
            date(2025, 1, 1),
            utc("1900-01-01"),
            "9:SEVERE,10:UNKNOWN",
            True,
        ),
        ("UNKNOWN", 5, "UNKNOWN", date(2025, 1, 1), date_from_offset(1), "", False),
    ],
)

example(
    "load_medications",
    payers=table("id", ("y",)),
    encounters=table("id", ("e",)),
    clinical_records=add_line_numbers(
        *table(
            "encounter payer base_cost payer_coverage dispenses reasoncode",
            ("e", "y", 5.0, 4.0, 2, 10),
            ("e", "y", 6.0, 3.0, 2, 9),
            ("E", "Y", 7.0),
            ("other", "stranger", None, 4.0, 1, 9),
            dataset="medications",
            start_time=date_from_offset(1),
        )
    ),
    gives=[
        (
            "E",
            -999,
            "Y",
            date_from_offset(1),
            utc("1900-01-01"),
            7.0,
            0.0,
            -999,
            0.0,
            "-999,9,10",
            True,
        ),
        (
            "OTHER",
            -999,
            "STRANGER",
            date_from_offset(1),
            utc("1900-01-01"),
            0.0,
            0.0,
            1,
            None,
            "9",
            False,
        ),
    ],
)

example(
    "load_procedures",
    encounters=table("id", ("e",)),
    clinical_records=add_line_numbers(
        *table(
            "encounter stop_time base_cost reasoncode",
            ("e", date_from_offset(2), 5.0, 10),
            ("E", date_from_offset(2), None, 9),
            ("e", None, 1.0, 8),
            (None, date_from_offset(3), 2.0),
            dataset="procedures",
            code=4,
            start_time=date_from_offset(1),
        )
    ),
    gives=[
        ("E", 4, date_from_offset(1), date_from_offset(2), 0.0, "9,10", True),
        ("UNKNOWN", 4, date_from_offset(1), date_from_offset(3), 2.0, "-999", False),
    ],
)

example(
    "load_imaging_studies",
    encounters=table("id", ("e",), ("f",)),
    clinical_records=add_line_numbers(
        *table(
            "id encounter instance_uid bodysite_code modality_code start_time",
            ("s", "f", "1.1", 10, "ct", date_from_offset(1)),
            ("S", "E", "1.2", 9, "CT"),
            (None, "other", "2.1", None, None, date_from_offset(2)),
            dataset="imaging_studies",
            procedure_code=3,
            sop_code="x",
        )
    ),
    gives=[
        ("S", utc("1900-01-01"), "UNKNOWN", "1.2", "3", "9,10", "CT", "X", "E,F"),
        (
            "UNKNOWN",
            date_from_offset(2),
            "UNKNOWN",
            "2.1",
            "3",
            "-999",
            "UNKNOWN",
            "X",
            "",
        ),
    ],
)

example(
    "load_observations",
    encounters=table("id", ("e",)),
    observations=add_line_numbers(
        *table(
            "encounter code description obs_value units obs_time",
            ("e", "1-a", "Height", "170", "cm", date_from_offset(2)),
            ("E", "1-A", None, " 171"),
            ("other", "1-a", "Length"),
            ("e", None, "Unknown", "yes", None, date_from_offset(1)),
        )
    ),
    gives=[
        ("E", "1-A", "LENGTH", "UNKNOWN", " 171", "UNKNOWN", None),
        ("E", "UNKNOWN", "UNKNOWN", "UNKNOWN", "YES", "UNKNOWN", date_from_offset(1)),
    ],
)

example(
    "address_nodes",
    patients=table(
        "id address lat lon",
        ("b", "1 Elm", 1.0),
        ("a", "1 ELM", 2.0, 2.0),
        ("c", "2 Oak", 3.0),
        zip=7,
    ),
    providers=table("id address zip", ("a", "2 oak", 7)),
    payers=table("id address zip", ("a", "1 Elm", 7), ("b", "1 Elm")),
    gives=[
        ("1 ELM", 7, 1.0, -999.0, "payers"),
        ("2 OAK", 7, -999.0, -999.0, "providers"),
        ("1 ELM", -999, None, None, "payers"),
    ],
)

example(
    "patient_identity_clusters",
    patients=table(
        "id ssn drivers passport",
        ("c", "1", "d1"),
        ("b", "000-00-0000", "D1", "p1"),
        ("a", None, None, "P1"),
        ("d", "000-00-0000", "p1"),
    ),
    gives=[("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)],
)

example(
    "record_owner_conflicts",
    encounters=table("id patient", ("e", "p"), ("e", "p"), ("f", None)),
    claims=table(
        "id appointmentid patientid",
        ("c", "E", "q"),
        ("c", "E", "q"),
        ("d", "e", "P"),
        ("g", "f", "q"),
    ),
    observations=add_line_numbers(
        *table("encounter patient", ("e", "q"), ("e", "q"), ("e", None), ("other", "q"))
    ),
    gives=[
        ("claims", "C", "E", "Q", "P"),
        ("observations", "1", "E", "Q", "P"),
        ("observations", "2", "E", "Q", "P"),
    ],
)

example(
    "load_supplies",
    encounters=table("id", ("e",)),
    clinical_records=add_line_numbers(
        *table(
            "encounter code quantity start_time",
            ("e", 1, 5, date_from_offset(2)),
            ("E", 1, None, date_from_offset(1)),
            ("e", None, 2),
            ("e ", 1, 9),
            dataset="supplies",
        )
    ),
    gives=[("E", 1, -999, date(2025, 1, 2)), ("E", -999, 2, None)],
)

example(
    "load_devices",
    encounters=table("id", ("e",)),
    clinical_records=add_line_numbers(
        *table(
            "encounter code udi start_time stop_time",
            ("e", 1, "maß", date_from_offset(1)),
            ("E", 1, "MASS", date_from_offset(1)),
            ("e", 1, "mass", date_from_offset(1), date_from_offset(2)),
            (None,),
            dataset="devices",
        )
    ),
    gives=[
        ("E", 1, "MASS", date_from_offset(1), utc("1900-01-01"), True),
        ("E", 1, "MASS", date_from_offset(1), date_from_offset(2), True),
        ("UNKNOWN", -999, "UNKNOWN", utc("1900-01-01"), utc("1900-01-01"), False),
    ],
)

example(
    "load_immunizations",
    encounters=table("id", ("e",)),
    clinical_records=add_line_numbers(
        *table(
            "encounter code description start_time base_cost",
            ("e", 1, "Flu", date_from_offset(2), 9.5),
            ("E", 1, "Unknown"),
            ("other", 1, "Influenza"),
            ("e", None, None, date_from_offset(1), 2.0),
            dataset="immunizations",
        )
    ),
    gives=[
        ("E", 1, "INFLUENZA", utc("1900-01-01"), 0.0),
        ("E", -999, "UNKNOWN", date_from_offset(1), 2.0),
    ],
)

example(
    "load_careplans",
    encounters=table("id", ("e",), ("f",)),
    clinical_records=add_line_numbers(
        *table(
            "id encounter code reasoncode start_time stop_time",
            ("plan", "f", 10, 3, date_from_offset(5), date_from_offset(6)),
            ("PLAN", "E", 9, None, date_from_offset(0)),
            (None, "other"),
            dataset="careplans",
        )
    ),
    gives=[
        ("PLAN", date(2025, 1, 1), None, "9,10", "-999,3", "E,F"),
        ("UNKNOWN", None, None, "-999", "-999", ""),
    ],
)

example(
    "load_claim_transactions",
    claims=table("id", ("c",)),
    claims_transactions=table(
        "id claimid chargeid tx_type",
        *[("t", "C", 1, "charge ")] * 2,
        ("u", "other"),
        ("v",),
    ),
    gives=[
        ("T", "C", 1, "CHARGE ", *[None] * 18, True),
        ("U", "OTHER", *[None] * 20, False),
        ("V", *[None] * 21, False),
    ],
)

example(
    "encounters_in_all_files",
    observations=add_line_numbers(
        *table("encounter", ("all",), ("all",), ("CASE",), (None,))
    ),
    clinical_records=add_line_numbers(
        *table(
            "dataset encounter",
            *product(CLINICAL_DATASETS, ["all", "case", "nine", "nine", None]),
        )
    ),
    gives=[("all",)],
)

SHARED_ADDRESS_TABLES = {
    "patients": table(
        "id address zip city county state",
        ("p", "1 Elm", 7, "Ayr", "Kent", "Ohio"),
        ("q", "1 Elm", None, "AYR"),
    ),
    "providers": table("id address zip city state", ("dr", "1 elm", 7, "Ely", "oh")),
}

example(
    "place_hierarchy",
    **SHARED_ADDRESS_TABLES,
    organizations=table("id address zip city state", ("org", "2 Oak", 7, "Ayr", "TX")),
    gives=[
        ("Address", "1 ELM|7", "City", "AYR", 2),
        ("Address", "1 ELM|7", "City", "ELY", 2),
        ("Address", "1 ELM|-999", "City", "AYR", 1),
        ("Address", "2 OAK|7", "City", "AYR", 1),
        *(("City", "AYR", "County", county, 2) for county in ("KENT", "UNKNOWN")),
        *(("City", "AYR", "State", state, 3) for state in ("OHIO", "TEXAS", "UNKNOWN")),
        ("County", "KENT", "State", "OHIO", 1),
        ("County", "UNKNOWN", "State", "UNKNOWN", 1),
    ],
)

example(
    "patient_place_paths",
    **SHARED_ADDRESS_TABLES,
    gives=[
        (patient, "AYR", *county_and_state, address_city)
        for patient, address_city in [("P", "AYR"), ("P", "ELY"), ("Q", "AYR")]
        for county_and_state in [("KENT", "OHIO"), ("UNKNOWN", "UNKNOWN")]
    ],
)

example(
    "graph_hub_nodes",
    patients=table("id", ("p",), ("q",)),
    encounters=table(
        "id patient code",
        ("a", "q", 9),
        ("a", "q", 9),
        ("b", "P", 10),
        ("c", "stranger"),
        ("d",),
    ),
    gives=[
        ("HAD_ENCOUNTER", 1, "P", 1, 0.5),
        ("HAD_ENCOUNTER", 2, "Q", 1, 0.5),
        ("HAS_ENCOUNTER_CLASS", 1, "UNKNOWN", 4, 1.0),
        ("HAS_ENCOUNTER_CODE", 1, "-999", 2, 0.5),
        ("HAS_ENCOUNTER_CODE", 2, "10", 1, 0.25),
        ("HAS_ENCOUNTER_CODE", 3, "9", 1, 0.25),
        ("HAS_DIAGNOSIS_CODE", 1, "-999", 4, 1.0),
    ],
)

example(
    "nearest_organizations",
    patients=table("id lat lon", ("p", 0.0, 0.0), ("q", 91.0, 0.0), ("r", 0.0)),
    organizations=table(
        "id lat lon", *((org_id, 0.0, 0.0) for org_id in "edcb"), ("a", 1.0, 0.0)
    ),
    encounters=table(
        "id patient organization",
        *[("1", "P", "c")] * 2,
        ("2", "p", "C"),
        ("3", "q", "b"),
    ),
    gives=[("P", 1, "B", 0.0, 0), ("P", 2, "C", 0.0, 2), ("P", 3, "D", 0.0, 0)],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Submit the selected example jobs to a thread pool and yield their futures, keyed by job name."""
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    export_dirs = {
        job: write_export(tmp_path_factory.mktemp(job), **EXAMPLES[job][1])
        for job in selected_jobs
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(
                lambda name: to_multiset(JOBS[name](spark, export_dirs[name])), job
            )
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(results, job):
    assert results[job].result() == to_multiset(EXAMPLES[job][0])
