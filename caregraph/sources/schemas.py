"""Explicit schemas for the 18 export files and their supporting tables.

Schemas are never inferred: the type of an all-null column would vary with the data, and inference requires
an extra pass over the file.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

# Claims may have any number of diagnosis columns.
DIAGNOSIS_COLUMN_PATTERN = r"diagnosis\d+"


def parse_schema(declaration: str) -> dict[str, str]:
    """Parse a declaration like ``"id, zip bigint"`` into a mapping of column name to type, defaulting to string."""
    column_specs = (spec.split() for spec in declaration.split(",") if spec.strip())
    return {name: dtype[0] if dtype else "string" for name, *dtype in column_specs}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Dataset:
    """The definition of a source file or table.

    ``csv_names`` maps columns to their CSV header names where these differ from the uppercased column name.
    ``extra_columns`` is a regex matching optional string columns that are read if present in a file.
    """

    name: str
    columns: Mapping[str, str]
    csv_names: Mapping[str, str] = field(default_factory=dict)
    extra_columns: str | None = None

    @property
    def row_id(self) -> str:
        """The name of the column that identifies a row: its ID, or otherwise its line number."""
        return next(iter(self.columns))

    def heading(self, column: str) -> str:
        """Return the CSV header name for ``column``."""
        return self.csv_names.get(column, "Id" if column == "id" else column.upper())

    def column_for(self, header_name: str) -> str:
        """Return the column name for a CSV header name. Column names are also accepted as header names."""
        header_to_column = {
            csv_name.lower(): column for column, csv_name in self.csv_names.items()
        }
        return header_to_column.get(header_name.lower(), header_name.lower())

    def columns_with_extras(self, file_columns: Iterable[str]) -> dict[str, str]:
        """Return the declared columns, followed by any ``file_columns`` that match ``extra_columns``."""
        extras = [
            name
            for name in file_columns
            if self.extra_columns and re.fullmatch(self.extra_columns, name)
        ]
        return {
            **self.columns,
            **{name: "string" for name in extras if name not in self.columns},
        }


_PERIOD_HEADERS = {"start_time": "START", "stop_time": "STOP"}
_DATE_HEADERS = {"start_time": "DATE"}


def _clinical_dataset(name: str, columns: str, csv_names: Mapping[str, str]) -> Dataset:
    return Dataset(
        name,
        parse_schema(
            f"line_no bigint, patient, encounter, start_time timestamp, {columns}"
        ),
        csv_names,
    )


# These nine files may also arrive as a single clinical_records table, with dataset as the discriminator column.
_CLINICAL_SCHEMAS = (
    _clinical_dataset(
        "conditions", "stop_time timestamp, code bigint, description", _PERIOD_HEADERS
    ),
    _clinical_dataset(
        "supplies", "code bigint, description, quantity bigint", _DATE_HEADERS
    ),
    _clinical_dataset(
        "procedures",
        "stop_time timestamp, code bigint, description, base_cost double, reasoncode bigint, reasondescription",
        _PERIOD_HEADERS,
    ),
    _clinical_dataset(
        "devices", "stop_time timestamp, code bigint, description, udi", _PERIOD_HEADERS
    ),
    _clinical_dataset(
        "immunizations", "code bigint, description, base_cost double", _DATE_HEADERS
    ),
    _clinical_dataset(
        "medications",
        """stop_time timestamp, code bigint, description, base_cost double, payer, payer_coverage double,
        dispenses bigint, totalcost double, reasoncode bigint, reasondescription""",
        _PERIOD_HEADERS,
    ),
    _clinical_dataset(
        "allergies",
        """stop_text, code bigint, description, code_system, allergy_type, category,
        reaction1 bigint, description1, severity1, reaction2 bigint, description2, severity2""",
        {
            "start_time": "START",
            "stop_text": "STOP",
            "code_system": "SYSTEM",
            "allergy_type": "TYPE",
        },
    ),
    _clinical_dataset(
        "imaging_studies",
        """id, series_uid, instance_uid, bodysite_code bigint, bodysite_description, modality_code,
        modality_description, sop_code, sop_description, procedure_code bigint""",
        _DATE_HEADERS,
    ),
    _clinical_dataset(
        "careplans",
        "id, stop_time timestamp, code bigint, description, reasoncode bigint, reasondescription",
        _PERIOD_HEADERS,
    ),
)

_TABLE_SCHEMAS = (
    Dataset(
        "patients",
        parse_schema(
            """id, birthdate date, deathdate date, ssn, drivers, passport, name_prefix, first_name, middle_name,
            last_name, name_suffix, maiden, marital, race, ethnicity, gender, birthplace, address, city, state,
            county, fips bigint, zip bigint, lat double, lon double, healthcare_expenses double,
            healthcare_coverage double, income bigint"""
        ),
        {
            "name_prefix": "PREFIX",
            "first_name": "FIRST",
            "middle_name": "MIDDLE",
            "last_name": "LAST",
            "name_suffix": "SUFFIX",
        },
    ),
    Dataset(
        "organizations",
        parse_schema(
            """id, org_name, address, city, state, zip bigint, lat double, lon double, phone, revenue double,
            utilization bigint"""
        ),
        {"org_name": "NAME"},
    ),
    Dataset(
        "providers",
        parse_schema(
            """id, organization, provider_name, gender, speciality, address, city, state, zip bigint, lat double,
            lon double, encounter_count bigint, procedure_count bigint"""
        ),
        {
            "provider_name": "NAME",
            "encounter_count": "ENCOUNTERS",
            "procedure_count": "PROCEDURES",
        },
    ),
    Dataset(
        "payers",
        parse_schema(
            """id, payer_name, ownership, address, city, state_headquartered, zip bigint, phone,
            amount_covered double, amount_uncovered double, revenue double, covered_encounters bigint,
            uncovered_encounters bigint, covered_medications bigint, uncovered_medications bigint,
            covered_procedures bigint, uncovered_procedures bigint, covered_immunizations bigint,
            uncovered_immunizations bigint, unique_customers bigint, qols_avg double, member_months bigint"""
        ),
        {"payer_name": "NAME"},
    ),
    Dataset(
        "encounters",
        parse_schema(
            """id, start_time timestamp, stop_time timestamp, patient, organization, provider, payer,
            encounterclass, code bigint, description, base_encounter_cost double, total_claim_cost double,
            payer_coverage double, reasoncode bigint, reasondescription"""
        ),
        _PERIOD_HEADERS,
    ),
    Dataset(
        "claims",
        parse_schema(
            """id, patientid, providerid, primarypatientinsuranceid, secondarypatientinsuranceid,
            departmentid bigint, patientdepartmentid bigint, diagnosis1, diagnosis2, diagnosis3, diagnosis4,
            diagnosis5, diagnosis6, diagnosis7, diagnosis8, referringproviderid, appointmentid,
            currentillnessdate timestamp, servicedate timestamp, supervisingproviderid, status1, status2, statusp,
            outstanding1 double, outstanding2 double, outstandingp double, lastbilleddate1 timestamp,
            lastbilleddate2 timestamp, lastbilleddatep timestamp, healthcareclaimtypeid1 bigint,
            healthcareclaimtypeid2 bigint"""
        ),
        extra_columns=DIAGNOSIS_COLUMN_PATTERN,
    ),
    Dataset(
        "claims_transactions",
        parse_schema(
            """id, claimid, chargeid bigint, patientid, tx_type, amount double, pay_method, fromdate timestamp,
            todate timestamp, placeofservice, procedurecode bigint, modifier1, modifier2, diagnosisref1 bigint,
            diagnosisref2 bigint, diagnosisref3 bigint, diagnosisref4 bigint, units bigint, departmentid bigint,
            notes, unitamount double, transferoutid bigint, transfertype, payments double, adjustments double,
            transfers double, outstanding double, appointmentid, linenote, patientinsuranceid,
            feescheduleid bigint, providerid, supervisingproviderid"""
        ),
        {"id": "ID", "tx_type": "TYPE", "pay_method": "METHOD"},
    ),
    Dataset(
        "observations",
        parse_schema(
            """line_no bigint, obs_time timestamp, patient, encounter, category, code, description, obs_value,
            units, value_type"""
        ),
        {"obs_time": "DATE", "obs_value": "VALUE", "value_type": "TYPE"},
    ),
    Dataset(
        "payer_transitions",
        parse_schema(
            """line_no bigint, patient, memberid, start_date timestamp, end_date timestamp, payer, secondary_payer,
            plan_ownership, owner_name"""
        ),
    ),
    Dataset(
        "clinical_records",
        parse_schema("line_no bigint, dataset")
        | {
            name: dtype
            for dataset in _CLINICAL_SCHEMAS
            for name, dtype in dataset.columns.items()
        },
    ),
    Dataset(
        "export_lines",
        parse_schema("line_no bigint, delivery bigint, file_name, line_text"),
    ),
    Dataset(
        "chat_messages",
        parse_schema(
            """message_id bigint, session_id bigint, sent_at timestamp, sender, patient, first_name, last_name,
            message, follow_up, intent"""
        ),
    ),
)

DATASETS = {dataset.name: dataset for dataset in _TABLE_SCHEMAS + _CLINICAL_SCHEMAS}
CLINICAL_DATASETS = tuple(dataset.name for dataset in _CLINICAL_SCHEMAS)
