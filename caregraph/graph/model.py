"""The graph schema: 27 node labels and 45 relationship types.

Each label is a table that is unique on its key. Each combination of source label, type and target label
is a table with the columns ``src`` and ``dst``, unique on that pair. Each endpoint holds a node key: a
scalar, or a struct for composite keys.

Links are never replaced, so a corrected encounter is linked to both its old and its new patient. For each
type whose links all come from a single record, the owning node stores a pointer to the endpoints it most
recently referenced. This distinguishes *current* links from historical ones.
"""

from collections.abc import Sequence
from enum import Enum, unique

from caregraph.sources.schemas import to_ddl, parse_schema


@unique
class Node(Enum):
    """A node label with its key columns and properties."""

    PATIENT = (
        "Patient",
        "id",
        """birthdate date, deathdate date, ssn, drivers, passport, name_prefix, first_name, middle_name, last_name,
        name_suffix, maiden, marital, fips bigint, zipcode bigint, latitude double, longitude double,
        healthcare_expenses double, healthcare_coverage double, income bigint""",
    )
    ORGANIZATION = (
        "Organization",
        "id",
        "org_name, phone, revenue double, utilization bigint",
    )
    PROVIDER = (
        "Provider",
        "id",
        "provider_name, speciality, encounter_count bigint, procedure_count bigint",
    )
    PAYER = (
        "Payer",
        "id",
        """payer_name, ownership, phone, amount_covered double, amount_uncovered double, revenue double,
        covered_encounters bigint, uncovered_encounters bigint, covered_medications bigint,
        uncovered_medications bigint, covered_procedures bigint, uncovered_procedures bigint,
        covered_immunizations bigint, uncovered_immunizations bigint, unique_customers bigint, qols_avg double,
        member_months bigint""",
    )

    RACE = ("Race", "name")
    ETHNICITY = ("Ethnicity", "name")
    GENDER = ("Gender", "name")
    ADDRESS = (
        "Address",
        "address, zipcode bigint",
        "latitude double, longitude double, last_writer, matches_by_street boolean",
    )
    CITY = ("City", "name")
    COUNTY = ("County", "name")
    STATE = ("State", "name")

    ENCOUNTER = (
        "Encounter",
        "id",
        """start_time timestamp, stop_time timestamp, base_encounter_cost double, total_claim_cost double,
        payer_coverage double""",
    )
    ENCOUNTER_CLASS = ("EncounterClass", "name")
    CLAIM = (
        "Claim",
        "id",
        """departmentid bigint, patientdepartmentid bigint, currentillnessdate timestamp, servicedate timestamp,
        status1, status2, statusp, outstanding1 double, outstanding2 double, outstandingp double,
        lastbilleddate1 timestamp, lastbilleddate2 timestamp, lastbilleddatep timestamp,
        healthcareclaimtypeid1 bigint, healthcareclaimtypeid2 bigint""",
    )
    CLAIM_TRANSACTION = (
        "ClaimTransaction",
        "id",
        """claimid, chargeid bigint, tx_type, amount double, pay_method, fromdate timestamp, todate timestamp,
        placeofservice, procedurecode bigint, units bigint, departmentid bigint, notes, unitamount double,
        transferoutid bigint, transfertype, payments double, adjustments double, transfers double,
        outstanding double, linenote, feescheduleid bigint""",
    )

    PROCEDURE = (
        "Procedure",
        "encounter, code bigint, start_time timestamp, stop_time timestamp",
        "base_cost double",
    )
    DEVICE = (
        "Device",
        "encounter, code bigint, udi, start_time timestamp, stop_time timestamp",
    )
    MEDICATION = (
        "Medication",
        "encounter, code bigint, payer, start_time timestamp, stop_time timestamp",
        "base_cost double, totalcost double, dispenses bigint",
    )
    ALLERGY = (
        "Allergy",
        "encounter, code bigint, code_system, started_on date, stopped_at timestamp",
    )
    IMAGING_STUDY = (
        "ImagingStudy",
        "id",
        "conducted_at timestamp, series_uid, instance_uid",
    )
    CAREPLAN = ("Careplan", "id", "started_on date, stopped_on date")

    # The label of an allergy's code comes from the data, so all code dictionaries share the CODE table.
    # Its code_system column holds the label, and the six well-known labels are subsets of it.
    CODE = ("Code", "code_system, code", "description")
    SNOMEDCT = ("SNOMEDCT", "code", "description")
    LOINC = ("LOINC", "code", "description")
    RXNORM = ("RXNORM", "code", "description")
    CVX = ("CVX", "code", "description")
    DICOMDCM = ("DICOMDCM", "code", "description")
    DICOMSOP = ("DICOMSOP", "code", "description")

    def __init__(self, label: str, key: str, properties: str = ""):
        self.label = label
        self.key = parse_schema(key)
        self.properties = parse_schema(properties)
        self.columns = self.key | self.properties
        self.folder = f"nodes/{label}"

    @property
    def is_dictionary(self) -> bool:
        """Whether the label is a single code system within :attr:`CODE`."""
        return list(self.key) == ["code"]

    @property
    def table(self) -> "Node":
        """The label whose table stores these nodes."""
        return Node.CODE if self.is_dictionary else self

    @property
    def key_type(self) -> str:
        """The SQL type of a link endpoint that references this label."""
        return (
            f"struct<{to_ddl(self.key)}>"
            if len(self.key) > 1
            else next(iter(self.key.values()))
        )

    def key_from(self, expressions: Sequence[str] = ()) -> str:
        """Build the SQL for a link endpoint from one expression per key column, defaulting to the key columns."""
        key_exprs = dict(zip(self.key, expressions or self.key, strict=True))
        if len(key_exprs) == 1:
            return next(iter(key_exprs.values()))
        return f"struct({', '.join(f'{expr} AS {name}' for name, expr in key_exprs.items())})"


_MEMBERSHIP_SCHEMA = (
    "start_date timestamp, end_date timestamp, memberid, plan_ownership, owner_name"
)
_SERVICE_NODES = (Node.ORGANIZATION, Node.PROVIDER, Node.PAYER)


@unique
class Link(Enum):
    """A relationship type between two labels, with its properties."""

    HAS_RACE = (Node.PATIENT, "HAS_RACE", Node.RACE)
    HAS_ETHNICITY = (Node.PATIENT, "HAS_ETHNICITY", Node.ETHNICITY)
    PATIENT_GENDER = (Node.PATIENT, "HAS_GENDER", Node.GENDER)
    PATIENT_ADDRESS = (Node.PATIENT, "HAS_ADDRESS", Node.ADDRESS)
    PATIENT_CITY = (Node.PATIENT, "LIVES_IN_CITY", Node.CITY)
    ORGANIZATION_ADDRESS = (Node.ORGANIZATION, "HAS_ADDRESS", Node.ADDRESS)
    ORGANIZATION_CITY = (Node.ORGANIZATION, "IS_LOCATED_IN_CITY", Node.CITY)
    PROVIDER_GENDER = (Node.PROVIDER, "HAS_GENDER", Node.GENDER)
    PROVIDER_ADDRESS = (Node.PROVIDER, "HAS_ADDRESS", Node.ADDRESS)
    PROVIDER_CITY = (Node.PROVIDER, "LIVES_IN_CITY", Node.CITY)
    BELONGS_TO = (Node.PROVIDER, "BELONGS_TO", Node.ORGANIZATION)
    PAYER_ADDRESS = (Node.PAYER, "HAS_ADDRESS", Node.ADDRESS)
    PAYER_CITY = (Node.PAYER, "IS_LOCATED_IN_CITY", Node.CITY)
    IS_HEADQUARTERED_IN_STATE = (Node.PAYER, "IS_HEADQUARTERED_IN_STATE", Node.STATE)
    HAS_PAYER = (
        Node.PATIENT,
        "HAS_PAYER",
        Node.PAYER,
        f"cover_type, {_MEMBERSHIP_SCHEMA}",
    )
    HAS_CUSTOMER = (Node.PAYER, "HAS_CUSTOMER", Node.PATIENT, _MEMBERSHIP_SCHEMA)

    ADDRESS_CITY = (Node.ADDRESS, "IS_LOCATED_IN_CITY", Node.CITY)
    CITY_COUNTY = (Node.CITY, "IS_PART_OF", Node.COUNTY)
    CITY_STATE = (Node.CITY, "IS_PART_OF", Node.STATE)
    COUNTY_STATE = (Node.COUNTY, "IS_PART_OF", Node.STATE)

    HAD_ENCOUNTER = (Node.PATIENT, "HAD_ENCOUNTER", Node.ENCOUNTER)
    WAS_PROVIDER_FOR_ENCOUNTER = (
        Node.PROVIDER,
        "WAS_PROVIDER_FOR_ENCOUNTER",
        Node.ENCOUNTER,
    )
    WAS_ORGANIZATION_FOR_ENCOUNTER = (
        Node.ORGANIZATION,
        "WAS_ORGANIZATION_FOR_ENCOUNTER",
        Node.ENCOUNTER,
    )
    BILLED_TO = (Node.ENCOUNTER, "BILLED_TO", Node.PAYER)
    HAS_ENCOUNTER_CLASS = (Node.ENCOUNTER, "HAS_ENCOUNTER_CLASS", Node.ENCOUNTER_CLASS)
    HAS_ENCOUNTER_CODE = (Node.ENCOUNTER, "HAS_ENCOUNTER_CODE", Node.SNOMEDCT)
    ENCOUNTER_DIAGNOSIS = (Node.ENCOUNTER, "HAS_DIAGNOSIS_CODE", Node.SNOMEDCT)

    HAS_CLAIM = (Node.ENCOUNTER, "HAS_CLAIM", Node.CLAIM)
    IS_PAYER_FOR = (Node.PAYER, "IS_PAYER_FOR", Node.CLAIM, "role")
    WAS_PROVIDER_FOR = (Node.PROVIDER, "WAS_PROVIDER_FOR", Node.CLAIM, "role")
    CLAIM_DIAGNOSIS = (Node.CLAIM, "HAS_DIAGNOSIS_CODE", Node.SNOMEDCT)
    HAS_TRANSACTION = (Node.CLAIM, "HAS_TRANSACTION", Node.CLAIM_TRANSACTION)

    RECORDED_CONDITION = (
        Node.ENCOUNTER,
        "RECORDED_CONDITION",
        Node.SNOMEDCT,
        "started_on date, stopped_on date",
    )
    RECORDED_OBSERVATION = (
        Node.ENCOUNTER,
        "RECORDED_OBSERVATION",
        Node.LOINC,
        "category, obs_value, units, observed_at timestamp",
    )
    USED_SUPPLY = (
        Node.ENCOUNTER,
        "USED_SUPPLY",
        Node.SNOMEDCT,
        "quantity bigint, used_at date",
    )
    ADMINISTERED_IMMUNIZATION = (
        Node.ENCOUNTER,
        "ADMINISTERED_IMMUNIZATION",
        Node.CVX,
        "administered_at timestamp, base_cost double",
    )

    PERFORMED_PROCEDURE = (Node.ENCOUNTER, "PERFORMED_PROCEDURE", Node.PROCEDURE)
    PROCEDURE_CODE = (Node.PROCEDURE, "HAS_PROCEDURE_CODE", Node.SNOMEDCT)
    IS_REASON_FOR_PROCEDURE = (Node.PROCEDURE, "IS_REASON_FOR_PROCEDURE", Node.SNOMEDCT)

    USED_DEVICE = (Node.ENCOUNTER, "USED_DEVICE", Node.DEVICE)
    HAS_DEVICE_CODE = (Node.DEVICE, "HAS_DEVICE_CODE", Node.SNOMEDCT)

    PRESCRIBED_MEDICINE = (Node.ENCOUNTER, "PRESCRIBED_MEDICINE", Node.MEDICATION)
    HAS_MEDICATION_CODE = (Node.MEDICATION, "HAS_MEDICATION_CODE", Node.RXNORM)
    IS_REASON_FOR_PRESCRIPTION = (
        Node.MEDICATION,
        "IS_REASON_FOR_PRESCRIPTION",
        Node.SNOMEDCT,
    )
    COVERED_BY_PAYER = (
        Node.MEDICATION,
        "COVERED_BY_PAYER",
        Node.PAYER,
        "payer_coverage double",
    )

    RECORDED_ALLERGY = (Node.ENCOUNTER, "RECORDED_ALLERGY", Node.ALLERGY)
    HAS_ALLERGY_CODE = (Node.ALLERGY, "HAS_ALLERGY_CODE", Node.CODE)
    HAS_REACTION_CODE = (Node.ALLERGY, "HAS_REACTION_CODE", Node.SNOMEDCT, "severity")

    PERFORMED_IMAGING_STUDY = (
        Node.ENCOUNTER,
        "PERFORMED_IMAGING_STUDY",
        Node.IMAGING_STUDY,
    )
    IMAGING_PROCEDURE_CODE = (Node.IMAGING_STUDY, "HAS_PROCEDURE_CODE", Node.SNOMEDCT)
    HAS_BODYSITE_CODE = (Node.IMAGING_STUDY, "HAS_BODYSITE_CODE", Node.SNOMEDCT)
    HAS_MODALITY_CODE = (Node.IMAGING_STUDY, "HAS_MODALITY_CODE", Node.DICOMDCM)
    HAS_SOP_CODE = (Node.IMAGING_STUDY, "HAS_SOP_CODE", Node.DICOMSOP)

    IMPLEMENTED_CAREPLAN = (Node.ENCOUNTER, "IMPLEMENTED_CAREPLAN", Node.CAREPLAN)
    HAS_CAREPLAN_CODE = (Node.CAREPLAN, "HAS_CAREPLAN_CODE", Node.SNOMEDCT)
    IS_REASON_FOR_CAREPLAN = (Node.CAREPLAN, "IS_REASON_FOR_CAREPLAN", Node.SNOMEDCT)

    def __init__(self, source: Node, rel_type: str, target: Node, properties: str = ""):
        self.source = source
        self.rel_type = rel_type
        self.target = target
        self.ends = {"src": source, "dst": target}
        self.key = {endpoint: node.key_type for endpoint, node in self.ends.items()}
        self.properties = parse_schema(properties)
        self.columns = self.key | self.properties
        self.folder = f"links/{rel_type}/{source.label}-{target.label}"

        # A traversal from a patient reaches near_end first. The link's files are sorted by that endpoint.
        is_inbound = source in _SERVICE_NODES and target in (
            Node.PATIENT,
            Node.ENCOUNTER,
            Node.CLAIM,
        )
        self.near_end, self.far_end = ("dst", "src") if is_inbound else ("src", "dst")

    @property
    def naming_end(self) -> str | None:
        """The endpoint whose record defines the link, or ``None`` if links come from many records and all stay valid."""
        return (
            "src"
            if self in _SOURCE_OWNED_LINKS
            else "dst" if self in _TARGET_OWNED_LINKS else None
        )

    @property
    def named_end(self) -> str:
        """The referenced endpoint, opposite :attr:`naming_end`."""
        return "dst" if self.naming_end == "src" else "src"

    @property
    def owner(self) -> Node | None:
        """The node label at :attr:`naming_end`."""
        return self.ends.get(self.naming_end)

    @property
    def names_several(self) -> bool:
        """Whether a single :attr:`owner` record can reference multiple endpoints."""
        return self in (Link.IS_PAYER_FOR, Link.WAS_PROVIDER_FOR, Link.CLAIM_DIAGNOSIS)

    @property
    def pointer(self) -> str:
        """The :attr:`owner` column that stores the most recently referenced endpoints."""
        return f"current_{self.name.lower()}"

    @property
    def pointer_type(self) -> str:
        """The SQL type of :attr:`pointer`: the key type of the referenced endpoint, or an array of that type."""
        return (
            f"array<{self.key[self.named_end]}>"
            if self.names_several
            else self.key[self.named_end]
        )


_SOURCE_OWNED_LINKS = {
    Link.HAS_RACE,
    Link.HAS_ETHNICITY,
    Link.PATIENT_GENDER,
    Link.PATIENT_ADDRESS,
    Link.PATIENT_CITY,
    Link.PROVIDER_GENDER,
    Link.PROVIDER_ADDRESS,
    Link.PROVIDER_CITY,
    Link.BELONGS_TO,
    Link.ORGANIZATION_CITY,
    Link.PAYER_ADDRESS,
    Link.PAYER_CITY,
    Link.IS_HEADQUARTERED_IN_STATE,
    Link.BILLED_TO,
    Link.HAS_ENCOUNTER_CLASS,
    Link.HAS_ENCOUNTER_CODE,
    Link.ENCOUNTER_DIAGNOSIS,
    Link.CLAIM_DIAGNOSIS,
}
_TARGET_OWNED_LINKS = {
    Link.HAD_ENCOUNTER,
    Link.WAS_PROVIDER_FOR_ENCOUNTER,
    Link.WAS_ORGANIZATION_FOR_ENCOUNTER,
    Link.HAS_CLAIM,
    Link.IS_PAYER_FOR,
    Link.WAS_PROVIDER_FOR,
    Link.HAS_TRANSACTION,
}

type Table = Node | Link

NODE_TABLES = tuple(node for node in Node if not node.is_dictionary)

# The delivery that created an encounter; null for encounters from the initial export.
FIRST_DELIVERY = "first_delivery"


def get_record_columns(table: Table) -> dict[str, str]:
    """Return a table's own columns, followed by the metadata columns maintained by loads."""
    pointer_columns = {
        link.pointer: link.pointer_type for link in Link if link.owner is table
    }
    return (
        table.columns
        | pointer_columns
        | ({FIRST_DELIVERY: "bigint"} if table is Node.ENCOUNTER else {})
    )
