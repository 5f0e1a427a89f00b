"""Load plans for the ten clinical files.

Records are linked to their encounter; their own patient column is ignored. Every row's codes are upserted
into the code dictionaries, even if the row produces no node or link.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_NUMBER, clean, fill_timestamps
from caregraph.functions.times import parse_utc, utc_date
from caregraph.graph.model import Link, Node
from caregraph.operators.merge import identity_mapping
from caregraph.operators.reshape import unpivot_groups
from caregraph.plans.writes import (
    LAST_LINE_ORDER,
    NO_DESCRIPTION,
    LoadPlan,
    RejectionRule,
    codes,
    links,
    nodes,
)

REACTIONS_PER_ALLERGY = 2
_HAS_START_AND_STOP = "start_time IS NOT NULL AND stop_time IS NOT NULL"


def _clean_date_records(rows: DataFrame) -> DataFrame:
    return clean(
        rows.withColumns(
            {"started_on": utc_date("start_time"), "stopped_on": utc_date("stop_time")}
        )
    )


def _clean_supplies(rows: DataFrame) -> DataFrame:
    return clean(rows.withColumn("used_at", utc_date("start_time")))


def _clean_procedures(rows: DataFrame) -> DataFrame:
    return clean(rows, amounts=["base_cost"])


def _clean_timestamp_records(rows: DataFrame) -> DataFrame:
    return fill_timestamps(
        clean(rows, amounts=["base_cost", "totalcost", "payer_coverage"])
    )


def _clean_allergies(rows: DataFrame) -> DataFrame:
    # The export lists SNOMEDCT allergy codes under the code system 'Unknown'.
    recoded = rows.replace("Unknown", Node.SNOMEDCT.label, "code_system")
    period_cols = {
        "started_on": utc_date("start_time"),
        "stopped_at": parse_utc(F.col("stop_text")),
    }
    return fill_timestamps(clean(recoded.withColumns(period_cols)))


def _filter_timed_procedures(procedures: DataFrame) -> DataFrame:
    return procedures.filter(_HAS_START_AND_STOP)


def _filter_dated_allergies(allergies: DataFrame) -> DataFrame:
    return allergies.filter("started_on IS NOT NULL")


def _unpivot_reactions(allergies: DataFrame) -> DataFrame:
    column_groups = [
        (F.lit(slot), f"reaction{slot}", f"description{slot}", f"severity{slot}")
        for slot in range(1, REACTIONS_PER_ALLERGY + 1)
    ]
    output_cols = ["slot", "reaction", "description", "severity"]
    reactions = unpivot_groups(
        allergies, [*Node.ALLERGY.key, "line_no"], column_groups, output_cols
    )
    return reactions.filter(F.col("reaction") != MISSING_NUMBER)


def _unpivot_dated_reactions(allergies: DataFrame) -> DataFrame:
    return _unpivot_reactions(_filter_dated_allergies(allergies))


_RECORD_CODE_WRITE = codes(Node.SNOMEDCT, "code", "description")
_REASON_CODE_WRITE = codes(Node.SNOMEDCT, "reasoncode", "reasondescription")

CONDITIONS = LoadPlan(
    "conditions",
    _clean_date_records,
    main=Link.RECORDED_CONDITION,
    writes=(
        _RECORD_CODE_WRITE,
        links(
            Link.RECORDED_CONDITION,
            "encounter",
            "code",
            LAST_LINE_ORDER,
            **identity_mapping("started_on", "stopped_on"),
        ),
    ),
)

OBSERVATIONS = LoadPlan(
    "observations",
    clean,
    main=Link.RECORDED_OBSERVATION,
    writes=(
        codes(Node.LOINC, "code", "description"),
        links(
            Link.RECORDED_OBSERVATION,
            "encounter",
            "code",
            LAST_LINE_ORDER,
            observed_at="obs_time",
            **identity_mapping("category", "obs_value", "units"),
        ),
    ),
)

SUPPLIES = LoadPlan(
    "supplies",
    _clean_supplies,
    main=Link.USED_SUPPLY,
    writes=(
        _RECORD_CODE_WRITE,
        links(
            Link.USED_SUPPLY,
            "encounter",
            "code",
            LAST_LINE_ORDER,
            **identity_mapping("quantity", "used_at"),
        ),
    ),
)

PROCEDURES = LoadPlan(
    "procedures",
    _clean_procedures,
    main=Node.PROCEDURE,
    writes=(
        _RECORD_CODE_WRITE,
        _REASON_CODE_WRITE,
        nodes(Node.PROCEDURE, LAST_LINE_ORDER).over(_filter_timed_procedures),
        links(Link.PERFORMED_PROCEDURE, src="encounter").over(_filter_timed_procedures),
        links(Link.PROCEDURE_CODE).over(_filter_timed_procedures),
        links(Link.IS_REASON_FOR_PROCEDURE, dst="reasoncode").over(
            _filter_timed_procedures
        ),
    ),
    rejection=RejectionRule(
        Node.PROCEDURE,
        "missing_time",
        lambda rows: rows.filter(f"NOT ({_HAS_START_AND_STOP})"),
    ),
)

DEVICES = LoadPlan(
    "devices",
    _clean_timestamp_records,
    main=Node.DEVICE,
    writes=(
        _RECORD_CODE_WRITE,
        nodes(Node.DEVICE),
        links(Link.USED_DEVICE, src="encounter"),
        links(Link.HAS_DEVICE_CODE),
    ),
)

IMMUNIZATIONS = LoadPlan(
    "immunizations",
    _clean_timestamp_records,
    main=Link.ADMINISTERED_IMMUNIZATION,
    writes=(
        codes(Node.CVX, "code", "description"),
        links(
            Link.ADMINISTERED_IMMUNIZATION,
            "encounter",
            "code",
            LAST_LINE_ORDER,
            administered_at="start_time",
            base_cost="base_cost",
        ),
    ),
)

MEDICATIONS = LoadPlan(
    "medications",
    _clean_timestamp_records,
    main=Node.MEDICATION,
    writes=(
        codes(Node.RXNORM, "code", "description"),
        _REASON_CODE_WRITE,
        nodes(Node.MEDICATION, LAST_LINE_ORDER),
        links(Link.PRESCRIBED_MEDICINE, src="encounter"),
        links(Link.HAS_MEDICATION_CODE),
        links(Link.IS_REASON_FOR_PRESCRIPTION, dst="reasoncode"),
        links(
            Link.COVERED_BY_PAYER,
            dst="payer",
            order=LAST_LINE_ORDER,
            payer_coverage="payer_coverage",
        ),
    ),
)

ALLERGIES = LoadPlan(
    "allergies",
    _clean_allergies,
    main=Node.ALLERGY,
    writes=(
        codes("code_system", "code", "description"),
        codes(Node.SNOMEDCT, "reaction", "description").over(_unpivot_reactions),
        nodes(Node.ALLERGY).over(_filter_dated_allergies),
        links(Link.RECORDED_ALLERGY, src="encounter").over(_filter_dated_allergies),
        links(Link.HAS_ALLERGY_CODE).over(_filter_dated_allergies),
        links(
            Link.HAS_REACTION_CODE,
            dst="reaction",
            order=("slot", "line_no"),
            severity="severity",
        ).over(_unpivot_dated_reactions),
    ),
    rejection=RejectionRule(
        Node.ALLERGY, "missing_start", lambda rows: rows.filter("start_time IS NULL")
    ),
)

IMAGING_STUDIES = LoadPlan(
    "imaging_studies",
    _clean_timestamp_records,
    main=Node.IMAGING_STUDY,
    writes=(
        codes(Node.SNOMEDCT, "procedure_code", NO_DESCRIPTION),
        codes(Node.SNOMEDCT, "bodysite_code", "bodysite_description"),
        codes(Node.DICOMDCM, "modality_code", "modality_description"),
        codes(Node.DICOMSOP, "sop_code", "sop_description"),
        nodes(Node.IMAGING_STUDY, LAST_LINE_ORDER, conducted_at="start_time"),
        links(Link.PERFORMED_IMAGING_STUDY, src="encounter"),
        links(Link.IMAGING_PROCEDURE_CODE, dst="procedure_code"),
        links(Link.HAS_BODYSITE_CODE, dst="bodysite_code"),
        links(Link.HAS_MODALITY_CODE, dst="modality_code"),
        links(Link.HAS_SOP_CODE, dst="sop_code"),
    ),
)

CAREPLANS = LoadPlan(
    "careplans",
    _clean_date_records,
    main=Node.CAREPLAN,
    writes=(
        _RECORD_CODE_WRITE,
        _REASON_CODE_WRITE,
        nodes(Node.CAREPLAN, LAST_LINE_ORDER),
        links(Link.IMPLEMENTED_CAREPLAN, src="encounter"),
        links(Link.HAS_CAREPLAN_CODE),
        links(Link.IS_REASON_FOR_CAREPLAN, dst="reasoncode"),
    ),
)
