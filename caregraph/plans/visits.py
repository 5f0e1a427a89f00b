"""Load plans for encounters, claims and claim transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_NUMBER, clean, upper_strings
from caregraph.functions.numbers import parse_int64
from caregraph.graph.model import Link, Node
from caregraph.operators.merge import OVERWRITE_ALWAYS, INSERT_IF_ABSENT
from caregraph.operators.reshape import columns_matching, unpivot_values
from caregraph.plans.writes import NO_DESCRIPTION, LoadPlan, codes, links, nodes
from caregraph.sources.schemas import DIAGNOSIS_COLUMN_PATTERN

# Claim columns that reference a party, by role. If a party has several roles, the last one listed wins.
PAYER_ROLES = {
    "PRIMARY": "primarypatientinsuranceid",
    "SECONDARY": "secondarypatientinsuranceid",
}
PROVIDER_ROLES = {
    "PRIMARY": "providerid",
    "REFERRING": "referringproviderid",
    "SUPERVISING": "supervisingproviderid",
}

_CLAIM_FOREIGN_KEYS = {
    Link.IS_PAYER_FOR.pointer: f"array({', '.join(PAYER_ROLES.values())})",
    Link.WAS_PROVIDER_FOR.pointer: f"array({', '.join(PROVIDER_ROLES.values())})",
    Link.CLAIM_DIAGNOSIS.pointer: "billed_codes",
}


def parse_diagnoses(claims: DataFrame) -> DataFrame:
    """Parse every diagnosis column as a 64-bit integer code; non-numeric and overflowing values become null."""
    return claims.withColumns(
        {
            name: parse_int64(F.col(name))
            for name in columns_matching(claims, DIAGNOSIS_COLUMN_PATTERN)
        }
    )


def _unpivot_diagnoses(
    claims: DataFrame, keep: Sequence[Column | str] = ("id",)
) -> DataFrame:
    return unpivot_values(
        claims, keep, columns_matching(claims, DIAGNOSIS_COLUMN_PATTERN), "code"
    )


def real_diagnoses(
    claims: DataFrame, keep: Sequence[Column | str] = ("id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``code`` for each parsed diagnosis, excluding the missing-value placeholder."""
    return _unpivot_diagnoses(claims, keep).filter(F.col("code") != MISSING_NUMBER)


def _with_billed_codes(claims: DataFrame) -> DataFrame:
    diagnoses = F.array(*columns_matching(claims, DIAGNOSIS_COLUMN_PATTERN))
    return claims.withColumn("billed_codes", F.array_remove(diagnoses, MISSING_NUMBER))


def _clean_claims(rows: DataFrame) -> DataFrame:
    return clean(
        parse_diagnoses(rows), amounts=["outstanding1", "outstanding2", "outstandingp"]
    )


ENCOUNTERS = LoadPlan(
    "encounters",
    clean,
    main=Node.ENCOUNTER,
    writes=(
        nodes(Node.ENCOUNTER),
        nodes(Node.ENCOUNTER_CLASS, name="encounterclass"),
        codes(Node.SNOMEDCT, "code", "description", overwrites=OVERWRITE_ALWAYS),
        codes(
            Node.SNOMEDCT,
            "reasoncode",
            "reasondescription",
            overwrites=OVERWRITE_ALWAYS,
        ),
        links(Link.HAS_ENCOUNTER_CLASS, dst="encounterclass"),
        links(Link.HAS_ENCOUNTER_CODE),
        links(Link.ENCOUNTER_DIAGNOSIS, dst="reasoncode"),
        links(Link.HAD_ENCOUNTER, src="patient"),
        links(Link.WAS_PROVIDER_FOR_ENCOUNTER, src="provider"),
        links(Link.WAS_ORGANIZATION_FOR_ENCOUNTER, src="organization"),
        links(Link.BILLED_TO, dst="payer"),
    ),
    repeats_are_copies=True,
)

CLAIMS = LoadPlan(
    "claims",
    _clean_claims,
    main=Node.CLAIM,
    writes=(
        nodes(Node.CLAIM, **_CLAIM_FOREIGN_KEYS).over(_with_billed_codes),
        codes(Node.SNOMEDCT, "code", NO_DESCRIPTION, overwrites=INSERT_IF_ABSENT).over(
            _unpivot_diagnoses
        ),
        links(Link.HAS_CLAIM, src="appointmentid"),
        *(
            links(Link.IS_PAYER_FOR, src=column, role=f"'{role}'")
            for role, column in PAYER_ROLES.items()
        ),
        *(
            links(Link.WAS_PROVIDER_FOR, src=column, role=f"'{role}'")
            for role, column in PROVIDER_ROLES.items()
        ),
        links(Link.CLAIM_DIAGNOSIS).over(real_diagnoses),
    ),
    repeats_are_copies=True,
)

# In a claim transaction, null means "not applicable", so nulls are not filled.
CLAIM_TRANSACTIONS = LoadPlan(
    "claims_transactions",
    upper_strings,
    main=Node.CLAIM_TRANSACTION,
    writes=(nodes(Node.CLAIM_TRANSACTION), links(Link.HAS_TRANSACTION, src="claimid")),
    repeats_are_copies=True,
)
