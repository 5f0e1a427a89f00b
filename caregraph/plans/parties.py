"""Load plans for patients, organizations, providers, payers and insurance periods.

Cities, counties and states are keyed by name alone, so places with the same name share one node.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregraph.functions.cleaning import MISSING_TEXT, clean, fill_timestamps, recode
from caregraph.functions.states import lookup_state_name
from caregraph.graph.model import Link, Node
from caregraph.graph.store import Graph
from caregraph.operators.joins import fan_out
from caregraph.operators.merge import identity_mapping
from caregraph.plans.writes import (
    LAST_LINE_ORDER,
    LoadPlan,
    RejectionRule,
    Write,
    links,
    nodes,
)

# Names of the Gender nodes. Patients and providers use different defaults for all other values.
GENDERS = {"F": "FEMALE", "M": "MALE"}
OTHER_PATIENT_GENDER = "OTHERWISE"
OTHER_PROVIDER_GENDER = "OTHER"

_LOCATION_RENAMES = {"zip": "zipcode", "lat": "latitude", "lon": "longitude"}
_COORDINATES = identity_mapping("latitude", "longitude")


def patient_gender() -> Column:
    """Map a patient's gender code to its Gender node name."""
    return recode("gender", GENDERS, F.lit(OTHER_PATIENT_GENDER))


def _headquarters_state() -> Column:
    """Return a payer's state name. Unlike for organizations and providers, a missing state defaults to 'UNKNOWN'."""
    state_code = F.coalesce("state_headquartered", F.lit(MISSING_TEXT))
    return F.when(state_code == MISSING_TEXT, state_code).otherwise(
        lookup_state_name(state_code)
    )


def _clean_party(rows: DataFrame, **recoded_cols: Column) -> DataFrame:
    """Clean party rows, preserving nulls in recoded columns so that an unmapped state produces no node or link."""
    return clean(
        rows.withColumns(recoded_cols).withColumnsRenamed(_LOCATION_RENAMES),
        keep_null=recoded_cols,
    )


def _clean_patients(rows: DataFrame) -> DataFrame:
    return _clean_party(rows, gender=patient_gender())


def _clean_organizations(rows: DataFrame) -> DataFrame:
    return _clean_party(rows, state=lookup_state_name("state"))


def _clean_providers(rows: DataFrame) -> DataFrame:
    return _clean_party(
        rows,
        state=lookup_state_name("state"),
        gender=recode("gender", GENDERS, F.lit(OTHER_PROVIDER_GENDER)),
    )


def _clean_payers(rows: DataFrame) -> DataFrame:
    return _clean_party(rows, state=_headquarters_state())


def _clean_payer_transitions(rows: DataFrame) -> DataFrame:
    return fill_timestamps(clean(rows))


def _location_writes(dataset: str, **address_properties: str) -> tuple[Write, ...]:
    """Build a party's address, city and state writes. For duplicate addresses in a file, the highest id wins."""
    address_values = {
        **identity_mapping(*Node.ADDRESS.key),
        "last_writer": f"'{dataset}'",
        **address_properties,
    }
    return (
        Write(Node.ADDRESS, address_values, order=("id",)),
        nodes(Node.CITY, name="city"),
        nodes(Node.STATE, name="state"),
        links(Link.ADDRESS_CITY, dst="city"),
        links(Link.CITY_STATE, "city", "state"),
    )


def _match_addresses_by_street(organizations: DataFrame, graph: Graph) -> DataFrame:
    """Join each organization to every address with the same street line, ignoring the zip code.

    Only patient and organization addresses are matched. Those are the ones that exist when
    organizations are first loaded, so reloading them after providers and payers adds no links.
    """
    addresses = (
        graph.nodes(Node.ADDRESS).filter("matches_by_street").select(*Node.ADDRESS.key)
    )
    return fan_out(organizations.select("id", "address"), addresses, ["address"])


_UNMAPPED_STATE = RejectionRule(
    Node.STATE,
    "unmapped_state",
    lambda rows: rows.filter(lookup_state_name("state").isNull()),
)

PATIENTS = LoadPlan(
    "patients",
    _clean_patients,
    main=Node.PATIENT,
    writes=(
        nodes(Node.PATIENT),
        nodes(Node.RACE, name="race"),
        nodes(Node.ETHNICITY, name="ethnicity"),
        nodes(Node.GENDER, name="gender"),
        nodes(Node.COUNTY, name="county"),
        *_location_writes("patients", **_COORDINATES, matches_by_street="true"),
        links(Link.HAS_RACE, dst="race"),
        links(Link.HAS_ETHNICITY, dst="ethnicity"),
        links(Link.PATIENT_GENDER, dst="gender"),
        links(Link.PATIENT_ADDRESS),
        links(Link.PATIENT_CITY, dst="city"),
        links(Link.CITY_COUNTY, "city", "county"),
        links(Link.COUNTY_STATE, "county", "state"),
    ),
)

ORGANIZATIONS = LoadPlan(
    "organizations",
    _clean_organizations,
    main=Node.ORGANIZATION,
    writes=(
        nodes(Node.ORGANIZATION),
        *_location_writes("organizations", **_COORDINATES, matches_by_street="true"),
        replace(links(Link.ORGANIZATION_ADDRESS), complete=_match_addresses_by_street),
        links(Link.ORGANIZATION_CITY, dst="city"),
    ),
    rejection=_UNMAPPED_STATE,
)

PROVIDERS = LoadPlan(
    "providers",
    _clean_providers,
    main=Node.PROVIDER,
    writes=(
        nodes(Node.PROVIDER),
        nodes(Node.GENDER, name="gender"),
        *_location_writes("providers", **_COORDINATES),
        links(Link.PROVIDER_GENDER, dst="gender"),
        links(Link.PROVIDER_ADDRESS),
        links(Link.PROVIDER_CITY, dst="city"),
        links(Link.BELONGS_TO, dst="organization"),
    ),
    rejection=_UNMAPPED_STATE,
)

PAYERS = LoadPlan(
    "payers",
    _clean_payers,
    main=Node.PAYER,
    writes=(
        nodes(Node.PAYER),
        *_location_writes("payers"),
        links(Link.PAYER_ADDRESS),
        links(Link.PAYER_CITY, dst="city"),
        links(Link.IS_HEADQUARTERED_IN_STATE, dst="state"),
    ),
    rejection=RejectionRule(
        Node.STATE,
        "unmapped_state",
        lambda rows: rows.filter(_headquarters_state().isNull()),
    ),
)

# Secondary coverage overwrites primary coverage, but leaves the membership columns unchanged.
_PERIOD_COLUMNS = identity_mapping("start_date", "end_date")
_MEMBERSHIP_COLUMNS = _PERIOD_COLUMNS | identity_mapping(
    "memberid", "plan_ownership", "owner_name"
)

PAYER_TRANSITIONS = LoadPlan(
    "payer_transitions",
    _clean_payer_transitions,
    main=Link.HAS_PAYER,
    writes=(
        links(
            Link.HAS_PAYER,
            "patient",
            "payer",
            LAST_LINE_ORDER,
            cover_type="'PRIMARY'",
            **_MEMBERSHIP_COLUMNS,
        ),
        links(
            Link.HAS_PAYER,
            "patient",
            "secondary_payer",
            LAST_LINE_ORDER,
            cover_type="'SECONDARY'",
            **_PERIOD_COLUMNS,
        ),
        links(
            Link.HAS_CUSTOMER,
            "payer",
            "patient",
            LAST_LINE_ORDER,
            **_MEMBERSHIP_COLUMNS,
        ),
        links(
            Link.HAS_CUSTOMER,
            "secondary_payer",
            "patient",
            LAST_LINE_ORDER,
            **_PERIOD_COLUMNS,
        ),
    ),
)
