"""Declarative load plans that map each of the 18 source files to the graph."""

from caregraph.plans import clinical, parties, visits
from caregraph.plans.writes import LoadPlan

# Listed in load order. If two loads write the same property, the last write wins.
PLANS: dict[str, LoadPlan] = {
    plan.dataset: plan
    for plan in (
        parties.PATIENTS,
        parties.ORGANIZATIONS,
        parties.PROVIDERS,
        parties.PAYERS,
        visits.ENCOUNTERS,
        visits.CLAIMS,
        clinical.CONDITIONS,
        clinical.OBSERVATIONS,
        clinical.SUPPLIES,
        clinical.PROCEDURES,
        clinical.DEVICES,
        clinical.IMMUNIZATIONS,
        clinical.MEDICATIONS,
        clinical.ALLERGIES,
        clinical.IMAGING_STUDIES,
        clinical.CAREPLANS,
        parties.PAYER_TRANSITIONS,
        visits.CLAIM_TRANSACTIONS,
    )
}
