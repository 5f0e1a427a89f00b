"""Registry of batch jobs by name. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caregraph.billing import claims as billing_claims
from caregraph.billing import costs, coverage, transfers
from caregraph.catalog import dictionaries, inventory, places
from caregraph.clinical import (
    conditions,
    measurements,
    medications,
    pathways,
    reach,
    stays,
    timeline,
)
from caregraph.deliveries import (
    graph_updates,
    link_history,
    misfiled,
    upserts,
    validation,
)
from caregraph.graph import bulk_files, removal
from caregraph.history import encounters as encounter_histories
from caregraph.history import file_coverage
from caregraph.history import patients as patient_histories
from caregraph.loading import clinical, parties, pipeline, visits
from caregraph.models import costs as cost_model
from caregraph.models import intent, next_conditions, readmission, segments
from caregraph.networks import referrals
from caregraph.portal import (
    access,
    chat,
    claims,
    context,
    directory,
    encounters,
    graph_view,
    login,
    nearby,
    retrieval,
    serving,
    summaries,
    view_changes,
    welcome,
)
from caregraph.quality import hubs, identity, losses, profile, references

type Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        parties.load_patients,
        parties.load_organizations,
        parties.load_providers,
        parties.load_payers,
        visits.load_encounters,
        visits.load_claims,
        clinical.load_conditions,
        clinical.load_observations,
        clinical.load_supplies,
        clinical.load_procedures,
        clinical.load_devices,
        clinical.load_immunizations,
        clinical.load_medications,
        clinical.load_allergies,
        clinical.load_imaging_studies,
        clinical.load_careplans,
        parties.load_payer_transitions,
        visits.load_claim_transactions,
        pipeline.load_full_graph,
        pipeline.resume_stopped_load,
        bulk_files.export_graph_files,
        removal.remove_closed_accounts,
        removal.keep_closed_accounts_out,
        inventory.node_inventory,
        inventory.relationship_inventory,
        dictionaries.snomed_dictionary,
        dictionaries.code_dictionaries_by_system,
        places.address_nodes,
        places.place_hierarchy,
        places.patient_place_paths,
        patient_histories.patient_history,
        encounter_histories.encounter_history,
        file_coverage.encounters_in_all_files,
        file_coverage.encounter_file_coverage,
        login.patient_login_lookup,
        directory.log_in_from_graph,
        welcome.welcome_messages,
        encounters.latest_encounters,
        encounters.patient_encounter_list,
        claims.patient_claims,
        summaries.encounter_summary,
        graph_view.patient_graph_view,
        access.patient_access_scope,
        context.patient_context_documents,
        chat.route_chat_messages,
        chat.authorize_summary_requests,
        chat.follow_up_questions,
        retrieval.retrieve_question_records,
        serving.serve_portal_from_graph,
        serving.answer_chat_from_graph,
        view_changes.refresh_patient_views,
        nearby.nearest_organizations,
        validation.validate_deliveries,
        validation.infer_csv_schema,
        upserts.upsert_encounter_nodes,
        upserts.upsert_condition_codes,
        upserts.upsert_condition_links,
        graph_updates.load_deliveries,
        link_history.encounter_link_history,
        misfiled.misfiled_encounters,
        references.dangling_references,
        references.record_owner_conflicts,
        losses.merged_observation_losses,
        losses.merged_link_losses,
        profile.missing_value_profile,
        hubs.graph_hub_nodes,
        identity.duplicate_patient_candidates,
        identity.patient_identity_clusters,
        timeline.patient_timeline,
        timeline.active_care_list,
        measurements.observation_trends,
        measurements.approx_observation_ranges,
        reach.approx_patients_per_code,
        medications.allergy_medication_alerts,
        medications.concurrent_medications,
        stays.readmissions,
        pathways.treatment_pathways,
        conditions.condition_prevalence,
        conditions.comorbidity_pairs,
        conditions.similar_patients,
        billing_claims.claim_reconciliation,
        billing_claims.receivables_aging,
        billing_claims.organization_top_diagnoses,
        costs.yearly_patient_costs,
        costs.payer_spend_totals,
        coverage.coverage_at_encounter,
        coverage.coverage_spells,
        transfers.charge_transfer_chains,
        referrals.referral_networks,
        referrals.referral_rank,
        referrals.referral_paths,
        readmission.readmission_risk,
        cost_model.encounter_cost_estimate,
        intent.question_intent,
        segments.patient_segments,
        next_conditions.next_condition_suggestions,
    )
}
