"""Test that the models are accurate on the holdout period and that no holdout data leaks into them."""

from datetime import timedelta

import numpy as np
import pytest

from caregraph.models.costs import encounter_cost_estimate
from caregraph.models.intent import INTENTS, question_intent
from caregraph.models.next_conditions import next_condition_suggestions
from caregraph.models.readmission import readmission_risk
from caregraph.models.segments import patient_segments
from caregraph.sqltext import expand_includes
from tests.comparison import assert_matches_sql, run_sql
from tests.exports import generate_dirty_export, utc
from tests.helpers import to_multiset, collect_tuples

NEW_YEAR = utc("2024-01-01")


def test_readmission_risk_meets_auc_threshold(spark, large_dir, tmp_path):
    scored = readmission_risk(spark, large_dir, f"{tmp_path}/model").toArrow()
    query = """SELECT encounter, readmitted FROM {{readmissions}}
                   WHERE stop_time >= '2024-01-01 00:00:00+00' AND stop_time < '2024-12-01 00:00:00+00'"""
    assert_matches_sql(scored.drop_columns("risk"), expand_includes(query), large_dir)
    assert (tmp_path / "model" / "metadata").exists()

    risk = scored["risk"].to_numpy()
    readmitted = scored["readmitted"].to_numpy()
    assert ((risk >= 0) & (risk <= 1)).all()
    roc_auc = (np.sign(risk[readmitted][:, None] - risk[~readmitted]).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_readmission_risk_does_not_leak_future_data(spark, make_export):
    def make_stay(encounter_id: str, patient: str, day_offset: int) -> dict:
        start = NEW_YEAR + timedelta(days=day_offset)
        return {
            "id": encounter_id,
            "patient": patient,
            "encounterclass": "inpatient",
            "start_time": start,
            "stop_time": start,
        }

    training_stays = [
        make_stay(f"old{i}", f"p{i % 7}", -900 + i * i % 400) for i in range(40)
    ]
    export = make_export(
        patients=[
            {"id": "stays-home"},
            {"id": "returns", "deathdate": utc("2024-06-01").date()},
        ],
        encounters=[
            *training_stays,
            make_stay("a", "stays-home", 9),
            make_stay("b", "returns", 9),
            make_stay("c", "returns", 12),
        ],
    )
    scored = {
        encounter: label_and_risk
        for encounter, *label_and_risk in collect_tuples(
            readmission_risk(spark, export.folder)
        )
    }
    assert (scored["A"][0], scored["B"][0]) == (False, True)
    assert scored["A"][1] == scored["B"][1]


def test_cost_estimate_mae_is_at_most_half_of_median_baseline(spark, sample_dir):
    estimates = encounter_cost_estimate(spark, sample_dir).toArrow()
    query = """
        SELECT avg(abs(actual_cost - estimated_cost)) / avg(abs(actual_cost - typical)) FROM estimates,
        (SELECT median(total_claim_cost) AS typical FROM {{distinct_encounters}}
         WHERE start_time < '2024-01-01 00:00:00+00')"""
    assert (
        run_sql(expand_includes(query), sample_dir, estimates=estimates)
        .column(0)[0]
        .as_py()
        <= 0.5
    )


def test_cost_estimates_cover_all_holdout_encounters_without_target_leakage(
    spark, make_export
):
    encounters = [
        *generate_dirty_export(seed=2)["encounters"],
        {"id": "new", "start_time": NEW_YEAR, "encounterclass": "spa", "code": 1},
    ]
    export = make_export(encounters=encounters)
    estimates_df = encounter_cost_estimate(spark, export.folder)
    query = """SELECT encounter, total_claim_cost AS actual_cost FROM {{distinct_encounters}}
                   WHERE start_time >= '2024-01-01 00:00:00+00'"""
    assert_matches_sql(
        estimates_df.drop("estimated_cost").toArrow(),
        expand_includes(query),
        export.folder,
    )
    assert all(estimate >= 0 for *_, estimate in collect_tuples(estimates_df))

    inflated_costs = {"total_claim_cost": 1e6, "payer_coverage": 1e6}
    repriced_encounters = [
        (
            row | inflated_costs
            if row["start_time"] and row["start_time"] >= NEW_YEAR
            else row
        )
        for row in encounters
    ]
    repriced_estimates_df = encounter_cost_estimate(
        spark, make_export(encounters=repriced_encounters).folder
    )
    assert to_multiset(repriced_estimates_df.drop("actual_cost")) == to_multiset(
        estimates_df.drop("actual_cost")
    )


def test_intent_predictions_meet_accuracy_threshold(spark, large_dir):
    labelled = [
        (actual, predicted)
        for _, actual, predicted in collect_tuples(question_intent(spark, large_dir))
        if actual in INTENTS
    ]
    assert len(labelled) >= 100
    assert np.mean([actual == predicted for actual, predicted in labelled]) >= 0.85


def test_intent_predictions_cover_all_holdout_questions_and_depend_only_on_text(
    spark, messy_dir
):
    predictions = question_intent(spark, messy_dir).toArrow()
    query = """SELECT DISTINCT message_id, intent FROM chat_messages
                   WHERE sender = 'user' AND message <> '' AND sent_at >= '2024-12-01 00:00:00+00'"""
    assert_matches_sql(predictions.drop_columns("predicted_intent"), query, messy_dir)
    assert set(predictions["predicted_intent"].to_pylist()) <= set(INTENTS)
    intents_per_message_query = """SELECT count(DISTINCT predicted_intent)
                 FROM predicted JOIN chat_messages USING (message_id) GROUP BY message"""
    assert set(
        run_sql(intents_per_message_query, messy_dir, predicted=predictions)
        .column(0)
        .to_pylist()
    ) == {1}


@pytest.mark.parametrize("export", ["sample_dir", "messy_dir"])
def test_segments_explain_most_of_the_variance(spark, request, export):
    export_dir = request.getfixturevalue(export)
    segmented = patient_segments(spark, export_dir).toArrow()
    query = """
        SELECT upper(id) AS patient, count(encounter) AS n_encounters,
               count(*) FILTER (encounterclass IN ('INPATIENT', 'EMERGENCY')) AS n_acute,
               count(DISTINCT reasoncode) AS n_reasons,
               coalesce(sum(round(total_claim_cost * 100)) FILTER (total_claim_cost > 0), 0)::BIGINT AS cost_cents
        FROM patients LEFT JOIN {{distinct_encounters}} e ON e.patient = upper(id) GROUP BY id"""
    assert_matches_sql(
        segmented.drop_columns("segment"), expand_includes(query), export_dir
    )

    features = np.log1p(
        np.column_stack([column.to_numpy() for column in segmented.columns[1:5]])
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = segmented["segment"].to_numpy()
    assert set(segments) == set(range(6))
    assert len(np.unique(features, axis=0)) == len(
        np.unique(np.column_stack([features, segments]), axis=0)
    )
    within_cluster_sse = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in range(6)
    )
    assert within_cluster_sse <= 0.25 * (features**2).sum()


def test_segments_handle_single_patient(spark, make_export):
    assert collect_tuples(
        patient_segments(spark, make_export(patients=[{"id": "p"}]).folder)
    ) == [("P", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    ("export", "least_gain"), [("large_dir", 1.5), ("messy_dir", 1.0)]
)
def test_suggestions_are_complete_and_match_or_beat_popularity_baseline(
    spark, request, export, least_gain
):
    export_dir = request.getfixturevalue(export)
    query = """
        SELECT upper(patient) AS patient, list(DISTINCT code) AS ever,
               list(DISTINCT code) FILTER (start_time < '2024-01-01 00:00:00+00') AS known
        FROM clinical_records
        WHERE dataset = 'conditions' AND patient IS NOT NULL AND code IS NOT NULL AND start_time IS NOT NULL
        GROUP BY 1 HAVING known IS NOT NULL"""
    patients = run_sql(query, export_dir).to_pylist()
    patient_counts = to_multiset(
        [code for patient in patients for code in patient["known"]]
    )
    codes_by_popularity = sorted(
        patient_counts, key=lambda code: (-patient_counts[code], code)
    )

    suggestions_by_patient = {}
    for patient, rank, code in sorted(
        collect_tuples(next_condition_suggestions(spark, export_dir))
    ):
        suggestions_by_patient.setdefault(patient, set()).add(code)
        assert rank == len(suggestions_by_patient[patient])

    hits = baseline_hits = 0
    for patient in patients:
        suggested_codes = suggestions_by_patient.pop(patient["patient"], set())
        new_codes = set(patient["ever"]) - set(patient["known"])
        candidate_codes = [
            code for code in codes_by_popularity if code not in patient["known"]
        ]
        assert suggested_codes <= set(candidate_codes)
        assert len(suggested_codes) == len(candidate_codes[:10])
        hits += bool(new_codes & suggested_codes)
        baseline_hits += bool(new_codes & set(candidate_codes[:10]))
    assert not suggestions_by_patient
    assert hits >= least_gain * baseline_hits
