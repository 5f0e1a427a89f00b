"""Test the streaming jobs with small batches of synthetic rows, restarting the query for each batch."""

from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from caregraph.sources.tables import KeyedTable
from caregraph.streaming.chat import ChatSessionizer
from caregraph.streaming.claims import ClaimLinker, PatientBalances
from caregraph.streaming.copies import deduplicate_within_batches
from caregraph.streaming.encounters import EncounterIngestor, LatestEncounters
from caregraph.streaming.job import STATE_SETTINGS, StreamJob, read_parquet_stream
from caregraph.streaming.observations import DailyObservations
from caregraph.workspace import materialized
from tests.exports import create_df, utc, write_table
from tests.helpers import to_multiset, collect_tuples, count_scanned_rows

NOON = utc("2024-06-01 12:00")


def seconds_after_noon(seconds: int):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that writes a batch of input rows and runs a job to process them.

    With ``crash_after``, the job fails right after writing that table and is then restarted.
    """
    file_counter = count()
    original_put = KeyedTable.put

    def run_job(job_cls: type[StreamJob], lookups: tuple) -> StreamJob:
        job = job_cls(spark, f"{tmp_path}/job", *lookups)
        job.start(
            *(
                read_parquet_stream(spark, f"{tmp_path}/{name}", name)
                for name in job_cls.inputs
            )
        ).awaitTermination()
        return job

    def process_batch(
        job_cls: type[StreamJob],
        *lookups,
        crash_after: str | None = None,
        **input_rows: list[dict],
    ) -> StreamJob:
        def put_then_crash(table: KeyedTable, *args, **kwargs) -> None:
            original_put(table, *args, **kwargs)
            if Path(table.path).name == crash_after:
                raise OSError("lost the cluster")

        for name in job_cls.inputs:
            write_table(
                tmp_path / name / f"{next(file_counter)}.parquet",
                name,
                input_rows.get(name, []),
            )
        if crash_after:
            with monkeypatch.context() as patch:
                patch.setattr(KeyedTable, "put", put_then_crash)
                with pytest.raises(StreamingQueryException, match="lost the cluster"):
                    run_job(job_cls, lookups)
        return run_job(job_cls, lookups)

    return process_batch


def test_out_of_order_line_adds_link_without_overwriting_node(spark, feed):
    def make_line(
        delivery: int, line_no: int, encounter: str, provider: str, cost: str
    ) -> dict:
        line_text = f"{encounter},,,,,{provider},,,,,,{cost},,,"
        return {
            "delivery": delivery,
            "line_no": line_no,
            "file_name": "encounters.csv",
            "line_text": line_text,
        }

    providers_df = create_df(spark, "id", [("a",), ("b",)])
    feed(
        EncounterIngestor,
        providers_df,
        export_lines=[make_line(2, 1, "e", "b", "20"), make_line(2, 2, "", "a", "1")],
    )
    late_lines = [
        make_line(1, 7, "E", "a", "10"),
        make_line(1, 8, "f", "stray", ""),
        make_line(3, 9, "e", "a", "much"),
    ]
    job = feed(
        EncounterIngestor,
        providers_df,
        export_lines=late_lines,
        crash_after="encounters",
    )

    assert to_multiset(job.result()) == to_multiset(
        [("E", 2, None, None, 20.0, "A,B"), ("F", 1, None, None, -999.0, "")]
    )
    assert to_multiset(
        job.quarantine.read().select("line_no", "verdict")
    ) == to_multiset([(2, "no_key"), (9, "bad_value")])


def test_late_encounter_is_ranked_by_start_time(feed):
    def make_encounters(**start_offsets: int) -> list[dict]:
        return [
            {
                "id": encounter_id,
                "patient": "p",
                "start_time": seconds_after_noon(offset),
            }
            for encounter_id, offset in start_offsets.items()
        ]

    feed(
        LatestEncounters,
        encounters=[
            *make_encounters(a=1, b=2, d=4, e=5),
            {"id": "undated", "patient": "p"},
        ],
    )
    job = feed(
        LatestEncounters,
        encounters=make_encounters(a=1, c=4, e=5),
        crash_after="latest",
    )
    assert to_multiset(job.result().select("recency", "encounter")) == to_multiset(
        [(1, "E"), (2, "C"), (3, "D")]
    )


def test_late_duplicate_observation_is_counted_once(feed):
    observation = {
        "line_no": 1,
        "obs_time": utc("2019-01-01 00:30"),
        "patient": "p",
        "code": "c",
        "obs_value": "1",
    }
    feed(
        DailyObservations,
        observations=[
            observation,
            observation | {"obs_time": NOON, "obs_value": "high"},
        ],
    )
    late_observations = [
        observation | {"patient": "P", "units": "unknown"},
        observation | {"obs_value": "4"},
        observation | {"obs_value": None},
    ]
    job = feed(DailyObservations, observations=late_observations, crash_after="days")
    assert to_multiset(job.result()) == to_multiset(
        [
            (date(2019, 1, 1), "C", "UNKNOWN", 3, 2, 1.0, 4.0, 2.5),
            (date(2024, 6, 1), "C", "UNKNOWN", 1, 0, None, None, None),
        ]
    )


def test_claim_stays_pending_until_its_encounter_arrives(feed):
    def get_link_states(job: StreamJob) -> dict:
        rows = collect_tuples(job.result().select("claim", "link_state"))
        assert len(dict(rows)) == len(rows)
        return dict(rows)

    claims = [
        {"id": "early", "appointmentid": "E2"},
        {"id": "lost", "appointmentid": "e9"},
        {"id": "blank"},
    ]
    job = feed(ClaimLinker, claims=claims, encounters=[{"id": "e1"}])
    assert get_link_states(job) == {
        "EARLY": "waiting",
        "LOST": "waiting",
        "BLANK": "no_reference",
    }

    second_batch = {
        "claims": [{"id": "late", "appointmentid": "e1"}, claims[1]],
        "encounters": [{"id": "e2", "patient": "p"}] * 2,
    }
    job = feed(ClaimLinker, **second_batch, crash_after="has_claim")
    assert get_link_states(job) == {
        "EARLY": "linked",
        "LATE": "linked",
        "LOST": "waiting",
        "BLANK": "no_reference",
    }
    assert to_multiset(job.has_claim.read()) == to_multiset(
        [("EARLY", "E2", "P", None), ("LATE", "E1", None, None)]
    )


def test_small_batch_avoids_full_scan_of_pending_claims(spark, tmp_path, monkeypatch):
    job = ClaimLinker(spark, str(tmp_path))
    scanned_row_counts = []
    backlog_df = spark.range(0, 300_000, 1, 2).selectExpr(
        "'E' || id AS encounter", "'C' || id AS claim"
    )
    job.waiting.put(backlog_df)
    job.encounters.put(
        backlog_df.selectExpr("'SEEN' || claim", "claim", "now()").toDF(
            *job.encounters.columns
        )
    )

    def record_scan_and_materialize(df):
        scanned_row_counts.append(count_scanned_rows(df))
        return materialized(df)

    monkeypatch.setattr(
        "caregraph.streaming.claims.materialized", record_scan_and_materialize
    )
    claims_df = create_df(spark, "id, appointmentid", [("new", "seenc5")])
    job.store(
        job.transform(
            claims_df,
            create_df(spark, "id, patient, start_time timestamp", [("e77", "p", NOON)]),
        ),
        0,
    )
    assert to_multiset(job.has_claim.read().select("claim", "patient")) == to_multiset(
        [("C77", "P"), ("NEW", "C5")]
    )
    assert sum(scanned_row_counts) < 20_000


def test_transaction_is_applied_exactly_once(spark, feed, tmp_path):
    charge = {
        "id": "t1",
        "patientid": "p",
        "tx_type": "charge",
        "amount": 10.0,
        "fromdate": NOON,
    }
    feed(PatientBalances, claims_transactions=[charge, charge])
    second_batch = [
        charge,
        {"id": "t2", "patientid": "P", "payments": 2.5, "adjustments": -0.5},
        {"id": "t3", "amount": 1.0},
    ]
    job = feed(
        PatientBalances, claims_transactions=second_batch, crash_after="accounts"
    )
    assert to_multiset(job.result()) == to_multiset(
        [("P", 2, 1000, 250, -50, 800, NOON), ("UNKNOWN", 1, 0, 0, 0, 0, None)]
    )
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "job/progress/offsets/0").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


@pytest.mark.parametrize(
    ("kind", "row", "counter"),
    [
        (
            PatientBalances,
            {"id": "t", "patientid": "p", "fromdate": NOON},
            "n_transactions",
        ),
        (
            DailyObservations,
            {"line_no": 1, "code": "1-1", "obs_time": NOON},
            "n_readings",
        ),
    ],
)
def test_hot_key_duplicates_are_dropped_before_stateful_deduplication(
    spark, tmp_path, kind, row, counter
):
    [dataset] = kind.inputs
    write_table(tmp_path / dataset / "flood.parquet", dataset, [row] * 25_000)
    job = kind(spark, f"{tmp_path}/job")
    query = job.start(
        read_parquet_stream(spark, f"{tmp_path}/{dataset}", dataset), partitions=2
    )
    query.awaitTermination()
    state_operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    [n_shuffled_duplicates] = [
        op.customMetrics["numDroppedDuplicateRows"]
        for op in state_operators
        if op.operatorName == "dedupe"
    ]
    assert n_shuffled_duplicates < 10
    assert collect_tuples(job.result().select(counter)) == [(1,)]


def test_deduplicate_within_batches_keeps_first_row_per_key(spark):
    df = create_df(
        spark,
        "id, sent timestamp",
        [
            ("b", seconds_after_noon(1)),
            (None, seconds_after_noon(2)),
            ("b", seconds_after_noon(3)),
            ("a", None),
            (None, seconds_after_noon(4)),
        ],
    )
    deduplicated_df = deduplicate_within_batches(df.coalesce(1), "id")
    assert to_multiset(deduplicated_df) == to_multiset(
        [("b", seconds_after_noon(1)), (None, seconds_after_noon(2)), ("a", None)]
    )


def test_late_question_merges_two_sessions(feed):
    def make_questions(*offsets: int) -> list[dict]:
        return [
            {
                "message_id": offset,
                "sender": "user",
                "patient": "p",
                "sent_at": seconds_after_noon(offset),
            }
            for offset in offsets
        ]

    job = feed(ChatSessionizer, chat_messages=make_questions(0, 3600, 5401))
    assert job.result().count() == 3
    job = feed(
        ChatSessionizer,
        chat_messages=make_questions(1800, 1800, 3600),
        crash_after="visits",
    )
    assert to_multiset(job.result()) == to_multiset(
        [
            ("P", seconds_after_noon(0), seconds_after_noon(3600), 3),
            ("P", seconds_after_noon(5401), seconds_after_noon(5401), 1),
        ]
    )


def test_distinct_questions_with_same_timestamp_are_both_counted(feed):
    question = {"sender": "user", "patient": "p", "sent_at": NOON}
    feed(ChatSessionizer, chat_messages=[question | {"message_id": 1}])
    job = feed(ChatSessionizer, chat_messages=[question | {"message_id": 2}])
    assert collect_tuples(job.result()) == [("P", NOON, NOON, 2)]
