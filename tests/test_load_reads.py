"""Test how many times a load scans its sources. All people and records are synthetic."""

from caregraph.graph.model import Link
from caregraph.loading.loader import Load
from caregraph.session import changed_settings
from caregraph.sources.buckets import BUCKET_BYTES_SETTING
from tests.exports import utc
from tests.helpers import reads_of

TIMES = dict.fromkeys(["start_time", "stop_time"], utc("2024-03-10"))


def test_bucket_sizing_uses_one_count_and_one_key_scan_per_dataset(spark, make_export):
    encounters = [{"id": f"e{n}", "code": n % 3 or None} for n in range(300)]
    export = make_export(encounters=[*encounters, encounters[0], {}])
    links = [
        Link.HAS_ENCOUNTER_CLASS,
        Link.HAS_ENCOUNTER_CODE,
        Link.ENCOUNTER_DIAGNOSIS,
    ]
    with changed_settings(spark, {BUCKET_BYTES_SETTING: "3000"}), reads_of(
        "encounters.parquet"
    ) as read_counts:
        graph = Load(export, lambda _, write: write.table in links).write()
    assert read_counts["encounters.parquet"] == 2 + len(links)
    assert [
        (graph.table(link).n_buckets(), graph.links(link).count()) for link in links
    ] == [(4, 301)] * len(links)
