import pytest

from caregraph.cli import main
from caregraph.sources.tables import read_published
from tests.exports import utc, write_table
from tests.helpers import collect_tuples

ENCOUNTER = {"id": "e", "patient": "p", "payer": "y", "start_time": utc("2024-03-09")}


@pytest.fixture
def source(make_export) -> str:
    # Synthetic patient record.
    patient = {"id": "p", "first_name": "Ann", "last_name": "Lee"}
    return make_export(
        patients=[patient], payers=[{"id": "y"}], encounters=[ENCOUNTER] * 2
    ).folder


@pytest.mark.parametrize(
    "arguments", [[], ["load-all"], ["load-all", "missing.toml"], ["load", "patients"]]
)
def test_missing_config_exits_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage: caregraph" in capsys.readouterr().err


def test_load_all_with_config_writes_report(spark, source, tmp_path):
    config = tmp_path / "load.toml"
    config.write_text(
        f'source_dir = "{source}"\ngraph_dir = "{tmp_path}/graph"\ndatasets = ["encounters", "payers"]\n'
    )
    main(["load-all", str(config), "--output", str(tmp_path)])
    assert sorted(collect_tuples(read_published(spark, f"{tmp_path}/report"))) == [
        ("encounters", 5, 2, 1),
        ("payers", 4, 1, 1),
    ]


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        ("find-patient --first ann --last LEE", "patients: 1 rows"),
        ("ask --patient p --question why", "records: 0 rows"),
        ("referral-chains --provider nobody", "chains: 0 rows"),
        ("load supplies --graph {folder}", "supplies: 0 rows"),
        ("run encounter_summary --tables {folder}", "encounter_summary: 1 rows"),
    ],
)
def test_commands_print_their_results(
    spark, source, tmp_path, capsys, arguments, printed
):
    main([*arguments.format(folder=tmp_path).split(), "--source", source])
    assert printed in capsys.readouterr().out
    assert any(tmp_path.iterdir()) == ("{folder}" in arguments)


def test_stream_command_processes_inbox_files(spark, tmp_path, capsys):
    write_table(tmp_path / "encounters" / "first.parquet", "encounters", [ENCOUNTER])
    main(
        [
            "stream",
            "latest_encounters",
            "--inbox",
            str(tmp_path),
            "--tables",
            f"{tmp_path}/tables",
        ]
    )
    assert "latest_encounters: 1 rows" in capsys.readouterr().out
