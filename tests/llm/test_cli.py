"""Tests for running corpus jobs from the command line."""

import pytest

from caregraph.llm.cli import main
from caregraph.llm.token_files import TokenFiles
from tests.helpers import to_multiset
from tests.llm.corpora import documents


def test_job_writes_output_and_token_files(
    spark, tmp_path, capsys, byte_level_file, library_ids
):
    documents(spark, [(2, "two words"), (1, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "stored_token_ids",
            f"--corpus={tmp_path}",
            f"--output={tmp_path}/out",
            f"--token-files={tmp_path}/ids",
        ]
    )
    assert "2 rows written" in capsys.readouterr().out
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/out").drop("ids_crc32")
    ) == to_multiset([(1, 0, 1), (2, 1, 3)])
    stored_doc = (
        TokenFiles(spark, f"{tmp_path}/ids").documents().filter("doc_id = 2").first()
    )
    assert stored_doc.ids == [*library_ids(byte_level_file, "two words"), 0]


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["simhash_groups", "--token-files=ids"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--corpus=corpus", "--output=out"])
