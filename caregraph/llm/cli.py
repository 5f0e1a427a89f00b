"""Command-line interface for the corpus jobs."""

import argparse
from collections.abc import Sequence

from caregraph.llm import queries
from caregraph.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.packed_pieces,
        queries.bpe_round_trips,
        queries.simhash_groups,
        queries.nearest_vectors,
        queries.stored_token_ids,
        queries.document_token_counts,
        queries.quality_verdicts,
        queries.document_languages,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.embedding_clusters,
        queries.benchmark_like_documents,
        queries.embedding_groups,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job over a corpus folder, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m caregraph.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help=", ".join(JOBS))
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--token-files",
        help="for stored_token_ids, a new folder for the token files themselves",
    )
    args = parser.parse_args(arguments)
    job = JOBS[args.job]
    if args.token_files and job is not queries.stored_token_ids:
        parser.error("only stored_token_ids writes token files")

    spark = build_session("caregraph-llm")
    result_df = (
        job(spark, args.corpus, args.token_files)
        if args.token_files
        else job(spark, args.corpus)
    )
    result_df.write.parquet(args.output)
    print(f"{spark.read.parquet(args.output).count()} rows written to {args.output}")
