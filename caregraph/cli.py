"""Load health-record exports into a graph, look up a patient's records, and run reports and streams."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from caregraph.catalog.inventory import (
    get_all_links,
    get_all_nodes,
    count_links,
    count_nodes,
)
from caregraph.deliveries.graph_updates import apply_to_graph
from caregraph.deliveries.landing import (
    ingest_lines,
    ingest_observations,
    read_delivery_folders,
)
from caregraph.deliveries.lines import DELIVERY_FILES
from caregraph.deliveries.link_history import GraphHistory, LinkHistory
from caregraph.graph.bulk_files import export_graph
from caregraph.graph.removal import files_to_destroy, remove_patients
from caregraph.graph.store import Graph, StoredGraph, PlaceholderFilteredGraph
from caregraph.graph.suppression import Suppressions
from caregraph.history.encounters import get_encounter_records
from caregraph.history.patients import get_patient_records
from caregraph.jobs import JOBS
from caregraph.loading.loader import load_file
from caregraph.loading.pipeline import LoadConfig, Pipeline
from caregraph.networks.referrals import referral_chains_from
from caregraph.operators.reshape import union_all
from caregraph.plans import PLANS
from caregraph.portal.access import PatientGraph
from caregraph.portal.charts import StoredCharts
from caregraph.portal.directory import PatientNameIndex
from caregraph.portal.graph_view import graph_view
from caregraph.portal.login import find_patients
from caregraph.portal.retrieval import records_for_question
from caregraph.portal.serving import PatientPortal
from caregraph.session import build_session
from caregraph.sources.export import Export
from caregraph.sources.tables import publish
from caregraph.streaming.chat import ChatSessionizer
from caregraph.streaming.claims import ClaimLinker, PatientBalances
from caregraph.streaming.encounters import EncounterIngestor, LatestEncounters
from caregraph.streaming.job import read_parquet_stream
from caregraph.streaming.observations import DailyObservations

type Results = Mapping[str, DataFrame]
type Command = Callable[[SparkSession, Namespace], Results]

STREAMS = {
    "encounter_deliveries": EncounterIngestor,
    "latest_encounters": LatestEncounters,
    "daily_observations": DailyObservations,
    "claim_linking": ClaimLinker,
    "patient_balances": PatientBalances,
    "chat_visits": ChatSessionizer,
}

_OPTION_HELP = {
    "source": "folder of the export",
    "graph": "folder of the graph",
    "file": "name of the file in the source folder, if it is not named after the dataset",
    "patient": "patient id, in any case",
    "provider": "provider id, in any case",
    "patients": "text file with one patient id per line",
    "target": "folder to write to",
    "question": "text of the question",
    "encounter": "encounter id, in any case",
    "claim": "show only the transactions of this claim",
    "first": "first name",
    "last": "last name",
    "inbox": "folder in which files arrive",
    "tables": "folder for the tables that the command maintains",
    "every": "keep running with a batch this often, such as '1 minute'",
}


def _load_all(spark: SparkSession, args: Namespace) -> Results:
    """Run or resume the load pipeline defined in a TOML file."""
    pipeline = Pipeline(spark, args.config)
    pipeline.run()
    _refresh_portal_if_exists(pipeline.graph)
    return {"report": pipeline.report(), "control_totals": pipeline.control_totals()}


def _load(spark: SparkSession, args: Namespace) -> Results:
    """Load one file into the graph."""
    graph, _ = load_file(spark, args.dataset, args.source, args.file, args.graph)
    _refresh_portal_if_exists(graph)
    return {args.dataset: graph.rows(PLANS[args.dataset].main)}


def _deliver(spark: SparkSession, args: Namespace) -> Results:
    """Load the CSV files in the inbox's delivery=<n> folders into the graph."""
    graph = StoredGraph(spark, args.graph)
    lines = union_all(
        read_delivery_folders(spark, args.inbox, file.name) for file in DELIVERY_FILES
    )
    apply_to_graph(graph, Export(spark, args.inbox).replacing(export_lines=lines))
    _refresh_portal_if_exists(graph)
    return {"blocked": Suppressions(graph).blocked.read()}


def _refresh_charts(spark: SparkSession, args: Namespace) -> Results:
    """Build or refresh the portal's charts and patient name index. The load commands keep them up to date."""
    _refresh_portal(StoredGraph(spark, args.graph))
    return {}


def _refresh_portal(graph: StoredGraph) -> None:
    StoredCharts(graph).refresh()
    PatientNameIndex(graph).refresh()


def _refresh_portal_if_exists(graph: StoredGraph) -> None:
    if StoredCharts(graph).exist():
        _refresh_portal(graph)


def _start_history(spark: SparkSession, args: Namespace) -> Results:
    """Start tracking the history of a graph's encounter-to-party links."""
    GraphHistory(StoredGraph(spark, args.graph)).start(args.delivery)
    return {}


def _run(spark: SparkSession, args: Namespace) -> Results:
    """Run a batch job over a full export."""
    job = JOBS[args.job]
    dir_params = [
        name
        for name in inspect.signature(job).parameters
        if name in ("graph_dir", "output_dir", "model_dir")
    ]
    return {args.job: job(spark, args.source, **dict.fromkeys(dir_params, args.tables))}


def _inventory(spark: SparkSession, args: Namespace) -> Results:
    """Count the nodes and links of a graph, and list its rejected rows."""
    graph = StoredGraph(spark, args.graph)
    return {
        "nodes": count_nodes(graph),
        "links": count_links(graph),
        "rejects": graph.rejects.read(),
    }


def _dump(spark: SparkSession, args: Namespace) -> Results:
    """List all nodes and links, or only those visible to one patient."""
    graph: Graph = StoredGraph(spark, args.graph)
    if args.patient is not None:
        graph = PatientGraph(graph, args.patient)
    if args.no_filler_codes:
        graph = PlaceholderFilteredGraph(graph)
    return {"nodes": get_all_nodes(graph), "links": get_all_links(graph)}


def _compact(spark: SparkSession, args: Namespace) -> Results:
    """Compact each graph table's updates into a single version."""
    graph = StoredGraph(spark, args.graph)
    graph.compact()
    _refresh_portal_if_exists(graph)
    return {}


def _export(spark: SparkSession, args: Namespace) -> Results:
    """Export a graph as CSV files for bulk import."""
    return {"nodes": export_graph(spark, args.graph, args.target)}


def _remove_patients(spark: SparkSession, args: Namespace) -> Results:
    """Write a copy of a graph without the given patients and their records, and list the old files to purge."""
    removed = remove_patients(
        spark, args.graph, spark.read.text(args.patients), args.target
    )
    if StoredCharts(StoredGraph(spark, args.graph)).exist():
        _refresh_portal(StoredGraph(spark, args.target))
    return {"removed": removed, "files_to_destroy": files_to_destroy(spark, args.graph)}


def _view(spark: SparkSession, args: Namespace) -> Results:
    """Show encounters and their graph neighbourhood."""
    graph = StoredGraph(spark, args.graph)
    return {
        "view": (
            graph_view(graph)
            if args.patient is None
            else PatientPortal(graph, args.patient).view()
        )
    }


def _find_patient(spark: SparkSession, args: Namespace) -> Results:
    """Find patients by name."""
    return {
        "patients": find_patients(
            Export(spark, args.source)["patients"], args.first, args.last
        )
    }


def _login(spark: SparkSession, args: Namespace) -> Results:
    """Resolve a login name to a patient in the graph."""
    return {
        "login": PatientNameIndex(StoredGraph(spark, args.graph)).log_in(
            args.first, args.last
        )
    }


def _portal(spark: SparkSession, args: Namespace) -> Results:
    """Show a patient's latest encounters, starter questions, all encounters and claims."""
    portal = PatientPortal(StoredGraph(spark, args.graph), args.patient)
    return {
        "latest_encounters": portal.latest_encounters(),
        "starter_questions": portal.starter_questions(),
        "encounters": portal.encounters(),
        "claims": portal.claims(),
    }


def _summary(spark: SparkSession, args: Namespace) -> Results:
    """Summarize one encounter, if it belongs to the patient."""
    return {
        "summary": PatientPortal(StoredGraph(spark, args.graph), args.patient).summary(
            args.encounter
        )
    }


def _context(spark: SparkSession, args: Namespace) -> Results:
    """Render a patient's records as context documents for the chat."""
    return {
        "context": PatientPortal(StoredGraph(spark, args.graph), args.patient).context()
    }


def _answer(spark: SparkSession, args: Namespace) -> Results:
    """Answer a patient's chat question from the graph."""
    return {
        "answer": PatientPortal(StoredGraph(spark, args.graph), args.patient).answer(
            args.question
        )
    }


def _parties_as_of(spark: SparkSession, args: Namespace) -> Results:
    """Show each encounter's parties as of a delivery, from <graph>/history or the encounter_link_history tables."""
    return {"parties": LinkHistory(spark, args.tables).as_of(args.delivery)}


def _referral_chains(spark: SparkSession, args: Namespace) -> Results:
    """Find the shortest referral chains from one provider."""
    return {"chains": referral_chains_from(Export(spark, args.source), args.provider)}


def _ask(spark: SparkSession, args: Namespace) -> Results:
    """Fetch a patient's source records for the conditions and drugs in a question; --graph supplies the terms."""
    terms = StoredGraph(spark, args.graph).terms.read() if args.graph else None
    return {
        "records": records_for_question(
            Export(spark, args.source), args.patient, args.question, terms
        )
    }


def _patient_history(spark: SparkSession, args: Namespace) -> Results:
    """Extract one patient's records from all source files."""
    return get_patient_records(Export(spark, args.source), args.patient)


def _encounter_history(spark: SparkSession, args: Namespace) -> Results:
    """Extract one encounter's records from all source files."""
    return get_encounter_records(Export(spark, args.source), args.encounter, args.claim)


def _land_deliveries(spark: SparkSession, args: Namespace) -> Results:
    """Ingest the CSV files in the inbox's delivery=<n> folders into typed tables."""
    tables = {}
    for file in DELIVERY_FILES:
        lines = read_delivery_folders(spark, args.inbox, file.name)
        tables[file.dataset] = ingest_lines(
            lines, file, f"{args.tables}/{file.dataset}"
        )
    return tables


def _land_observations(spark: SparkSession, args: Namespace) -> Results:
    """Ingest the observation CSV export into a typed table partitioned by year."""
    return {
        "observations": ingest_observations(
            spark, f"{args.source}/{args.file or 'observations.csv'}", args.tables
        )
    }


def _stream(spark: SparkSession, args: Namespace) -> Results:
    """Run a streaming job over the Parquet files that arrive in <inbox>/<dataset>; --source holds its lookup tables."""
    job_class = STREAMS[args.job]
    lookups = [
        Export(spark, args.source or args.inbox)[dataset]
        for dataset in job_class.lookups
    ]
    job = job_class(spark, args.tables, *lookups)
    streams = [
        read_parquet_stream(spark, f"{args.inbox}/{dataset}", dataset)
        for dataset in job.inputs
    ]
    job.start(*streams, every=args.every, partitions=args.partitions).awaitTermination()
    return {args.job: job.result()}


def _parse_load_config(path: str) -> LoadConfig:
    try:
        return LoadConfig.from_toml(path)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="caregraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        required: Sequence[str] = (),
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, help=_OPTION_HELP[option]
            )
        subparser.add_argument(
            "--output", help="write the whole results as tables in this folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print of each result (default: 20)",
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("load-all", _load_all).add_argument(
        "config", type=_parse_load_config, help="TOML file describing the run"
    )
    add_command("load", _load, ["source", "graph"], ["file"]).add_argument(
        "dataset", choices=PLANS
    )
    add_command("deliver", _deliver, ["inbox", "graph"])
    add_command("refresh-charts", _refresh_charts, ["graph"])
    add_command("start-history", _start_history, ["graph"]).add_argument(
        "delivery",
        type=int,
        help="the last delivery that the graph has had; 0 if it has only the export",
    )
    add_command("run", _run, ["source"], ["tables"]).add_argument(
        "job", choices=JOBS, metavar="JOB", help=", ".join(JOBS)
    )
    add_command("inventory", _inventory, ["graph"])
    add_command("dump", _dump, ["graph"], ["patient"]).add_argument(
        "--no-filler-codes",
        action="store_true",
        help="leave out the codes that stand for a missing one",
    )
    add_command("compact", _compact, ["graph"])
    add_command("export", _export, ["graph", "target"])
    add_command("remove-patients", _remove_patients, ["graph", "patients", "target"])
    add_command("view", _view, ["graph"], ["patient"])
    add_command("find-patient", _find_patient, ["source", "first", "last"])
    add_command("login", _login, ["graph", "first", "last"])
    add_command("portal", _portal, ["graph", "patient"])
    add_command("summary", _summary, ["graph", "patient", "encounter"])
    add_command("context", _context, ["graph", "patient"])
    add_command("answer", _answer, ["graph", "patient", "question"])
    add_command("parties-as-of", _parties_as_of, ["tables"]).add_argument(
        "delivery", type=int, help="0 is the export"
    )
    add_command("referral-chains", _referral_chains, ["source", "provider"])
    add_command("ask", _ask, ["source", "patient", "question"], ["graph"])
    add_command("patient-history", _patient_history, ["source", "patient"])
    add_command(
        "encounter-history", _encounter_history, ["source", "encounter"], ["claim"]
    )
    add_command("land-deliveries", _land_deliveries, ["inbox", "tables"])
    add_command("land-observations", _land_observations, ["source", "tables"], ["file"])
    stream_parser = add_command(
        "stream", _stream, ["inbox", "tables"], ["source", "every"]
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--partitions",
        type=int,
        help="partitions of the job's state; fixed by its first start",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the row count and first rows of each result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("caregraph").setLevel(logging.INFO)
    for name, df in args.command(
        SparkSession.getActiveSession() or build_session(), args
    ).items():
        if args.output:
            df = publish(df, f"{args.output}/{name}")
        print(f"{name}: {df.count()} rows")
        df.show(args.rows, truncate=False)
