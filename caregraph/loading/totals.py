"""Control totals: per-file counts of the records that a load has read, rejected, blocked and left unlinked.

They require no extra pass over the data. A record count is carried through the merge that writes a dataset's
parent link, and is observed as the merged rows are written. Spark collects a write's metrics once per
partition, so the counts remain exact when tasks are retried.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import SparkSession

from caregraph.graph.model import Link, Node, Table
from caregraph.plans import PLANS
from caregraph.plans.writes import LoadPlan, Write
from caregraph.sources import files
from caregraph.sources.records import CLINICAL_FILES


def _find_encounter_link(plan: LoadPlan) -> Link:
    return next(
        table
        for table in plan.tables
        if isinstance(table, Link) and table.source is Node.ENCOUNTER
    )


# Maps each dataset to the link between a record and its parent, and the parent's endpoint on that link.
PARENT_LINKS: dict[str, tuple[Link, str]] = {
    "providers": (Link.BELONGS_TO, "dst"),
    "encounters": (Link.HAD_ENCOUNTER, "src"),
    "claims": (Link.HAS_CLAIM, "src"),
    "claims_transactions": (Link.HAS_TRANSACTION, "src"),
    "payer_transitions": (Link.HAS_PAYER, "src"),
    **{
        dataset: (_find_encounter_link(PLANS[dataset]), "src")
        for dataset in CLINICAL_FILES
    },
}


def get_control_total_write(plan: LoadPlan) -> Write:
    """Return the write that receives exactly one row for each non-rejected record of the dataset."""
    table: Table = (
        PARENT_LINKS[plan.dataset][0] if plan.dataset in PARENT_LINKS else plan.main
    )
    return next(write for write in plan.writes if write.table is table)


class ControlTotals:
    """The counts for one run. Each is encoded in a marker file name in ``folder``, so it is written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._figures: dict[str, dict[str, int]] = defaultdict(dict)
        for path in files.glob(spark, f"{folder}/*.*.*"):
            dataset, name, value = path.rpartition("/")[2].split(".")
            self._figures[dataset][name] = int(value)

    def __getitem__(self, dataset: str) -> Mapping[str, int]:
        return self._figures[dataset]

    def record(self, dataset: str, **counts: int) -> None:
        """Persist the counts in the order given. Counts already recorded for this run are not overwritten."""
        for name, value in counts.items():
            if name not in self._figures[dataset]:
                files.touch(self._spark, f"{self._folder}/{dataset}.{name}.{value}")
                self._figures[dataset][name] = value
