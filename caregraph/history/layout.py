"""Foreign keys between the source files, and the display order of records in a history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from caregraph.plans import PLANS
from caregraph.sources.export import select_clinical_dataset
from caregraph.sources.schemas import CLINICAL_DATASETS

# Maps each party table to the encounter column that references it.
PARTY_COLUMNS = {
    "organizations": "organization",
    "providers": "provider",
    "payers": "payer",
}

# Tables that reference an encounter through their "encounter" column.
ENCOUNTER_TABLES = ("observations", "clinical_records")

_SORT_KEYS = {
    "encounters": ["id"],
    "claims": ["id"],
    "claims_transactions": ["claimid", "chargeid"],
}


def split_by_source_file(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Split a history into one DataFrame for each of the 18 source files, in display order."""
    files = {
        **tables,
        **{
            name: select_clinical_dataset(tables["clinical_records"], name)
            for name in CLINICAL_DATASETS
        },
    }
    files |= {
        name: files[name].orderBy(sort_cols) for name, sort_cols in _SORT_KEYS.items()
    }
    return {name: files[name] for name in PLANS}
