"""Load a health-record export from Parquet tables or CSV files with headers."""

from collections.abc import Iterable, Mapping
from copy import copy

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caregraph.operators.reshape import tagged_union
from caregraph.sources import files
from caregraph.sources.csv_files import read_csv
from caregraph.sources.schemas import CLINICAL_DATASETS, DATASETS, Dataset, to_ddl
from caregraph.workspace import materialize, map_concurrently


def select_clinical_dataset(clinical_records_df: DataFrame, name: str) -> DataFrame:
    """Select the rows and columns of one of the nine clinical datasets from ``clinical_records_df``."""
    return clinical_records_df.filter(F.col("dataset") == name).select(
        *DATASETS[name].columns
    )


def _is_csv(file_name: str) -> bool:
    return "csv" in file_name.lower().split(".")[1:]


class Export:
    """Lazily loaded datasets in a source folder. ``export["patients"]`` returns a DataFrame with the declared schema.

    A dataset is read from its entry in ``file_names``, falling back to ``<name>.parquet`` and then
    ``<name>.csv``. The nine clinical datasets and ``clinical_records`` can be derived from each other.
    CSV is parsed once and materialized as Parquet so that later scans benefit from column pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        multiline: bool = True,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._file_names = dict(file_names or {})
        self._multiline = multiline
        self._opened: dict[str, DataFrame] = {}
        self._text_chars: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(DATASETS[name])
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Export":
        """Return a copy of this export with the named datasets replaced by the given DataFrames."""
        export_copy = copy(self)
        export_copy._opened = self._opened | overrides
        return export_copy

    def parse_csv_files(self, names: Iterable[str]) -> dict[str, int]:
        """Concurrently parse the datasets that have their own CSV file and return each one's total string length."""
        source_files = {name: self._find(name) or "" for name in names}
        csv_datasets = [
            name
            for name, file in source_files.items()
            if _is_csv(file) and not file.startswith("clinical_records")
        ]
        map_concurrently(self.spark, self.__getitem__, csv_datasets)
        return {name: self._text_chars[name] for name in csv_datasets}

    def ids(self, name: str) -> DataFrame:
        """Return a dataset's distinct uppercased IDs, for referential integrity checks."""
        return self[name].select(F.upper("id").alias("id")).distinct()

    def _find(self, name: str) -> str | None:
        if name in self._file_names:
            return self._file_names[name]
        candidates = (f"{name}.parquet", f"{name}.csv")
        return next(
            (
                file
                for file in candidates
                if files.exists(self.spark, f"{self.folder}/{file}")
            ),
            None,
        )

    def _open(self, dataset: Dataset) -> DataFrame:
        file_name = self._find(dataset.name)
        if dataset.name in CLINICAL_DATASETS:
            if file_name is None and self._find("clinical_records"):
                return select_clinical_dataset(self["clinical_records"], dataset.name)
            if file_name and file_name.startswith("clinical_records"):
                return select_clinical_dataset(
                    self._read(DATASETS["clinical_records"], file_name), dataset.name
                )
        if file_name:
            return self._read(dataset, file_name)
        if dataset.name == "clinical_records":
            return tagged_union(
                {name: self[name] for name in CLINICAL_DATASETS}, "dataset"
            ).select(*dataset.columns)
        raise FileNotFoundError(
            f"{self.folder} holds neither {dataset.name}.parquet nor {dataset.name}.csv"
        )

    def _read(self, dataset: Dataset, file_name: str) -> DataFrame:
        path = f"{self.folder}/{file_name}"
        if _is_csv(file_name):
            df, observation = (
                read_csv(self.spark, path, dataset, self._multiline),
                Observation(),
            )
            length_exprs = (
                f"coalesce(sum(length({name})), 0)"
                for name, dtype in df.dtypes
                if dtype == "string"
            )
            df = materialize(
                df.observe(
                    observation, F.expr(" + ".join(length_exprs)).alias("text_chars")
                ),
                dataset.name,
            )
            self._text_chars[dataset.name] = observation.get["text_chars"]
            return df
        file_columns = (
            map(str.lower, self.spark.read.parquet(path).columns)
            if dataset.extra_columns
            else ()
        )
        return self.spark.read.schema(
            to_ddl(dataset.columns_with_extras(file_columns))
        ).parquet(path)
