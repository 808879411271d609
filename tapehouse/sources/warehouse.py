"""The warehouse: a directory of stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapehouse.runtime import new_scratch_path
from tapehouse.schemas import RAW_TABLES, SEED_TABLES, TableSpec
from tapehouse.sources.files import InputFolder
from tapehouse.sources.filesystem import FileSystem
from tapehouse.sources.table import COMMIT_MARKER_GLOB, StoredTable


class Warehouse:
    """The stored tables of one deployment, each located at `<root>/<table name>`.

    `initial` maps table names to externally stored rows that each table contains before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._initial = initial or {}

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/{spec.name}", spec, self._initial.get(spec.name)
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def table_names(self) -> list[str]:
        markers = FileSystem(self.spark, self.root).glob(
            self.root, f"*/{COMMIT_MARKER_GLOB}"
        )
        return sorted({*self._initial, *(marker.split("/")[-3] for marker in markers)})

    def adopt(self, inputs: InputFolder, *specs: TableSpec) -> None:
        """Create tables by copying input files. The tables must not already exist."""
        for spec in specs:
            self.table(spec).write(inputs.read(spec, verify=True), mode="fail")


def sandbox(inputs: InputFolder, *specs: TableSpec) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with the given input tables.

    Running a job in a sandbox previews its changes without modifying the original tables.
    Inputs are read in place, so creating a sandbox copies no data, regardless of table size.
    """
    initial = {spec.name: inputs.read(spec) for spec in specs}
    return Warehouse(inputs.spark, new_scratch_path(inputs.spark, "sandbox"), initial)


def open_tables(spark: SparkSession, data_dir: str) -> Warehouse | InputFolder:
    """Open `data_dir` for reading as a `Warehouse` or an `InputFolder`, depending on its layout."""
    fs = FileSystem(spark, str(data_dir))
    is_warehouse = any(
        fs.exists(f"{data_dir}/{spec.name}") for spec in (*RAW_TABLES, *SEED_TABLES)
    )
    return Warehouse(spark, data_dir) if is_warehouse else InputFolder(spark, data_dir)
