"""Read input files with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapehouse.schemas import TableSpec
from tapehouse.sources.filesystem import FileSystem

# Reader options by file extension, in lookup order.
FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "escape": '"', "timeZone": "UTC"},
    "json": {"timeZone": "UTC"},
}


class InvalidInputError(ValueError):
    """Raised when a load rejects its entire input."""


def require_columns(df: DataFrame, spec: TableSpec) -> None:
    """Raise `InvalidInputError` if any of the table's required columns is missing."""
    missing = [
        name
        for name in spec.columns
        if name not in df.columns and name not in spec.optional
    ]
    if missing:
        raise InvalidInputError(
            f"{spec.name} lacks the required columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select and cast the table's columns in schema order, followed by `extra_columns` unchanged."""
    require_columns(df, spec)
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in spec.columns.items()
        ),
        *extra_columns,
    )


def empty_dataframe(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in spec.columns.items()
    )
    return spark.range(1).filter(lit(False)).selectExpr(*null_exprs)


class InputFolder:
    """A folder with one file or subfolder per table, named like `raw_stocks.parquet` or `stock_metadata.csv`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def find(self, spec: TableSpec) -> str | None:
        """Return the path to the table's files, or None if there are none."""
        paths = (f"{self.root}/{spec.name}.{extension}" for extension in FORMATS)
        return next((path for path in paths if self._files.exists(path)), None)

    def read(self, spec: TableSpec, verify: bool = False) -> DataFrame:
        """Read a table with its declared schema.

        Spark fills missing columns with nulls when given a schema. With `verify`, a missing required column
        raises an error instead, except for JSON, which has no header or embedded schema. CSV files are always
        validated, and their columns are matched by header name, in any order.
        """
        path = self.find(spec)
        if path is None:
            raise FileNotFoundError(
                f"{self.root} holds no {spec.name}.{{{','.join(FORMATS)}}}"
            )
        extension = path.rpartition(".")[2]
        reader = self.spark.read.format(extension).options(**FORMATS[extension])
        if extension == "csv":
            header = reader.load(path).columns
            file_spec = TableSpec(
                spec.name, {name: spec.columns.get(name, "string") for name in header}
            )
            return conform_to_schema(
                reader.schema(file_spec.ddl).option("enforceSchema", False).load(path),
                spec,
            )
        if verify and extension != "json":
            require_columns(reader.load(path), spec)
        return reader.schema(spec.ddl).load(path)
