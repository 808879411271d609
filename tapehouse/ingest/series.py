"""Load central bank API responses: JSON arrays such as [{"data": "21/07/2025", "valor": "8.25"}]."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    substr,
    when,
)

from tapehouse.functions.text import (
    parse_day_month_year,
    parse_plain_decimal,
    parse_once,
)
from tapehouse.ingest.result import LoadResult
from tapehouse.operators.keys import first_per_key
from tapehouse.runtime import cached, ensure_min_parallelism
from tapehouse.schemas import (
    LANDED_SERIES,
    OBSERVATION_KEY,
    RAW_INDICATORS,
    REJECTED_SERIES,
    SERIES_CATALOG,
)
from tapehouse.settings import DEFAULTS, DateRange, Settings
from tapehouse.sources.files import InputFolder, conform_to_schema
from tapehouse.sources.table import WriteResult
from tapehouse.sources.warehouse import Warehouse, sandbox

CENTRAL_BANK = "central_bank"

# Spark's JSON parsers reformat numbers and ignore content after the first value. Before parsing, every string
# and number in the payload is therefore rewritten as a string prefixed with '_'. This preserves each number's
# original text and stops payload strings from being mistaken for an object or the appended, unprefixed sentinel.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?!\s*:)"
_NEXT_SCALAR = rf'\G([^"0-9-]*+)(?:"({_STRING_BODY})"|({_NUMBER}))'

RECORD_SCHEMA = "_data string, _valor string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sort orders for deduplicating records with the same series and date. The first record is kept.
BY_FETCH_TIME = ("fetched_at", "response_id", "record_no")
BY_ARRIVAL = ("response_id", "record_no")


def _parse_array_elements(payload: Column) -> Column:
    """Parse a JSON array into element strings with '_'-prefixed scalars; null unless it is a well-formed array."""
    prefixed = regexp_replace(payload, _NEXT_SCALAR, '$1"_$2$3"')
    parts = from_json(
        concat(lit("["), prefixed, lit(',["closed"]]')),
        "array<array<string>>",
        STRICT_JSON,
    )
    well_formed = F.filter(
        array(parts), lambda parsed: get(get(parsed, 1), 0) == "closed"
    )
    return get(get(well_formed, 0), 0)


def _extract_scalar_text(prefixed: Column) -> Column:
    """Return the original text of a prefixed string or number, or null for any other value."""
    return when(prefixed.startswith("_"), substr(prefixed, lit(2)))


def _format_element(prefixed: Column) -> Column:
    """Strip the '_' prefixes from an element for display. Nested numbers remain quoted."""
    return coalesce(
        _extract_scalar_text(prefixed),
        regexp_replace(prefixed, f'"_({_STRING_BODY})"', '"$1"'),
    )


def parse_and_validate_records(landed: DataFrame) -> DataFrame:
    """Return one row per record in each valid response, and one row with `record_no` 0 per invalid response.

    Valid records have a `ref_date` and an `indicator_value`; rejected rows have a `reason` and the
    `rejected_text`. An invalid record does not affect other records in the same response.
    """
    is_http_ok = col("http_status").eqNullSafe(200)
    elements = when(is_http_ok, _parse_array_elements(col("payload")))
    responses = ensure_min_parallelism(
        conform_to_schema(landed, LANDED_SERIES)
    ).withColumn("elements", elements)
    is_invalid_response = col("elements").isNull()
    exploded = responses.select(
        "response_id",
        "indicator_code",
        "fetched_at",
        when(~is_http_ok, "bad_status")
        .when(is_invalid_response, "bad_payload")
        .alias("fault"),
        when(is_invalid_response, col("payload")).alias("faulty_payload"),
        posexplode_outer("elements").alias("position", "element"),
    ).filter(col("fault").isNotNull() | col("position").isNotNull())

    element = col("element")
    record = when(element.startswith("{"), from_json(element, RECORD_SCHEMA))
    parsed = exploded.select("*", parse_once(record=record)).select(
        "*",
        parse_once(
            ref_date=parse_day_month_year(_extract_scalar_text(col("record._data"))),
            indicator_value=parse_plain_decimal(
                _extract_scalar_text(col("record._valor"))
            ),
        ),
    )
    record_error = when(col("ref_date").isNull(), "bad_date").when(
        col("indicator_value").isNull(), "bad_value"
    )
    return parsed.select(
        "response_id",
        coalesce(col("position") + 1, lit(0)).alias("record_no"),
        "indicator_code",
        "fetched_at",
        "ref_date",
        "indicator_value",
        coalesce("fault", record_error).alias("reason"),
        when(
            record_error.isNotNull(),
            coalesce("faulty_payload", _format_element(element)),
        ).alias("rejected_text"),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation, including duplicates."""
    return records.filter(col("reason").isNull()).drop("reason", "rejected_text")


def quarantine_records(warehouse: Warehouse, records: DataFrame) -> WriteResult:
    """Deduplicate and quarantine invalid responses and records, with their text and rejection reason."""
    rejected = records.filter(col("reason").isNotNull()).select(
        *REJECTED_SERIES.columns
    )
    return warehouse.table(REJECTED_SERIES).insert_absent(
        rejected.dropDuplicates(list(REJECTED_SERIES.key))
    )


def to_raw_rows(
    records: DataFrame,
    catalog: DataFrame,
    loaded_at: datetime,
    source: str = CENTRAL_BANK,
) -> DataFrame:
    """Enrich records with series catalog metadata and add the load time and source."""
    enriched = records.join(
        catalog.select("indicator_code", "indicator_name", "unit", "frequency"),
        "indicator_code",
        "left",
    )
    audit_columns = {"loaded_at": lit(loaded_at), "source_name": lit(source)}
    return enriched.fillna({"unit": "", "frequency": "unknown"}).withColumns(
        audit_columns
    )


def load_series(
    warehouse: Warehouse,
    landed: DataFrame,
    loaded_at: datetime,
    dates: DateRange | None = None,
    first_by: Sequence[str] = BY_FETCH_TIME,
) -> LoadResult:
    """Insert the first record for each series and date not already in the raw table, limited to `dates` if given."""
    with cached(parse_and_validate_records(landed)) as records:
        valid_records = filter_valid_records(records)
        if dates:
            valid_records = valid_records.filter(col("ref_date").between(*dates))
        deduplicated = first_per_key(valid_records, OBSERVATION_KEY, first_by)
        rows = to_raw_rows(deduplicated, warehouse.read(SERIES_CATALOG), loaded_at)
        # Write sequentially: concurrent writes would both miss the cache and parse responses on different executors.
        quarantined = quarantine_records(warehouse, records)
        inserted = warehouse.table(RAW_INDICATORS).insert_absent(rows)
    return LoadResult(inserted, quarantined)


def load_indicator_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all landed responses into a sandbox copy of the raw indicator table and return the inserted rows."""
    inputs = InputFolder(spark, data_dir)
    warehouse = sandbox(inputs, RAW_INDICATORS, SERIES_CATALOG)
    inserted = load_series(
        warehouse, inputs.read(LANDED_SERIES, verify=True), settings.run_time
    ).inserted
    return inserted.rows.select(
        *OBSERVATION_KEY,
        "indicator_value",
        "indicator_name",
        "unit",
        "frequency",
        "response_id",
    )


def rejected_series_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and records in a sandbox and return them with their rejection reasons."""
    inputs = InputFolder(spark, data_dir)
    records = parse_and_validate_records(inputs.read(LANDED_SERIES, verify=True))
    return quarantine_records(sandbox(inputs), records).rows.drop("rejected_text")
