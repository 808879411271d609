"""Parsing and normalization of ticker, date and number strings from source data."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    inline,
    lit,
    replace,
    struct,
    substring,
    upper,
    when,
)

from tapehouse.schemas import VALUE_TYPE

EXCHANGE_SUFFIX = ".SA"

# The characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def normalize_ticker(symbol: Column, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Trim and uppercase a symbol and append the exchange suffix if missing; null for null or blank input."""
    normalized = upper(btrim(symbol, lit(WHITE_SPACE)))
    return when(normalized.endswith(suffix), normalized).when(
        normalized != "", concat(normalized, lit(suffix))
    )


def placeholder_company_name(ticker: Column) -> Column:
    """Derive a name for a stock with no metadata from its ticker, minus the suffix and preferred-share digit."""
    return concat(
        replace(replace(ticker, lit(EXCHANGE_SUFFIX)), lit("4")), lit(" S.A.")
    )


def parse_day_month_year(text: Column) -> Column:
    """Parse a date in strict dd/mm/yyyy format; null if the format or the date is invalid."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(text.rlike(r"\A\d\d/\d\d/(?!0000)\d{4}\z"), iso_date.try_cast("date"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a decimal such as '-8.25', allowing surrounding spaces; null if invalid or it overflows `VALUE_TYPE`."""
    return when(text.rlike(r"\A *-?\d+(\.\d+)? *\z"), text.try_cast(VALUE_TYPE))


def parse_once(**expressions: Column) -> Column:
    """Wrap expressions in a generator so each is evaluated once per row, however many filters reference it.

    With a regular projection, predicate pushdown would copy the projected expressions into each filter.
    """
    return inline(
        array(
            struct(
                *(expression.alias(name) for name, expression in expressions.items())
            )
        )
    )
