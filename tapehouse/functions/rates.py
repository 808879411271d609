"""Classification of the policy rate into labelled bands."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit


class Bands(NamedTuple):
    """Band labels in ascending order and the rate thresholds between them."""

    labels: tuple[str, ...]
    cuts: tuple[float, ...]


# Categories are stored on every fact row; regimes are used by the sector reports. Thresholds are in percent per year.
RATE_CATEGORIES = Bands(
    ("Very Low", "Low", "Moderate", "High", "Very High"), cuts=(5, 8, 11, 14)
)
RATE_REGIMES = Bands(("Low (<7%)", "Medium (7-12%)", "High (>=12%)"), cuts=(7, 12))


def classify_rate(rate: Column, bands: Bands, unknown: str | None = None) -> Column:
    """Return the band label for `rate`, or `unknown` if the rate is null. Lower bounds are inclusive."""
    band_index = sum((rate >= threshold).cast("int") for threshold in bands.cuts)
    return coalesce(get(lit(list(bands.labels)), band_index), lit(unknown))
