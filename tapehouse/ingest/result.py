"""Result type shared by the ingestion loads."""

from typing import NamedTuple

from tapehouse.sources.table import WriteResult


class LoadResult(NamedTuple):
    """Write results for a load's target table and quarantine table."""

    inserted: WriteResult
    quarantined: WriteResult
