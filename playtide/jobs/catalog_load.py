"""Load new titles into the content catalog table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.operators.catalog import (
    select_catalog_columns,
    find_new_titles,
    rejected_lines,
)
from playtide.operators.enrich import FROM_CATALOG, FROM_LOAD
from playtide.storage.table import Table

log = logging.getLogger(__name__)


def create_catalog(catalog: Table, titles: DataFrame) -> None:
    """Initialize the catalog table with `titles` if it doesn't exist."""
    if catalog.snapshot().version == 0:
        catalog.append(
            select_catalog_columns(titles).withColumn("origin", F.lit(FROM_CATALOG))
        )


def load_titles(catalog: Table, rejects: Table, input_lines: DataFrame) -> int:
    """Insert new titles, write invalid lines to `rejects`, and return the number of titles inserted.

    Idempotent: reloading the same lines changes neither table. Loads must not run concurrently.
    """
    rejects.append(
        rejected_lines(input_lines).join(rejects.read(), "line_id", "left_anti")
    )
    inserted_count = catalog.append(
        find_new_titles(catalog.read(), input_lines).withColumn(
            "origin", F.lit(FROM_LOAD)
        )
    )
    log.info("Added %d titles to the catalog.", inserted_count)
    return inserted_count
