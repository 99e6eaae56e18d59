"""Where jobs cut lineage: the checkpoint folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelspark.sources.writers import shared_root


def checkpointed(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the session's checkpoint folder and return them read from there."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
