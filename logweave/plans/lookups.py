"""Reference data: the client inventory and the channel list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import current_records

DIRECTORY_COLUMNS = ["host_id", "site", "segment", "owner_team", "updated_at"]


def current_client_directory(client_hosts: DataFrame) -> DataFrame:
    """One current record per address.

    The latest updated_at wins (a null time is older than any), ties go to
    the largest host_id; the winner's nulls are kept as they are.
    """
    order = [F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("host_id")]
    return current_records(client_hosts, "address", order, DIRECTORY_COLUMNS)


def upsert_client_directory(records: DataFrame, directory, version: int) -> DataFrame:
    """Merge inventory records into a stored directory as ``version``.

    ``directory`` is a :class:`logweave.sources.versioned.VersionedTable`.
    Stored and incoming records compete per address by the same rule as
    :func:`current_client_directory`, so an incoming record older than the
    stored one never replaces it, and re-applying a version is harmless.
    """
    columns = ["address", *DIRECTORY_COLUMNS]
    previous = directory.read(directory.latest(before=version))
    rows = records.select(*columns)
    if previous is not None:
        rows = rows.unionByName(previous.select(*columns))
    directory.write(current_client_directory(rows).select(*columns), version)
    return directory.read(version)
