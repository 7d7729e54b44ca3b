"""Retry orphan claims that were quarantined only because they arrived before their policy.

Each quarantined document is parsed once, into a table of pending orphans. A retry reads that table
and any new quarantine batches, so its cost does not grow with the number already resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from policylake.operators.joins import filter_by_keys
from policylake.operators.salting import salted_lookup_join
from policylake.plans.feeds import CLAIMS, get_earliest_known_policies, typed_claims
from policylake.plans.validated import policies_by_arrival, exclude_withdrawn_rows
from policylake.scratch import materialize, scratch_scope
from policylake.sources.catalog import sync_catalog
from policylake.sources.cursor import BatchCursor
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import Warehouse

_DOCUMENT_KEY = ["claim_id", "policy_number", "source_file", "load_timestamp"]


def retry_orphans(warehouse: Warehouse, batch: str) -> DataFrame:
    """Upsert quarantined claims whose policy is now known, without overwriting newer documents.

    Returns the outcome for each orphan: ``RECOVERED``, ``SUPERSEDED`` by a later load of its claim,
    or still ``WAITING`` for its policy, in which case it is checked again on the next retry.
    """
    claims_table, pending_table = map(
        warehouse.table, (CLAIMS.validated_table, "quarantine.open_orphans")
    )
    quarantine, retry_log = map(
        warehouse.log, (CLAIMS.quarantine, "quarantine.claim_retries")
    )
    cursor = BatchCursor(warehouse, "claim_retries", quarantine)
    with scratch_scope(warehouse.spark):
        new_batches = cursor.pending()
        orphans = _get_pending_orphans(
            pending_table.read(), quarantine.read(new_batches), new_batches
        )
        orphans = _with_row_positions(exclude_withdrawn_rows(warehouse, orphans))
        if not retry_log.has_batch(batch):
            known_policies = filter_by_keys(
                policies_by_arrival(warehouse), orphans, "policy_number"
            )
            checked_orphans = materialize(
                _looked_up(
                    orphans,
                    get_earliest_known_policies(known_policies),
                    ["policy_number"],
                )
            )
            latest_documents = materialize(
                _get_latest_documents(
                    checked_orphans, claims_table, claims_table.version_before(batch)
                )
            )
            claims_table.upsert(latest_documents.filter("is_retried"), batch)
            sync_catalog(warehouse, [CLAIMS.validated_table])
            retry_log.append(
                _classify_retry_outcomes(checked_orphans, latest_documents), batch
            )
        resolved = retry_log.read([batch]).filter("outcome != 'WAITING'")
        resolved = resolved.withColumnRenamed("file_name", "source_file").select(
            *_DOCUMENT_KEY
        )
        pending_table.replace(
            _looked_up(orphans, resolved.distinct(), _DOCUMENT_KEY, "left_anti")
        )
    cursor.advance(new_batches)
    return retry_log.read([batch])


def _get_pending_orphans(
    pending: DataFrame, quarantined: DataFrame, batches: list[str]
) -> DataFrame:
    """Add orphans from new batches to ``pending``, replacing any added by an interrupted retry."""
    if not batches:
        return pending
    batch_dir = expr("url_decode(split_part(_metadata.file_path, '/', -2))")
    new_orphans = quarantined.withColumn("quarantine_batch", batch_dir).filter(
        "failed_rules = 'policy'"
    )
    prior_orphans = pending.filter(~col("quarantine_batch").isin(batches))
    return prior_orphans.unionByName(typed_claims(new_orphans.drop("failed_rules")))


def _with_row_positions(orphans: DataFrame) -> DataFrame:
    """Add a unique row ID, ``place``, so any join can be salted even across duplicate documents."""
    return materialize(orphans.withColumn("place", monotonically_increasing_id()))


def _looked_up(
    orphans: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    return salted_lookup_join(orphans, lookup_df, on, how, salt_by=["place"])


def _get_latest_documents(
    orphans: DataFrame, claims_table: KeyedTable, version: int
) -> DataFrame:
    """Return the latest document, retried or already merged, for each claim with a recoverable orphan.

    Rows from the table's initial version are excluded, since any accepted document replaces them.
    """
    recoverable = orphans.filter(isnotnull("known_since")).select(*CLAIMS.schema.names)
    existing = claims_table.read_having(recoverable, "claim_id", version)
    existing = existing.subtract(
        claims_table.read_having(recoverable, "claim_id", version=0)
    )
    documents = recoverable.withColumn("is_retried", lit(True)).unionByName(
        existing.withColumn("is_retried", lit(False))
    )
    return CLAIMS.newest(documents)


def _classify_retry_outcomes(
    orphans: DataFrame, latest_documents: DataFrame
) -> DataFrame:
    latest_loads = latest_documents.select(
        "claim_id", col("load_timestamp").alias("newest_load")
    )
    outcome = (
        when(isnull("known_since"), "WAITING")
        .when(col("newest_load") > col("load_timestamp"), "SUPERSEDED")
        .otherwise("RECOVERED")
    )
    return (
        _looked_up(orphans, latest_loads, ["claim_id"])
        .withColumn("outcome", outcome)
        .withColumnsRenamed(
            {"source_file": "file_name", "known_since": "policy_known_at"}
        )
    )
