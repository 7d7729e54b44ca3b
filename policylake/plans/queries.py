"""Load entry points, each run on a dataset directory with a new warehouse in shared storage."""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from policylake import schemas
from policylake.functions.times import timestamp_literal
from policylake.operators.merge import union_by_name
from policylake.operators.numbering import generate_surrogate_keys
from policylake.operators.rules import is_valid
from policylake.plans import feeds, reconcile, trail
from policylake.plans.curated import StarLoad
from policylake.plans.feeds import CLAIMS, POLICIES, Feed, get_valid_rows, rejected
from policylake.plans.inputs import (
    read_checked_claims,
    read_checked_policies,
    read_known_policies,
)
from policylake.plans.orphans import retry_orphans
from policylake.plans.reconcile import snapshot_tables
from policylake.plans.sql_checks import (
    CLAIM_ARGUMENTS,
    POLICY_ARGUMENTS,
    register_claim_check,
    register_policy_check,
)
from policylake.plans.star import TABLE_KEYS, StoredStar, filter_policies_with_agent
from policylake.plans.validated import merge_claims, merge_policies, policies_by_arrival
from policylake.plans.withdrawal import withdraw_day
from policylake.scratch import materialize
from policylake.session import run_together
from policylake.sources.catalog import SHARED_TABLES, register_layers, trial_prefix
from policylake.sources.dataset import (
    BOOK_DATE,
    RUN_CLOCK,
    read_claim_documents,
    read_table,
)
from policylake.sources.tables import KeyedTable
from policylake.sources.warehouse import SEED_DATA, Warehouse, create_scratch_warehouse

NEXT_RUN_CLOCK = RUN_CLOCK + timedelta(days=1)

# The first load timestamp of the second increment, and the date whose loads are treated as bad.
SECOND_INCREMENT_START = datetime(2026, 1, 27)
BAD_LOAD_DATE = date(2026, 1, 20)


def create_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the layers twice to show idempotency, then count each table's rows via the catalog."""
    warehouse = create_scratch_warehouse(spark)
    with trial_prefix(spark) as prefix:
        for _ in range(2):
            warehouse.move_in(data_dir, SEED_DATA.keys() & SHARED_TABLES)
            register_layers(warehouse, prefix)
        return union_by_name(
            spark.table(f"{prefix}{layer}.{table}").agg(
                lit(layer).alias("layer"),
                lit(table).alias("table_name"),
                count("*").alias("row_count"),
            )
            for layer, table in (name.split(".") for name in SHARED_TABLES)
        ).transform(materialize)


def type_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and premium of each raw policy row. Unparseable values become null."""
    return feeds.parse_raw_policies(read_table(spark, data_dir, "policies_raw"))


def shred_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw claim document into typed columns, regardless of its address layout."""
    return feeds.typed_claims(read_claim_documents(spark, data_dir))


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw policy row and quarantine rejected rows."""
    register_policy_check(spark)
    return _select_validation_results(
        POLICIES, read_checked_policies(spark, data_dir), "customer_id"
    )


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw claim document and quarantine rejected ones."""
    claims = feeds.parsed_claims(read_table(spark, data_dir, "claims_raw"))
    checked_df = feeds.apply_claim_rules(claims, read_known_policies(spark, data_dir))
    return _select_validation_results(CLAIMS, checked_df, "policy_number")


def _select_validation_results(
    feed: Feed, checked_df: DataFrame, parent_key: str
) -> DataFrame:
    create_scratch_warehouse(checked_df.sparkSession).log(feed.quarantine).append(
        rejected(checked_df), "pending"
    )
    return checked_df.select(
        feed.key,
        parent_key,
        col("source_file").alias("file_name"),
        "load_timestamp",
        is_valid().alias("is_valid"),
        "failed_rules",
    )


def check_feeds_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per raw file that pass the SQL checks against the current policy book."""
    register_policy_check(spark)
    policies_view = f"policy_book_{uuid.uuid4().hex}"
    read_table(spark, data_dir, "policy_book").createTempView(policies_view)
    check_name = f"is_valid_claim_on_{policies_view}"
    function_names = register_claim_check(spark, policies_view, check_name)
    counts = spark.sql(
        f"""
        WITH policy_verdicts AS (
            SELECT file_name, is_valid_policy({", ".join(POLICY_ARGUMENTS)}) AS is_valid
            FROM {{policies}}
        ), claim_verdicts AS (
            SELECT *, {check_name}_fields({", ".join(CLAIM_ARGUMENTS)}) AS is_sound FROM {{claims}}
        ), claims_per_policy AS (
            SELECT file_name, policy_number, count(*) AS claims, count_if(is_sound) AS sound
            FROM claim_verdicts
            GROUP BY file_name, policy_number
        )
        SELECT 'policies' AS feed, file_name, count(*) AS rows_read,
            count_if(is_valid) AS valid_rows
        FROM policy_verdicts
        GROUP BY file_name
        UNION ALL
        SELECT 'claims', file_name, sum(claims), sum(if(is_known, sound, 0))
        FROM (SELECT *, {check_name}_policy(policy_number) AS is_known FROM claims_per_policy)
        GROUP BY file_name
        """,
        policies=read_table(spark, data_dir, "policies_raw"),
        claims=feeds.extract_claim_fields(read_claim_documents(spark, data_dir)),
    )
    # Safe to drop: the functions and view are already inlined into the query plan.
    for name in function_names:
        spark.sql(f"DROP TEMPORARY FUNCTION {name}")
    spark.catalog.dropTempView(policies_view)
    return counts


def load_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw rows into the policy book as one batch and return the validated policies."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    merge_policies(warehouse, read_table(spark, data_dir, "policies_raw"), "pending")
    return warehouse.table(POLICIES.validated_table).read()


def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw claims, checked against all valid policies, and return the validated claims."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    raw_claims = read_table(spark, data_dir, "claims_raw")
    merge_claims(
        warehouse,
        raw_claims,
        "pending",
        known=lambda _: read_known_policies(spark, data_dir),
    )
    return warehouse.table(CLAIMS.validated_table).read()


def retry_orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims as of their arrival time, then retry those that arrived before their policy."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(data_dir)
    raw_claims = read_table(spark, data_dir, "claims_raw")
    merge_claims(warehouse, raw_claims, "pending", known=policies_by_arrival)
    return retry_orphans(warehouse, "retry")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the prior dimension's surrogate keys and continue the sequence for new customers."""
    prior_keys = read_table(spark, data_dir, "prior_dim_customer").select(
        "customer_id", "customer_key"
    )
    customers = (
        read_table(spark, data_dir, "policy_book").select("customer_id").distinct()
    )
    new_keys = generate_surrogate_keys(
        prior_keys, customers, "customer_id", "customer_key"
    )
    return union_by_name(
        [
            prior_keys.withColumn("is_new", lit(False)),
            new_keys.withColumn("is_new", lit(True)),
        ]
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the prior customer dimension from the policy book and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    StarLoad(warehouse, RUN_CLOCK).dim_customer(
        read_table(spark, data_dir, "policy_book")
    )
    return warehouse.table("curated.dim_customer").read()


def load_dim_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the prior agent dimension from the policy book and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    StarLoad(warehouse, RUN_CLOCK).dim_agent(read_table(spark, data_dir, "policy_book"))
    return warehouse.table("curated.dim_agent").read()


def load_dim_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the policy dimension from the policy book, then refresh it after merging raw rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    policies_table = warehouse.table(POLICIES.validated_table)
    initial_load = StarLoad(warehouse, datetime.combine(BOOK_DATE, time.min))
    run_together(
        spark,
        partial(initial_load.dim_policy, policies_table.read()),
        partial(
            merge_policies,
            warehouse,
            read_table(spark, data_dir, "policies_raw"),
            "pending",
        ),
    )
    StarLoad(warehouse, RUN_CLOCK).dim_policy(policies_table.read())
    return warehouse.table("curated.dim_policy").read()


def load_fact_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the policy book and return them with their dimensions' natural keys."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    policies = read_table(spark, data_dir, "policy_book")
    star_load = StarLoad(warehouse, RUN_CLOCK)
    star_load.dimensions(policies)
    star_load.fact_policy(policies)
    key_cols = (
        "policy_fact_key",
        "policy_number",
        "customer_key",
        "agent_key",
        "policy_key",
    )
    facts = StoredStar(warehouse).policy_facts_with_ids()
    return facts.select(*key_cols, "customer_id", "agent_id", *schemas.POLICY_MEASURES)


def load_fact_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts from the claim book and return them with their dimensions' natural keys."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    policies = read_table(spark, data_dir, "policy_book")
    star_load = StarLoad(warehouse, RUN_CLOCK)
    run_together(
        spark,
        partial(star_load.dim_customer, policies),
        partial(star_load.dim_policy, policies),
    )
    star_load.fact_claim(read_table(spark, data_dir, "claim_book"))
    key_cols = (
        "claim_fact_key",
        "claim_id",
        "policy_number",
        "customer_key",
        "policy_key",
    )
    linked_cols = ("linked_customer_id", "linked_policy_number")
    facts = StoredStar(warehouse).claim_facts_with_ids()
    return facts.select(*key_cols, *linked_cols, *schemas.CLAIM_MEASURES)


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "policies_raw"), read_table(
        spark, data_dir, "claims_raw"
    )


def _merge_feeds(
    warehouse: Warehouse, policies: DataFrame, claims: DataFrame, batch: str
) -> None:
    merge_policies(warehouse, policies, batch)
    merge_claims(warehouse, claims, batch)


def _list_star_rows(star: StoredStar) -> DataFrame:
    def select_report_columns(
        table_name: str, df: DataFrame, detail_col: str, *extra_cols: str
    ) -> DataFrame:
        surrogate_key, natural_key = TABLE_KEYS[table_name]
        key_cols = (
            f"{natural_key} AS natural_key",
            f"{surrogate_key} AS surrogate_key",
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            *key_cols,
            f"{detail_col} AS detail",
            *extra_cols,
        )

    timestamp_cols = ("created_at", "updated_at")
    policy_cols = (
        "annual_premium AS amount",
        "customer_id",
        "agent_id",
        "policy_number",
    )
    linked_cols = (
        "linked_customer_id AS customer_id",
        "linked_policy_number AS policy_number",
    )
    claim_cols = ("total_incurred AS amount", *linked_cols)
    return union_by_name(
        [
            select_report_columns(
                "fact_policy", star.policy_facts_with_ids(), "source_file", *policy_cols
            ),
            select_report_columns(
                "fact_claim", star.claim_facts_with_ids(), "source_file", *claim_cols
            ),
            select_report_columns(
                "dim_customer", star.dim_customer, "address", *timestamp_cols
            ),
            select_report_columns(
                "dim_agent", star.dim_agent, "agency_name", *timestamp_cols
            ),
            select_report_columns(
                "dim_policy", star.dim_policy, "policy_status", *timestamp_cols
            ),
        ]
    )


def _split_master_rows(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    (first_load_timestamp,) = raw_df.agg(F.min("load_timestamp")).first()
    is_master = col("load_timestamp") == timestamp_literal(first_load_timestamp)
    return raw_df.filter(is_master), raw_df.filter(~is_master)


def policy_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each policy load's inserts and updates, with the old and new premium and status."""
    changes = _build_change_log(
        POLICIES, data_dir, read_checked_policies(spark, data_dir)
    )
    return changes.select(
        "policy_number",
        "load_timestamp",
        "change_type",
        "source_file",
        "annual_premium",
        "policy_status",
        "old_annual_premium",
        "old_policy_status",
        "data_changed",
    )


def claim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim load's inserts and updates, with status transitions and amount deltas."""
    changes = _build_change_log(
        CLAIMS, data_dir, read_checked_claims(spark, data_dir, on_arrival=True)
    )
    amount_changes = [
        (col(f"total_{amount}") - zeroifnull(f"old_total_{amount}"))
        .cast(schemas.MONEY_CHANGE)
        .alias(f"{amount}_change")
        for amount in ("incurred", "paid")
    ]
    status_cols = ("claim_status", "old_claim_status")
    return changes.select(
        "claim_id", "load_timestamp", "change_type", *status_cols, *amount_changes
    )


def _build_change_log(feed: Feed, data_dir: str, checked_df: DataFrame) -> DataFrame:
    warehouse = create_scratch_warehouse(checked_df.sparkSession, data_dir)
    existing_df = warehouse.table(feed.validated_table).read()
    trail.log_changes(
        warehouse, feed, existing_df, get_valid_rows(checked_df), "pending"
    )
    return warehouse.log(feed.change_log).read()


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record row counts for every load of both feeds and return the audit log."""
    warehouse = create_scratch_warehouse(spark, data_dir)

    def audit_feed(feed: Feed, checked_df: DataFrame) -> None:
        existing_df = warehouse.table(feed.validated_table).read()
        trail.log_counts(warehouse, feed, existing_df, checked_df, "pending")

    run_together(
        spark,
        partial(audit_feed, POLICIES, read_checked_policies(spark, data_dir)),
        partial(
            audit_feed, CLAIMS, read_checked_claims(spark, data_dir, on_arrival=True)
        ),
    )
    return trail.read_audit_log(warehouse).drop("files_hash")


def stamp_record_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw policy rows with a batch ID and content hash, and report which were resent."""
    table = create_scratch_warehouse(spark).log("audit.hashed_policies")
    table.append(
        trail.with_record_hashes(read_table(spark, data_dir, "policies_raw")), "pending"
    )
    return trail.find_resent_records(table.read())
