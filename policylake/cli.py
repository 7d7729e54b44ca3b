"""CLI for running warehouse jobs: ``python -m policylake --warehouse ROOT COMMAND``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from policylake.functions.times import utc_now
from policylake.governance import access
from policylake.ingest.landing import read_landed_files, create_landing_task
from policylake.operators.merge import union_by_name
from policylake.plans import sql_checks
from policylake.plans.feeds import FEEDS
from policylake.plans.orphans import retry_orphans
from policylake.plans.reconcile import summarize_table_growth, snapshot_tables
from policylake.plans.refresh import update_star
from policylake.plans.star import StoredStar
from policylake.plans.validated import Audit
from policylake.plans.withdrawal import withdraw_day
from policylake.reports import kpi_history, kpis, shared_views
from policylake.session import build_session
from policylake.sources import catalog
from policylake.sources.warehouse import Warehouse
from policylake.streaming import backlog
from policylake.workflow.continuous import create_load_tasks, running
from policylake.workflow.end_to_end import run_pipeline

Options = argparse.Namespace


def setup(warehouse: Warehouse, options: Options) -> DataFrame:
    """Initialize a new warehouse from an existing dataset."""
    before = snapshot_tables(warehouse)
    if options.in_place:
        warehouse.adopt(options.dataset)
    else:
        warehouse.move_in(options.dataset)
    return summarize_table_growth(before, snapshot_tables(warehouse))


def run(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the end-to-end pipeline once on newly delivered files."""
    input_dirs = (options.policy_folder, options.claim_folder)
    load_time = options.clock or utc_now()
    pipeline_args = (options.strict, _get_audit_level(options), options.incremental)
    return run_pipeline(warehouse, *input_dirs, load_time, *pipeline_args)


def tasks(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the policy, claim and curated loads continuously until interrupted or one fails."""
    intervals = [timedelta(minutes=minutes) for minutes in options.every]
    task_kwargs = {"retry": options.retry, "incremental": options.incremental}
    load_tasks = create_load_tasks(
        warehouse, utc_now, _get_audit_level(options), *intervals, **task_kwargs
    )
    enabled_tasks = [task for task in load_tasks if task.name not in options.suspended]
    if options.watch:
        feed_dirs = zip(FEEDS, options.watch, strict=True)
        enabled_tasks += [
            create_landing_task(warehouse, feed, input_dir)
            for feed, input_dir in feed_dirs
        ]
    before = snapshot_tables(warehouse)
    if enabled_tasks:
        warehouse.spark.streams.resetTerminated()
        with running(warehouse, enabled_tasks):
            warehouse.spark.streams.awaitAnyTermination(options.seconds)
    return summarize_table_growth(before, snapshot_tables(warehouse))


def pending(warehouse: Warehouse, _options: Options) -> DataFrame:
    """Show each feed's backlog of raw rows."""
    return union_by_name(backlog.task_backlog(warehouse, feed) for feed in FEEDS)


def files(warehouse: Warehouse, _options: Options) -> DataFrame:
    """List every delivered file with its ingestion status: landed, skipped or changed."""
    return union_by_name(read_landed_files(warehouse, feed) for feed in FEEDS)


def retry(warehouse: Warehouse, options: Options) -> DataFrame:
    """Reprocess quarantined claims whose policy has since arrived."""
    now = utc_now()
    outcomes = retry_orphans(warehouse, f"retry-{now:%Y%m%dT%H%M%S%f}")
    update_star(warehouse, now, options.incremental)
    return outcomes


def withdraw(warehouse: Warehouse, options: Options) -> DataFrame:
    """Roll back one day's loads from the validated tables and the star schema."""
    return withdraw_day(warehouse, options.day, utc_now())


def backfill(warehouse: Warehouse, options: Options) -> DataFrame:
    """Backfill KPI snapshots as of the start of each month in a range."""
    return kpi_history.backfill(warehouse, options.first_month, options.last_month)


def grant(warehouse: Warehouse, options: Options) -> DataFrame:
    """Grant roles or agency regions to a user."""
    access.grant(warehouse, options.user, options.roles, options.regions)
    return _read_entitlements(warehouse)


def revoke(warehouse: Warehouse, options: Options) -> DataFrame:
    """Revoke roles or agency regions from a user."""
    access.revoke(warehouse, options.user, options.roles, options.regions)
    return _read_entitlements(warehouse)


def register(warehouse: Warehouse, _options: Options) -> DataFrame:
    """Register the four layers' tables and the KPI views in Spark's catalog for other sessions."""
    table_names = [*catalog.SHARED_TABLES, *shared_views.publish(warehouse)]
    return warehouse.spark.createDataFrame(
        [(name,) for name in table_names], "table_name string"
    )


def sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Query the KPI views and a user's secure views. Administrators can query every table."""
    principal = access.load_principal(warehouse, options.user)
    star = StoredStar(warehouse)
    kpis.publish(star)
    access.publish_secure_views(
        star, warehouse.table(access.REGIONS_TABLE).read(), principal
    )
    sql_checks.register_policy_check(warehouse.spark)
    if principal.sees_clear_values:
        catalog.publish_tables(warehouse)
        sql_checks.register_claim_check(warehouse.spark)
    return warehouse.spark.sql(options.statement)


def _read_entitlements(warehouse: Warehouse) -> DataFrame:
    table_names = (access.ROLES_TABLE, access.REGIONS_TABLE)
    return union_by_name(warehouse.table(name).read() for name in table_names)


def _get_audit_level(options: Options) -> Audit:
    return Audit.CHANGES if options.log_changes else Audit.COUNTS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="policylake")
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    parser.add_argument(
        "--output", help="new folder for the whole result; without it, a preview"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        job: Callable[[Warehouse, Options], DataFrame],
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        if job in (run, tasks, retry):
            incremental_help = (
                "write and stamp only the star rows that the changes affect"
            )
            subparser.add_argument(
                "--incremental", action="store_true", help=incremental_help
            )
        return subparser

    command = add_command(setup)
    command.add_argument("dataset")
    command.add_argument(
        "--in-place", action="store_true", help="read the dataset, do not copy it"
    )

    command = add_command(run)
    command.add_argument("policy_folder")
    command.add_argument("claim_folder")
    command.add_argument(
        "--clock", type=datetime.fromisoformat, help="load time; default: now"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    command.add_argument(
        "--log-changes", action="store_true", help="also write the change logs"
    )

    command = add_command(tasks)
    task_names = ["policies", "claims", "curated"]
    command.add_argument("--suspended", nargs="+", default=[], choices=task_names)
    command.add_argument(
        "--every",
        nargs=3,
        type=float,
        default=[],
        metavar="MINUTES",
        help="default: 5 1 1",
    )
    command.add_argument(
        "--watch",
        nargs=2,
        metavar=("POLICY_FOLDER", "CLAIM_FOLDER"),
        help="also land new files",
    )
    command.add_argument(
        "--retry", action="store_true", help="keep retrying early claims"
    )
    command.add_argument(
        "--seconds", type=int, help="suspend all tasks after this long"
    )
    command.add_argument(
        "--log-changes", action="store_true", help="also write the change logs"
    )

    add_command(withdraw).add_argument("day", type=date.fromisoformat)

    command = add_command(backfill)
    command.add_argument(
        "first_month", type=date.fromisoformat, help="a day in the month"
    )
    command.add_argument(
        "last_month", type=date.fromisoformat, help="a day in the month"
    )

    for command in map(add_command, (grant, revoke)):
        command.add_argument("user")
        command.add_argument("regions", nargs="*")
        command.add_argument("--roles", nargs="+", default=[])

    command = add_command(sql)
    command.add_argument("statement")
    command.add_argument(
        "--user", default="", help="whose stored roles and regions apply"
    )

    for job in (pending, files, retry, register):
        add_command(job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    result = options.job(Warehouse(build_session(), options.warehouse), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
