"""Register warehouse tables in the Spark SQL catalog."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from policylake.filesystem import FileSystem
from policylake.session import run_together
from policylake.sources.tables import AppendTable, KeyedTable
from policylake.sources.warehouse import APPEND_TABLES, KEYED_TABLES, Warehouse

# Tables exposed through the catalog. Quarantine, audit and role assignment tables are excluded.
LAYERS = ("raw", "validated", "curated", "security")
SHARED_TABLES = tuple(
    name
    for name in APPEND_TABLES | KEYED_TABLES
    if name.startswith(LAYERS) and name != "security.user_roles"
)

# Contains one subfolder per registered database, named after the database.
_DATABASES_FOLDER = "catalog"


def publish_tables(warehouse: Warehouse) -> None:
    """Register each table's current state as a temporary view named ``<layer>_<table>``."""
    for name in APPEND_TABLES | KEYED_TABLES:
        warehouse.any_table(name).read().createOrReplaceTempView(name.replace(".", "_"))


def register_layers(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the ``SHARED_TABLES`` in Spark's catalog as ``<prefix><layer>.<table>``.

    No data is copied, and subsequent loads keep the catalog entries in sync. A keyed table is
    registered as a view over its current files, because sessions cache table locations but resolve
    views on every query. As usual, a session needs ``REFRESH TABLE`` to see a raw table's new files.
    """
    for layer in LAYERS:
        location = _location_literal(
            warehouse, f"{warehouse.path(_DATABASES_FOLDER)}/{prefix}{layer}"
        )
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION {location}"
        )
    run_together(
        warehouse.spark,
        *(partial(_register_table, warehouse, n, prefix) for n in SHARED_TABLES),
    )


def sync_catalog(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Update the tables' catalog entries in the given order, skipping unregistered tables."""
    databases = FileSystem(warehouse.spark, warehouse.root).names_in(
        warehouse.path(_DATABASES_FOLDER)
    )
    for name in filter(SHARED_TABLES.__contains__, table_names):
        layer = name.partition(".")[0]
        for database in databases:
            if database.endswith(layer) and warehouse.spark.catalog.databaseExists(
                database
            ):
                _register_table(warehouse, name, database.removesuffix(layer))


@contextmanager
def trial_prefix(spark: SparkSession) -> Iterator[str]:
    """Yield a unique prefix for ``register_layers`` and drop its databases on exit."""
    prefix = f"trial_{uuid.uuid4().hex}_"
    try:
        yield prefix
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {prefix}{layer} CASCADE")


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or alter a persistent view. Replacing it would make it briefly unavailable."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _register_table(warehouse: Warehouse, name: str, prefix: str) -> None:
    table = warehouse.any_table(name)
    sql_name = prefix + name
    table.create()
    if isinstance(table, KeyedTable):
        _register_keyed_table(warehouse, table, sql_name)
    elif table.adopted_path() is None:
        _register_external_table(warehouse, table, sql_name, table.location)
    else:
        # A catalog table has a single location, so union the two locations in a view.
        _register_external_table(
            warehouse, table, f"{sql_name}_adopted", table.adopted_path()
        )
        _register_external_table(
            warehouse, table, f"{sql_name}_appended", table.location
        )
        union_query = f"TABLE {sql_name}_adopted UNION ALL TABLE {sql_name}_appended"
        create_or_alter_view(warehouse.spark, sql_name, union_query)


def _register_keyed_table(
    warehouse: Warehouse, table: KeyedTable, sql_name: str
) -> None:
    spark, (snapshot, changes) = warehouse.spark, table.folders()
    fs = FileSystem(spark, table.path)
    folder = next(iter(snapshot), f"{table.path}/empty")
    if not snapshot:
        fs.make_folder(folder)
    base_table = f"{sql_name}_base_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    _register_external_table(warehouse, table, base_table, folder)
    query = f"TABLE {base_table}"
    if changes:
        relative_paths = ",".join(
            change.removeprefix(f"{table.path}/") for change in changes
        )
        path_glob = f"{fs.absolute(table.path)}/{{{relative_paths}}}"
        join_condition = " AND ".join(
            f"later.{column} <=> kept.{column}" for column in table.key
        )
        query = f"""
            WITH changes AS (SELECT * FROM parquet.`{path_glob.replace("`", "``")}`)
            SELECT {", ".join(table.schema.names)}
            FROM (SELECT *, 0 AS version FROM {base_table} UNION ALL TABLE changes) AS kept
            ANTI JOIN changes AS later ON {join_condition} AND later.version > kept.version
        """
    create_or_alter_view(spark, sql_name, query)
    database, _, table_name = sql_name.partition(".")
    for existing_table in spark.sql(
        f"SHOW TABLES IN {database} LIKE '{table_name}_base_*'"
    ).collect():
        if not base_table.endswith(existing_table.tableName):
            spark.sql(f"DROP TABLE {database}.{existing_table.tableName}")


def _register_external_table(
    warehouse: Warehouse, table: AppendTable | KeyedTable, sql_name: str, folder: str
) -> None:
    """Register ``folder`` as an external table, so dropping the table does not delete its files."""
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {sql_name} ({table.schema.toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {_location_literal(warehouse, folder)}"
    )
    warehouse.spark.catalog.refreshTable(sql_name)


def _location_literal(warehouse: Warehouse, folder: str) -> str:
    """Return the folder's absolute path as a SQL string literal.

    The catalog would resolve a relative path against its own root.
    """
    absolute_path = FileSystem(warehouse.spark, folder).absolute(folder)
    return "'" + absolute_path.replace("\\", "\\\\").replace("'", "\\'") + "'"
