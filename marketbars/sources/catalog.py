"""Register tables in the Spark catalog so that sessions can query them without this library.

An external table tracks a table's folders as partitions, and a view over it selects the active
ones. Altering the view atomically switches all readers from one snapshot to the next.
"""

from __future__ import annotations

from marketbars.schemas import ddl
from marketbars.sources.table import TablePart, Table


def register_table(table: Table, namespace: str, location: str) -> None:
    """Expose the current snapshot as `namespace.<name>`. `location` is the namespace's folder."""
    spark = table.spark
    spec = table.spec
    parts = table.parts()
    external_table = f"{namespace}_folders.{spec.name}"
    keys = ("write", *spec.partition_columns)
    for name in (namespace, f"{namespace}_folders"):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :home",
            args={"home": location},
        )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({ddl(spec.stored_columns)}, write string)
            USING {spec.file_format} PARTITIONED BY ({", ".join(keys)}) LOCATION :path""",
        args={"path": table.folder.uri()},
    )
    if parts:
        partition_clauses = " ".join(_partition_clause(keys, part) for part in parts)
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {partition_clauses}")
    active = ", ".join(
        f"'{'/'.join(filter(None, _partition_values(part)))}'" for part in parts
    )
    # Alter an existing view, because replacing it would briefly leave its name unresolvable.
    view = f"{namespace}.{spec.name}"
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(
        f"""{command} VIEW {view} AS SELECT {", ".join(spec.columns)}
            FROM {external_table} WHERE concat_ws('/', {", ".join(keys)}) IN ({active or "NULL"})"""
    )


def _partition_values(part: TablePart) -> tuple[str, str | None]:
    return part.write.name.removeprefix("write="), part.partition and str(
        part.partition
    )


def _partition_clause(keys: tuple[str, ...], part: TablePart) -> str:
    values = (f"'{value}'" if value else "NULL" for value in _partition_values(part))
    return f"PARTITION ({', '.join(f'{key} = {value}' for key, value in zip(keys, values))})"
