"""Build SQL that reads a table's latest commit, so views reflect changes from every writer."""

import io

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.storage.files import Folder
from tickbars.storage.table import (
    HISTORY,
    PART,
    WRITE,
    VersionedTable,
    commit_file_name,
)

# Spark infers the schema from the first file in path order, and this name sorts before every write folder.
SCHEMA_FOLDER = f"{WRITE}=-schema"

# A query's lower bound on commit numbers advances in steps of this size, so its SQL text rarely changes.
COMMIT_STEP = 32


def _add_schema_file(table: VersionedTable, schema: StructType) -> None:
    folder = Folder(table.spark, f"{table.data}/{SCHEMA_FOLDER}/{PART}=none")
    name = "empty.parquet"
    if not folder.holds(name):
        buffer = io.BytesIO()
        pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
        folder.add_bytes(name, buffer.getvalue())


def build_placeholder_sql(table: VersionedTable) -> str:
    """Build a query with the table's schema that reads no files. It passes analysis but fails if executed."""
    nulls = (
        f"cast(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in StructType.fromDDL(table.schema)
    )
    return f"SELECT {', '.join(nulls)} WHERE boolean(raise_error('This view has not been completed.'))"


def build_live_sql(table: VersionedTable, history_view: str | None = None) -> str:
    """Build a query that resolves the table's latest commit each time it runs.

    Each file's write and part are partition columns, so pruning by the commit skips all files from rejected,
    incomplete, replaced or compacted writes. Commits are listed before data files, so every file in the commit
    is found. The table's history is immutable, so it can be read from a `history_view`.

    The query also skips commits that were already old when it was built. The SQL stays correct indefinitely, and
    regenerating it periodically keeps its cost constant as the number of commits grows.
    """
    schema = StructType.fromDDL(table.schema)
    _add_schema_file(table, schema)
    if not table.version().number:
        table.commit({})
    min_commit_file = commit_file_name(
        table.version().number // COMMIT_STEP * COMMIT_STEP
    )
    query = f"""
        WITH newest AS (
            SELECT regexp_extract_all(value, '": "[^"]*/{WRITE}=([^"]+)') AS parts
            FROM (
                SELECT value FROM text.`{table.root}/commits` WHERE _metadata.file_name >= '{min_commit_file}'
                ORDER BY _metadata.file_name DESC LIMIT 1
            )
        )
        SELECT {", ".join(f"`{name}`" for name in schema.names)} FROM parquet.`{table.data}`
        WHERE array_contains((SELECT parts FROM newest), `{WRITE}` || '/{PART}=' || `{PART}`)"""
    if history_path := table.version().parts.get(HISTORY):
        casts = (
            f"cast(`{field.name}` AS {field.dataType.simpleString()})"
            for field in schema
        )
        query += f" UNION ALL SELECT {', '.join(casts)} FROM {history_view or f'parquet.`{history_path}`'}"
    return query
