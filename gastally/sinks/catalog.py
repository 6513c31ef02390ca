"""Register saved tables in the session catalog so dashboards can query them by name instead of by path."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gastally.errors import AuditInputError

_FOLDER_PROPERTY = "gastally.folder"


def register_table(
    spark: SparkSession,
    name: str,
    uri: str,
    schema: StructType,
    partition_cols: Sequence[str],
) -> None:
    """Create or update the external Parquet table ``name`` at ``uri``, partitioned by ``partition_cols``.

    If a table with that name exists but was not registered for ``uri``, raise ``AuditInputError`` and leave
    it unchanged.
    """
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet PARTITIONED BY ({", ".join(partition_cols)})
            LOCATION :path TBLPROPERTIES ('{_FOLDER_PROPERTY}' = :uri)""",
            args={"path": unquote(uri), "uri": uri},
        )
    elif (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_FOLDER_PROPERTY)
        != uri
    ):
        raise AuditInputError(f"The catalog table {name} exists, but not for {uri}")
    else:
        existing_columns = spark.table(name).columns
        if new_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
    spark.catalog.recoverPartitions(name)
