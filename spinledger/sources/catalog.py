"""Register tables and views in the session catalog for SQL access."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinledger.sources.folder import Folder
from spinledger.sources.table import literal_dataframe

_DESCRIBE_SCHEMA = "position int, name string, data_type string, description string"


@dataclass(frozen=True)
class Database:
    """A catalog database of external Parquet tables stored under `location`."""

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self) -> None:
        name = _quote_identifier(self.name)
        location = _quote_literal(self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualified(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table, matching columns by name. The first call creates the table."""
        writer = df.write.mode("append").option("path", f"{self.location}/{name}")
        writer.saveAsTable(self.qualified(name), "parquet")

    def register(
        self, name: str, path: str, schema: StructType, description: str | None = None
    ) -> None:
        """Register existing Parquet files as the external table `name`."""
        target = self.qualified(name)
        qualified_path = Folder(self.spark, path).qualified_path()
        self._release(target)
        self.spark.catalog.createTable(
            target, qualified_path, "parquet", schema, description
        )

    def describe(self, name: str) -> DataFrame:
        """Return catalog metadata for a table or view (`position` 0) and each of its columns."""
        catalog = self.spark.catalog
        target = self.qualified(name)
        table = catalog.getTable(target)
        columns = enumerate(catalog.listColumns(target), 1)
        entries = [(0, table.name, None, table.description)]
        entries += [
            (position, c.name, c.dataType, c.description) for position, c in columns
        ]
        return literal_dataframe(
            self.spark, entries, StructType.fromDDL(_DESCRIBE_SCHEMA)
        )

    def publish(
        self,
        name: str,
        query: str,
        materialization: Literal["view", "table"] = "view",
        description: str | None = None,
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace the view or table `name` from `query`, with the given comments.

        A view reflects later changes to its inputs, while a table is a snapshot. Table data is
        fully written before it is registered, so a failed write leaves the old table intact.
        """
        target = self.qualified(name)
        comments = column_comments or {}
        df = self.spark.sql(query)
        if materialization == "view":
            columns = ", ".join(
                _quote_identifier(c) + _comment_clause(comments.get(c))
                for c in df.columns
            )
            self._release(target)
            self.spark.sql(
                f"CREATE VIEW {target} ({columns}){_comment_clause(description)} AS {query}"
            )
        elif materialization == "table":
            for column, comment in comments.items():
                df = df.withMetadata(column, {"comment": comment})
            path = f"{self.location}/{name}-{uuid.uuid4().hex}"
            df.write.parquet(path)
            self.register(name, path, df.schema, description)
        else:
            raise ValueError(
                f"A model is published as a 'view' or a 'table', not as {materialization!r}."
            )

    def _release(self, target: str) -> None:
        """Drop `target` if it exists. Dropping a view or an external table deletes no files."""
        if not self.spark.catalog.tableExists(target):
            return
        table_type = self.spark.catalog.getTable(target).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{target} is a managed table; replacing it would delete its files."
            )
        self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {target}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment_clause(text: str | None) -> str:
    return "" if text is None else f" COMMENT {_quote_literal(text)}"
