"""A directory of Parquet input tables that both Spark and DuckDB can read."""

from functools import cached_property
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from nightrate.plans.preparation_sql import MODEL_ROWS
from nightrate.sources.tables import SCHEMAS


def _arrow_schema(table_name: str) -> pa.Schema:
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "date": pa.date32(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<double>": pa.list_(pa.float64()),
    }
    return pa.schema(
        {
            column: arrow_types[dtype]
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        }
    )


class Tables:
    def __init__(self, path: Path):
        self.path = path
        self.folder = str(path)

    @classmethod
    def create(cls, path: Path, **rows_by_table: list[dict]) -> "Tables":
        """Write all input tables, creating empty tables where no rows are provided."""
        tables = cls(path)
        for table_name in SCHEMAS:
            tables.add(table_name, rows_by_table.get(table_name, []))
        return tables

    def add(self, table_name: str, rows: list[dict]) -> None:
        """Append rows to a table as a new Parquet part file."""
        table_dir = self.path / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(table_name)), part_file)

    def arrow(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                path = self.path / f"{table_name}.parquet"
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
            return connection.sql(query).to_arrow_table()

    def frame(self, query: str) -> pd.DataFrame:
        return self.arrow(query).to_pandas(integer_object_nulls=True)

    @cached_property
    def model_rows(self) -> pd.DataFrame:
        return self.frame(MODEL_ROWS)

    @property
    def train(self) -> pd.DataFrame:
        return self.model_rows.query("side == 'train'")

    @property
    def test(self) -> pd.DataFrame:
        return self.model_rows.query("side == 'test'")
