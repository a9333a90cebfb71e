"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from hazemark.schema import SOURCE_TABLES, STORED_TABLES


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in (*STORED_TABLES, *SOURCE_TABLES):
        path = Path(folder) / f"{table.name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that `df` and `sql` give the same schema and rows (doubles within tolerance) and return the row count."""
    with connect_duckdb(folder) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [
                column[:2]
                for column in connection.execute(f"DESCRIBE {table}").fetchall()
            ]
            for table in ("actual", "expected")
        )
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

        exact_columns = ", ".join(
            f'"{name}"' for name, data_type in expected_schema if data_type != "DOUBLE"
        )
        for table, other in (("actual", "expected"), ("expected", "actual")):
            diff = connection.sql(
                f"SELECT {exact_columns} FROM {table} EXCEPT ALL SELECT {exact_columns} FROM {other} LIMIT 5"
            )
            assert not diff.fetchall(), f"Only in {table}: {diff.fetchall()}"
        for name in (
            name for name, data_type in expected_schema if data_type == "DOUBLE"
        ):
            actual_values, expected_values = (
                connection.sql(
                    f"SELECT {name} FROM {table} ORDER BY {exact_columns}, {name}"
                ).df()[name]
                for table in ("actual", "expected")
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
            )
        return connection.sql("SELECT count(*) FROM expected").fetchall()[0][0]
