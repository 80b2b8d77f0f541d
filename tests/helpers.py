"""Test helpers for loading and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from tabloom.sources.tables import SCHEMAS


def load(data_dir, table):
    """Read a table into pandas, deduplicated and sorted by its key (the first column)."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    return pdf.drop_duplicates(pdf.columns[0]).sort_values(
        pdf.columns[0], ignore_index=True
    )


def to_pandas(df, *sort_cols):
    """Convert a Spark DataFrame to pandas, optionally sorted by ``sort_cols``."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def read_csv_folder(csv_dir):
    """Read the CSV part files in a Spark output directory into one pandas DataFrame."""
    parts = map(pd.read_csv, sorted(Path(csv_dir).glob("*.csv")))
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def _is_close(actual, expected, tolerance):
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(df, expected, key_cols, tolerance=1e-9):
    """Assert that ``df`` has exactly the expected rows and columns.

    Rows are matched on ``key_cols``, and floats are compared within ``tolerance``.
    """
    actual = df.toArrow().to_pylist()
    actual_map, expected_map = (
        {tuple(row[c] for c in key_cols): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected) == len(expected_map)
    assert actual_map.keys() == expected_map.keys()
    for key, row in expected_map.items():
        assert list(actual_map[key]) == list(row)
        assert all(
            _is_close(actual_map[key][name], row[name], tolerance) for name in row
        ), (actual_map[key], row)


def assert_close(actual, expected, tolerance=1e-8):
    """Assert that values are equal within ``tolerance``, with NaNs in the same positions."""
    np.testing.assert_allclose(
        np.asarray(actual, float),
        np.asarray(expected, float),
        rtol=tolerance,
        atol=tolerance,
    )


def assert_stratified(mask, labels, fraction):
    """Assert that ``mask`` selects ``fraction`` of each class, to within one row."""
    for _, class_mask in pd.Series(np.asarray(mask)).groupby(np.asarray(labels)):
        assert abs(class_mask.sum() - fraction * len(class_mask)) <= 1


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
