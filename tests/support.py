"""Test helpers for running jobs and comparing their results with expected rows or DuckDB."""

import math
from dataclasses import dataclass
from itertools import permutations

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row, SparkSession

from undertone.jobs import JOBS, accepts_output_dir
from undertone.sources.tables import SCHEMAS

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "decimal(38,0)": "DECIMAL(38,0)",
    "array<string>": "VARCHAR[]",
    "array<int>": "INTEGER[]",
    "array<double>": "DOUBLE[]",
}


@dataclass(frozen=True)
class JobResult:
    """A job's collected rows and schema, along with its input and output directories."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    dtypes: list[tuple[str, str]]
    rows: list[Row]

    def __repr__(self):
        return f"<{len(self.rows)} rows from {self.data_dir}>"

    @property
    def frame(self):
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])

    def stored(self, table_name):
        """Read one of the job's output tables as a pandas DataFrame."""
        df = self.spark.read.parquet(f"{self.output_dir}/{table_name}")
        return df.fillna("", "corpus").toPandas()

    def query(self, sql):
        """Run a DuckDB query against the job's input tables."""
        with connect_duckdb(self.data_dir) as conn:
            return conn.sql(sql).df()


def run_job(spark, name, data_dir, output_dir):
    job = JOBS[name]
    df = (
        job(spark, data_dir, output_dir)
        if accepts_output_dir(job)
        else job(spark, data_dir)
    )
    return JobResult(spark, data_dir, output_dir, df.dtypes, df.collect())


def job_cases(job_names, datasets=("medium", "odd", "random")):
    """Parametrize a test by job and dataset. The test takes ``name``, ``data`` and ``result``."""
    cases = [
        pytest.param(name, dataset, marks=pytest.mark.job(name, dataset))
        for name in job_names
        for dataset in datasets
    ]
    return pytest.mark.parametrize(("name", "data"), cases)


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return conn


def make_posts_df(spark, texts, corpus="c"):
    """Create a DataFrame of raw posts, using each post's index as its ``doc_id``."""
    rows = [(corpus, doc_id, text) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "corpus string, doc_id long, text string")


def make_tokens_df(spark, token_lists, corpus="c"):
    """Create a DataFrame of tokenized posts, using each post's index as its ``doc_id``."""
    rows = [(corpus, doc_id, tokens) for doc_id, tokens in enumerate(token_lists)]
    return spark.createDataFrame(
        rows, "corpus string, doc_id long, tokens array<string>"
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame's rows match the expected tuples, ignoring order."""
    assert_same_rows(df.collect(), expected, tolerance)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def brute_force_auc(labels, probabilities):
    """Compute one-vs-one AUC by pairwise comparison. Returns None for fewer than two classes."""
    labels, probabilities = np.asarray(labels), np.asarray(probabilities)
    concordance_scores = [
        np.sign(
            probabilities[labels == a, a][:, None] - probabilities[labels == b, a]
        ).mean()
        for a, b in permutations(np.unique(labels), 2)
    ]
    return float(np.mean(concordance_scores) + 1) / 2 if concordance_scores else None


def _sort_key(row):
    """Sort by non-float values first so that floating-point noise cannot reorder rows."""
    exact_values = [(0,) if v is None or _is_float(v) else (1, v) for v in row]
    return exact_values, repr(row)


def _is_float(value):
    if isinstance(value, list):
        return any(item is None or isinstance(item, float) for item in value)
    return isinstance(value, float)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
