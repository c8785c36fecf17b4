"""Synthetic text builders and reference implementations for testing the corpus operators."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df
from timepoint.catalog import load_reference_sql
from timepoint.sources.tables import table_path

TEXT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "salt",
    "key",
    "node",
    "content",
    "id",
    "size",
    "pos",
    "lines",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, schema, rows).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a map column, which Spark cannot hash or compare."""
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return df.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("kind"), F.lit("test"))}
    )


def assert_extra_columns_preserved(result: pa.Table) -> None:
    """Assert that the extra columns added by :func:`documents` are unchanged."""
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"mine"}
    assert result["tags"][0].as_py() == [("kind", "test")]


def tuples(result: pa.Table, *columns: str) -> list[tuple]:
    """Return the selected columns as sorted row tuples."""
    return sort_rows(zip(*(result[name].to_pylist() for name in columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by ``repr`` for a deterministic order regardless of value types."""
    return sorted(rows, key=repr)


def words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    """Generate a list of random words."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    """Generate a line of random words."""
    return " ".join(words(rng, count))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a sample table as sorted row tuples."""
    return tuples(pq.read_table(table_path(data_dir, table)), *columns)


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run a packaged reference SQL query in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return conn.sql(load_reference_sql(name)).to_arrow_table()


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Compare all pairs and return each row's ID, degree and minimum ID in its connected component."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if has_edge(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    component_ids = [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(zip(ids, degrees, component_ids))
