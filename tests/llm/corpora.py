"""Small test corpora. All texts are synthetic."""

import random
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq

from tabloom.runtime import create_local_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ña 語".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "digest row keep_id size start end key line line_no node label shard kept removed `count` `a.b`".split()


def words(seed, n):
    """Generate ``n`` random words from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(seed, n):
    """Generate a text of ``n`` random words."""
    return " ".join(words(seed, n))


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def edge_case_rows(first_id):
    """A null, an empty and a blank text, a very long word, and a row without an id."""
    return [
        *enumerate([None, "", " \t\n", "x" * 70_000], first_id),
        (None, "a row without an id"),
    ]


def sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def run_sql(query_name, data_dir):
    """Run a SQL file from ``tabloom.llm`` in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        for view in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return (
            connection.sql((files("tabloom.llm") / f"{query_name}.sql").read_text())
            .to_arrow_table()
            .to_pylist()
        )
