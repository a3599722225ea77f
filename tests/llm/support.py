"""Test data and helpers for the corpus tests. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwatch.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "nul\0byte and\N{NO-BREAK SPACE}no\N{LINE SEPARATOR}ASCII\x85space\x1c",
    "ÉCOLE École école İß 漢字かな 👩‍👩‍👧 e\N{COMBINING ACUTE ACCENT}",
    "it's we'll 'S  two  spaces \n\n trailing ",
    "a<|endoftext|>b <|endoftext|><|endoftext",
]
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key _key _cuts _cuts_key _total _counts counts _gone _copy _rank _place _entry _origin "
    "_metadata _winner _0 _1 size count position sequence lines label group a.b `odd`"
).split()


def generate_text(seed, n_words: int) -> str:
    """Generate a deterministic sequence of `n_words` random words that varies by seed."""
    return " ".join(
        f"w{index}" for index in random.Random(seed).choices(range(5000), k=n_words)
    )


def documents(spark, rows, n_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, list(rows), "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that each column in `CONFLICTING_COLUMNS` appears exactly once and is unchanged."""
    table = df.toArrow()
    assert table.num_rows
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def to_sorted_rows(rows, *columns: str) -> list[tuple]:
    """Return rows as deterministically sorted tuples, optionally selecting DataFrame columns."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return sorted(map(tuple, rows), key=repr)


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
