"""Small corpora that are made up for the tests, with every kind of awkward row."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "x",
    "1234 5678",
    "é𝄞 漢字 İK\x00\r\n",
    "a" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "line lines key position flips edges kept n_lines chunk offset data salt leader_id group_size keep_id digest "
    "payload refers_to draw verdict score rejected rank start end spans removed ids length size share findings "
    "signature block shard class_id n_links node parent is_query count cluster hub"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of `doc_id`, `text` and `extra_ddl` columns, plus conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, f"doc_id long, text string{extra_ddl}").repartition(3)
    )


def random_words(seed: int, count: int) -> list[str]:
    """Generate `count` random words, with duplicates unlikely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def read_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql_on_table(data_dir: str, table_name: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def write_documents(data_dir, texts: list[str | None]) -> str:
    """Write `texts` as a documents table with sequential IDs from 0, and return the directory path."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return str(data_dir)
