"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.corpus import CORPUS_SCHEMAS
from loanloom.llm.selection import BROADCAST_BYTES_SETTING
from loanloom.operators.skew import HOT_KEY_ROWS_SETTING
from loanloom.sql_checks import load_statement

# Exercise the large-table code paths on small data: disable broadcast joins and force key salting.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES_SETTING: -1,
    HOT_KEY_ROWS_SETTING: 10,
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_key key size score lang_pred kept keep_id flow ticket last epoch weight name value "
    "position width digest bits component fingerprint n_words vector scope range count draw place "
    "label host wrapper piece_ids"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def make_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha at"
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    parts = syllables.split()
    tokens = [
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "x",
    "One  two\tthree",
    " padded \n",
    "nul\0inside and no break\x1c\x85 here",
    "ÉCOLE İstanbul ß 😀 日本語のテキスト",
    "12345 67890 !!!",
    "a b c d e f g h " * 3 + "#*$ %&|<>",
    "line\n\nline\n \nline \n \nline",
    "ab" * 3000,
    make_text(1, 40_000),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from (doc_id, text, lang, source) tuples. Omitted trailing fields are null."""
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_documents_table(rows), CORPUS_SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def run_reference_sql(name: str, docs: DataFrame) -> pa.Table:
    """Run one of the library's DuckDB statements over the documents."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(load_statement(name)).to_arrow_table()
