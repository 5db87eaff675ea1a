"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forecourt.session import create_small_dataframe

Doc = tuple[int | None, str | None]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = "ka lo mi ne tu ra so vi".split(),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


# Null and duplicate IDs, duplicate rows, and texts that are null, blank, unusual or very long.
EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "?!… 123"),
    (904, "Ünï ÇÖDE 😀 日本語 no break \x00 nul ſ K"),
    (905, "x" * 5_000),
    (906, generate_text(906, 60_000)),
    (907, "the same row twice"),
    (907, "the same row twice"),
    (908, "one id with"),
    (908, "two different texts"),
    (None, "a text without an id"),
    (None, None),
    (-(1 << 63), "The Least Id"),
]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], *extra_cols: str
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and ``extra_cols`` filled with their own names."""
    schema = ", ".join(
        ["doc_id long", "text string", *[f"`{name}` string" for name in extra_cols]]
    )
    return create_small_dataframe(
        spark, [(*doc, *extra_cols) for doc in docs], schema
    ).repartition(3)


def to_string_array(*values: str | None) -> pa.Array:
    return pa.array(values, pa.string())


def read_docs(data_dir: str, table_name: str = "documents") -> list[Doc]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def is_held_out(doc_id: int, num_buckets: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_buckets == 2


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def query_tables(data_dir: str, query: str, *table_names: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in table_names:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(query).fetchall()
