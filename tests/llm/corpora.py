"""Small test corpora. All prose is randomly generated."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "Score",
    "range",
    "row",
    "member",
    "bucket",
    "added_score",
    "more_leaks",
    "a.b",
)

# Large enough to exceed a single batch slice.
LONG_TEXT_WORD_COUNT = 160_000


def generate_random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghiklmnoprstu", k=6)) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, non-ASCII and very long text, null IDs and a duplicate."""
    duplicate_row = (6, generate_random_text(6, 30))
    unicode_text = "Ünï cödé 日本語 😀\x00\u2028" + "x" * 20_000
    texts = [
        None,
        "",
        " \n\t",
        unicode_text,
        generate_random_text(5, LONG_TEXT_WORD_COUNT),
    ]
    return [
        *enumerate(texts, 1),
        duplicate_row,
        duplicate_row,
        (None, generate_random_text(7, 30)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CLASHING_COLUMNS])


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
