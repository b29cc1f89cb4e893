"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "Ünïcödé 漢字 😀 İstanbul ß ẞ  　 end",
    "nul\x00byte and \x1c\x85 controls\r\n\r\n  it's <|endoftext|> they'll   stop  ",
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a string of random space-separated words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the given and edge-case texts, then add a duplicate row and duplicate, negative and null ids."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *docs,
        docs[0],
        (1, docs[2][1]),
        (-5, docs[3][1]),
        (None, docs[0][1]),
        (None, None),
    ]


def documents(spark: SparkSession, docs: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_small_dataframe(spark, docs, "doc_id long, text string").repartition(
        3
    )


def shared_dir(tables: str = "sf0.01") -> str:
    """Return the directory of a shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], tables)


def read_shared_rows(
    table_name: str, *columns: str, tables: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a shared test table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{shared_dir(tables)}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
