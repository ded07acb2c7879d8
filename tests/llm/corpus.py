"""Test data for the corpus operators. All texts are synthetic, including any PII or abusive content."""

from __future__ import annotations

from collections.abc import Iterable
from importlib import resources
from itertools import accumulate, product
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from liftline.runtime import literal_table

_SYLLABLES = (
    "ka",
    "lo",
    "min",
    "ter",
    "su",
    "ve",
    "ran",
    "pi",
    "dor",
    "el",
    "nu",
    "sha",
)
WORDS = ["the", "of", "and", "to", "in", "is"]
WORDS += [
    "".join(parts) for count in (2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (rank + 1) for rank in range(len(WORDS))))


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = Random(seed)
    words = rng.choices(WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=n_words)
    sentences = []
    while words:
        sentence = [words.pop() for _ in range(min(rng.randint(5, 14), len(words)))]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice((". ", ". ", ".\n"))
        )
    return "".join(sentences).rstrip()


def junk(seed: int) -> str:
    """Generate one of four kinds of low-quality text: symbol spam, a navigation menu, all caps, or repeated words."""
    words = prose(seed).replace(".", "").split()
    return (
        " ".join(word + "###" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[:12] for _ in range(10)),
    )[seed % 4]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Two WORDS",
    "two\twords",
    "12 34 -- ?!",
    "ÉCOLE İstanbul ǅ Straße ΟΔΟΣ\u00a0no-break\u2028line \x1c \x85 é e\u0301",
    "漢字 😀 emoji\x00nul “quoted” — dash",
    "same line\nsame line\n\n\nsame line \nsame line",
    "a" * 100_000,
    "spam " * 20_000,
    prose(-1, 200_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return literal_table(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame, column: str, id_col: str = "doc_id") -> list:
    """Collect a column as a list of Python values, sorted by ``id_col``."""
    return df.select(id_col, column).toArrow().sort_by(id_col).columns[1].to_pylist()


def run_duckdb_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run one of the package's SQL files in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(
            (resources.files("liftline.llm") / "sql" / f"{name}.sql").read_text()
        ).to_arrow_table()
