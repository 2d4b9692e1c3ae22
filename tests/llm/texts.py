"""Test document builders. All words and texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundstop.session import create_small_dataframe

_SYLLABLES = "an ber cho da en fi gor hu in ja ké lo mi nu or pa ri sto tu ver".split()
_VOCABULARY = [
    "".join(Random(n).choices(_SYLLABLES, k=1 + min(n // 15, n % 3 + 1)))
    for n in range(3000)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "count",
        "size",
        "root",
        "token",
        "tokens",
        "weight",
        "hits",
        "line",
        "line_no",
        "dropped",
    ),
    *(
        "copies",
        "n",
        "verdict",
        "score",
        "label",
        "tree",
        "edit",
        "page",
        "digest",
        "first",
        "stratum",
        "_salt",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "A B c",
    "İSTANBUL É é 😀 漢字 \x00 x",
    "\r\nx\r\n",
)


def words(seed: int, num_words: int) -> list[str]:
    return Random(seed).choices(_VOCABULARY, _FREQUENCIES, k=num_words)


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate text with twelve words per sentence and three sentences per line."""
    separators = {0: ".\n", 12: ". ", 24: ". "}
    return "".join(
        word + separators.get(i % 36, " ")
        for i, word in enumerate(words(seed, num_words), 1)
    ).strip()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})
