"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ña ßo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block to topic shingle digest component root score found matches lot group ids start length offset"
    " toxic fold item_id trains is_copy rows sketch_hash shared _salt _right_doc_id"
).split()


def words(num_words: int, seed: int = 0) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int = 0) -> str:
    return " ".join(words(num_words, seed))


LONG_TEXT = generate_text(60_000, seed=-1)

# Covers null and blank text, a null ID, a duplicate row, duplicate text under another ID,
# a very long text, a very long word, and unusual Unicode characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a text without an id"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "the same row twice"),
    (9006, LONG_TEXT),
    (9007, "x" * 50_000),
    (-9008, "İK ſ   \x00 日本語 😀 <|endoftext|>"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3, "doc_id")
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
