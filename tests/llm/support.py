"""Helpers for building small test corpora. All texts, sites and benchmark items in these tests are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiepoint.llm.corpus import TABLE_SCHEMAS, WORD_PATTERN
from tiepoint.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "ONE",
    "12 34",
    "naïve café ☕ \U0001f600 a b",
    "\x00",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row draw data block kept spans size score host path rule verdict n_words component_id node line "
    "copies place part rank cell start turn _slice _draw"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_ASCII))


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba ko ri tu men sal vi po ne da lo zu",
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark, texts, ids=None, langs=None, sources=None) -> DataFrame:
    count = len(texts)
    columns = (
        ids or range(count),
        texts,
        langs or ["en"] * count,
        sources or ["web"] * count,
        [None] * count,
    )
    return create_literal_df(
        spark, list(zip(*columns, strict=True)), TABLE_SCHEMAS["documents"]
    )


def pages(spark, htmls=None, urls=None) -> DataFrame:
    count = len(htmls or urls or [])
    rows = zip(
        range(count), urls or [None] * count, htmls or [None] * count, strict=True
    )
    return create_literal_df(spark, list(rows), TABLE_SCHEMAS["pages"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names to ``df``. Operators must tolerate these columns without using them."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", get_physical_plan(df)
    )


def get_texts(table: pa.Table) -> list[str]:
    return table.sort_by("doc_id")["text"].to_pylist()
