"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ön ré ña st".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\v\f",
    "one",
    "Two words",
    "  padded \n\n on both   sides\t",
    "It's I'LL we've 1234 5.6e-7 a_b ((x)) ...",
    "ΟΔΟΣ İstanbul ǅ ß ﬁ é ́alone",
    "no break  em   space\u0085 　     \n end",
    "control\x1c \x00 \x1f\x7f bytes",
    "日本語のテキスト 😀 👩‍👩‍👧 𝒳",
    "<|endoftext|>a<|startoftext|> <|endoftext| <|ENDOFTEXT|>  <|endoftext|>",
    "a" * 301 + " " + "ab" * 200,
    "same line\nsame line\n\n\nsame line\r\n \n \n",
    "echo " * 70,
]

# Column names that the operators use internally, plus names that need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "row result key doc size rank lot shard copy document stratum cutoffs blob_id text_hash "
    "fingerprint words count label _shard _shards a.b"
).split() + ["with `ticks`"]


def prose(seed: object, n_words: int) -> str:
    """Generate random text with about 12 words per line and no long overlaps between seeds."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate text with one of three kinds of corruption, selected by `seed`."""
    words = prose(seed, n_words).split()
    variants = [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(w * 3 for w in words),
    ]
    return variants[seed % 3]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids=None, **columns
) -> DataFrame:
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def labels(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "doc_id long, quality int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def has_clashing_columns(row: dict) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_column_by_key(data_dir: str, table: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
