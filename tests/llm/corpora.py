"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ka to mi ra su ne ko".split(),
    "bb": "sch ung ber lich ein keit ü".split(),
    "cc": "да ни ско ва про же".split(),
}

# Made-up words that stand in for toxic terms.
INSULTS = ("grubnix", "zorp", "flarghead")

# Column names that collide with the operators' own columns, plus some that need escaping.
CONFLICTING_COLUMNS = """
    size Score count kept keep_id group_size text_hash set_id band cell number draw stretch start
    positions position label lines listed findings words digest length repeats first rank _carried_0
    target _measured a.b `quoted`
""".split()


def prose(rng: random.Random, words: int, language: str = "aa") -> str:
    """Generate sentences of synthetic words from the language's syllables."""
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, words, 9)
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    tokens = prose(rng, words).split()
    variants = [
        [f"{word.upper()}!!" for word in tokens],
        [f"{word}$#%" for word in tokens],
        tokens[:1] * words,
    ]
    return " ".join(rng.choice(variants))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Create a documents DataFrame with at most three partitions. Extra columns are strings."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **extra_columns}.items()
        },
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir: Path, docs: list[dict], labels: list[dict]) -> str:
    """Write the documents and labels to ``data_dir`` as Parquet and return its path."""
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            docs,
            dict(doc_id=int64, text=string, lang=string, source=string, n_chars=int64),
        ),
        "labels": (labels, dict(doc_id=int64, quality=pa.int32(), toxic=pa.int32())),
    }
    for name, (rows, types) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(types)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
