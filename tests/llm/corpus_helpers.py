"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    key doc hash size rows words start hit removed remaining fingerprint first counts scan found
    origin vector group kept host shard content features stratum rank a.b
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou".split()
_STOP_WORDS = "the of and to a in is it".split()


def prose(seed: int, words: int = 120, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate a single line of sentences in a synthetic language."""
    rng = random.Random(seed)
    tokens = []
    for position in range(words):
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        if syllables is _SYLLABLES and rng.random() < 0.3:
            word = rng.choice(_STOP_WORDS)
        tokens.append({0: word.capitalize(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(tokens)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples with optional ``lang`` and ``source``."""
    return make_df(spark, DOCUMENTS_SCHEMA, [document(*row) for row in rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    first_row = df.first()
    assert [first_row[name] for name in CONFLICTING_COLUMNS] == [
        f"own {name}" for name in CONFLICTING_COLUMNS
    ]


def write_corpus_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the four corpus tables as Parquet. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in CORPUS_SCHEMAS.items():
        rows = [
            document(*row) if name == "documents" else row
            for row in tables.get(name, [])
        ]
        records = [dict(zip(schema, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_source_rows(source_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
