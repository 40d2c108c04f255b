"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import sql_definitions
from orderloom.sources.datasets import table_path
from tests.support import make_df, nulls_first

Document = tuple[int | None, str | None]

# Names that the operators use for their internal and output columns.
CLASHING_NAMES = """
    id key row all file count size start end rank position length piece offset one copies kept
    digest quality draw score sections secrets tie n_words n_tokens sequence_id _word _salt _piece
    _metadata
""".split()

_SYLLABLES = "ka lo mi ten ru sa vel do ni qua ber é".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate random words with occasional punctuation and line breaks."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ",\n"]) for word in words
    ).rstrip()


def make_edge_case_documents(long_doc_words: int = 30_000) -> list[Document]:
    """Generate null, empty and very long texts, duplicate rows, and duplicate or extreme IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 90)
    return [
        (None, "a row without an id"),
        (None, None),
        (-7, None),
        (2**62, ""),
        (9001, " \t\r\n\x0b\x0c"),
        (
            9002,
            "één\N{NO-BREAK SPACE}woord \x1c\x00 \U0001f600\U0001f600 İSTANBUL 漢字。",
        ),
        (9003, duplicate_text),
        (9003, duplicate_text),
        (9004, "one id"),
        (9004, "with two texts"),
        (9005, generate_text(rng, long_doc_words)),
        (9006, "z" * 5000),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text``, ``extra_schema`` and clashing columns."""
    df = make_df(
        spark, ", ".join(filter(None, ["doc_id long, text string", extra_schema])), rows
    )
    return df.repartition(3).withColumns(
        {name: F.lit("clash") for name in CLASHING_NAMES}
    )


def get_text_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Map each non-null ID to its lexicographically smallest text, treating null text as empty."""
    rows_with_id = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    return dict(sorted(rows_with_id, reverse=True))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows to match the order returned by ``values``."""
    return sorted(rows, key=nulls_first)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: Iterable[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL file ``name`` in DuckDB against the documents table in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(data_dir, "documents")).create("documents")
        return conn.sql(sql_definitions.statement(name)).to_arrow_table()
