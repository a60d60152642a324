"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row document digest salt block bucket count class_id leaks spans measured failures kept "
    "n_words length start offset ids piece rank place tie"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words that are very unlikely to overlap with those of another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=6)) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, blanks, very long text, duplicate rows and IDs, and extreme IDs."""
    return [
        (-(2**63), generate_text(60, 900)),
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (
            904,
            "no\u00a0break\u2003wide\x1cfile\x00nul \U0001f6f0 <|endoftext|> it's\r\n\r\n x ",
        ),
        (905, f"{generate_text(200_000, 905)} {generate_text(60, 900)}"),
        (906, generate_text(70, 906)),
        (906, generate_text(70, 906)),
        (907, generate_text(55, 907)),
        (907, generate_text(55, 908)),
        (None, generate_text(70, 906)),
        (None, None),
        (2**62, "again " * 300),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with extra null columns to expose column name collisions."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return df.selectExpr(
        "*", *(f"CAST(null AS string) AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def get_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer's definition file."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return reference token IDs by encoding the whole text with the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_file(name))
