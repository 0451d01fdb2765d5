"""Small test corpora. All generated text is built from random syllables."""

import os
import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tests.support import get_data_dir, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "  two  spaces   around ",
    " " * 45 + "indented",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ﬁ",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 \U000e0100",
    "nul\x00 no-break space   \x1c �",
    "▁marks▁▁ <s> </s> <unk> <0x41>\n\n<|endoftext|> it's 3.14",
    "ab" * 3000,
]


def words(count: int, seed: int | str) -> list[str]:
    """Generate random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_text(count: int, seed: int | str) -> str:
    """Return the output of ``words`` as one space-separated line."""
    return " ".join(words(count, seed))


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Create a DataFrame of texts, keyed by id or numbered from 0, in at most two partitions."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(spark, "doc_id long, text string", rows).coalesce(2)


def stored(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read the rows of a shared test table."""
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def load_texts(scale: str = "sf0.01") -> dict[int, str]:
    """Load the texts of the shared test documents, keyed by id."""
    return {row["doc_id"]: row["text"] for row in stored("documents", scale)}


@cache
def library_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def reference_token_ids(texts: list[str | None], name: str) -> list[list[int]]:
    """Return the token ids from encoding each full text with the ``tokenizers`` library."""
    tokenizer = library_tokenizer(name)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
