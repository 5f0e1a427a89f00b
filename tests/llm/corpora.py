"""Small test corpora. All texts are synthetic, and many are deliberate edge cases."""

import random
import struct
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

type Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "It's John's; they're sure we'll say I'd've. 'S 'T  's ''s",
    "spaces   before\n\nlines \n and after  ",
    "no\u00a0break\u2003em\u0085next\u3000wide \u00a0 x\x1c\x1f y",
    "Ünïcödé ΟΔΟΣ, İstanbul ǅ ß e\u0301 \u0301a 한글 漢字。 😀👩‍👩‍👧 ١٢٣ ½",
    "12345 6.7,8 a1b2 #*$%&|<> !!!???",
    "a <|endoftext|>  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> <unk> ▁x",
    "nul\x00 \x00 byte\x7f \ufeff \ufffd",
    "same line\nsame line\n\n \nsame line\r\nother\n \n",
    "ha ha ha ha ha",
    "x" * 3_000,
    "The long text goes on, and on. " * 3_000 + "Until its very end.",
)

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "address",
    "bucket",
    "counts",
    "document",
    "features",
    "fingerprint",
    "fold",
    "host",
    "ids",
    "item",
    "kept",
    "label",
    "n_tokens",
    "number",
    "place",
    "probability",
    "rank",
    "row",
    "rule",
    "score",
    "shard",
    "tag",
    "_position",
    "dotted.name",
    "band",
    "bits",
    "cell",
    "cluster",
    "digest",
    "n_links",
    "upper",
    "weight",
)

_FRAGMENTS = (
    *"abeStdlmrv01 \n\t',.;!?-é\u00a0\u0301\u0085Σ漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
)


def make_edge_case_documents() -> list[Document]:
    """Return edge-case and fuzzed documents, plus a duplicate row, an id with two different texts, and null ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *generate_fuzz_texts(seed=0, n_texts=150)])
    )
    return [
        *rows,
        rows[6],
        (5, "another text under one id"),
        (None, "no id"),
        (None, None),
    ]


def generate_fuzz_texts(seed: int, n_texts: int) -> list[str]:
    """Generate random strings from the fragments that tokenizers are most likely to disagree on."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(30))) for _ in range(n_texts)
    ]


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = "ka lo mi nu ra se ti vo pe du".split(),
) -> str:
    """Generate a text of ``n_words`` random words, each with one to three syllables."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns that expose column name collisions."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
        .coalesce(3)
        .selectExpr("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows using :func:`create_df`."""
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_labels_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, label) rows using :func:`create_df`."""
    return create_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def to_little_endian_bytes(token_ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32, the format used to compute digests."""
    return struct.pack(f"<{len(token_ids)}I", *token_ids)
