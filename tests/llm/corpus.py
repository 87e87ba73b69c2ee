"""Helpers for generating small synthetic corpora and reading the shared test tables as tuples."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = """
    row digest text_id score place leaks spans ids changed count copies words n_words kept quality stratum host path
    target token rule payload sha1 original class_id held_out first _salt column_0 a.b
""".split()


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "ka lo mi ré sun tar vel do ne pi ös ru en ba ti".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate prose degraded by one of three kinds of noise."""
    words = make_prose(seed).split()
    return [
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        "### ".join(words),
    ][seed % 3]


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at ``positions`` with placeholder tokens."""
    words = text.split()
    for position in positions:
        words[position] = f"new{position}x{suffix}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, make_prose(5)),
    (5, make_prose(5)),
    (6, make_prose(6)),
    (6, make_prose(60)),
    (7, "a b c\x1fd\x00e İ ß ▁ 😀 𠀀 <s> " * 12),
    (8, "echo " * 300),
    (9, make_prose(9, 60_000)),
    (-10, make_prose(10) + "\n\n" + make_prose(10)),
    (None, make_prose(11)),
    (None, None),
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(f"own {name}").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def read_shared_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a shared test table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{get_data_dir(scale)}/{table_name}.parquet", columns=[*columns]
            )
            .to_pydict()
            .values()
        )
    )
