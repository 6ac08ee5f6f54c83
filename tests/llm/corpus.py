"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardwatch.llm.spans import tokenizer_file

BYTE_TOKENIZER = tokenizer_file("byte_bpe_50k.json")
WORD_TOKENIZER = tokenizer_file("word_bpe_49k.json")

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score ids token digest fingerprint identity row key notices license family prediction "
    "assessment trains count start length offset minimum repetition leaf kept toxic line"
).split()

_SYLLABLES = "ka ri to ne su ma lo pe vi da gu ze bo ch an el".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "Two  WORDS\n"),
    (6, "ÉCOLE école insécable   İstanbul ΣΑΣ é \x00 \x1c x"),
    (7, "数据没有空格" * 40 + " 🙂🙂"),
    (8, "12345 !!! 67.8"),
    (9, generate_text(9, 40)),
    (9, generate_text(9, 40)),
    (9, generate_text(10, 30)),
    (None, generate_text(11, 25)),
    (-(2**63), generate_text(9, 40)),
    (2**63 - 1, "a" * 5_000),
]
VERY_LONG_ROW = (12, generate_text(12, 450_000))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from (id, text, *strings) rows and add the `CONFLICTING_COLUMNS`."""
    names = ["doc_id", "text", *extra_columns]
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in names]
    )
    table = pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def label_connected_components(n_nodes: int, edges) -> list[int]:
    """Label nodes 0 to n - 1 with the smallest node in their component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]
