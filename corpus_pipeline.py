"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, language filtering, near-duplicate removal and sequence packing,
in that order. Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
`documents.parquet` and `labels.parquet`. The first three filter rows and preserve all input
columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cardwatch.llm import languages, packing, queries, simhash, toxicity
from cardwatch.llm.spans import tokenizer_file
from cardwatch.sources.folders import new_work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled rows and drop the documents it flags as toxic.

    Null and empty texts are kept, and nothing is dropped if there are no labels. Duplicate rows
    are kept or dropped together.
    """
    model = toxicity.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language with probability above 0.5.

    The model is trained on the rows that have a `lang`. Unlabelled rows are classified by their
    text like any other; if no row is labelled, all rows are dropped. Duplicate rows are kept or
    dropped together.
    """
    return languages.filter_by_language(docs, languages.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group; texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids and position.

    A null text yields only the end-of-document token.
    """
    tokenizer = tokenizer_file(queries.PACKING_TOKENIZER)
    pieces = packing.pack_documents(
        docs, tokenizer, queries.END_OF_DOCUMENT_ID, queries.SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result under `spark.checkpoint.dir`."""
    work_dir = new_work_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
