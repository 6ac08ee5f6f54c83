"""Predefined corpus queries, each a function of `(spark, data_dir)`.

The data directory contains the `documents`, `labels` and `embeddings` tables as `NAME.parquet`.
Vocabulary files are loaded from `TOKENIZER_DIR`. Queries that train a model exclude one fold of
the documents from training and flag it as `held_out` for evaluation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, get, lower, lpad, sha2, size

from cardwatch.llm import (
    bpe,
    languages,
    licenses,
    likelihood,
    packing,
    simhash,
    toxicity,
)
from cardwatch.llm.embeddings import embedding_groups
from cardwatch.llm.lattice import PieceModel
from cardwatch.llm.spans import tokenizer_file
from cardwatch.llm.texts import assign_fold

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
TOXICITY_THRESHOLD = 0.7

# All-pairs reference implementation of `embedding_duplicates` in DuckDB SQL, used for testing.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag (same label, cosine >= 0.93)."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine=0.93)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 2,048-token sequence and the CRC-32 of its ids."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    pieces = packing.pack_documents(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence, all confirmed families, and that licence's first notice."""
    documents = read_table(spark, data_dir, "documents")
    scanned = licenses.scan_licenses(
        documents, licenses.train_license_model(spark, documents)
    )
    first_notice = get(
        F.filter("notices", lambda notice: notice.family == col("license")), 0
    )
    return scanned.select(
        "doc_id",
        "license",
        array_join("families", ",").alias("families"),
        size("notices").cast("bigint").alias("n_notices"),
        *(
            first_notice[name].alias(name)
            for name in ("paragraph", "probability", "similarity")
        ),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log10 probabilities under a subword lattice trained on 90% of the corpus."""
    is_held_out = assign_fold("doc_id", 10) == 0
    vocabulary = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    documents = read_table(spark, data_dir, "documents")
    scores = likelihood.score_documents(documents, ~is_held_out, vocabulary)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded text."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    encoded = bpe.encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return bpe.decode_documents(encoded, tokenizer_path).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, training on 75% of the corpus."""
    is_held_out = assign_fold("doc_id", 4) == 2
    documents = read_table(spark, data_dir, "documents")
    model = languages.train_language_model(documents.filter(~is_held_out))
    predictions = languages.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its component's minimum id (Hamming distance <= 4)."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.simhash_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    is_held_out = assign_fold("doc_id", 3) == 1
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels)
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("bigint").alias("n_passages"),
    )
