"""Named queries that run each operator, with its production settings, on a folder of tables.

The folder contains `documents`, `labels`, `benchmark` and `embeddings` as `<name>.parquet`. Queries
that train on labels hold out one fold, so their accuracy can be evaluated from the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.llm.decontamination import detect_contamination
from coinassay.llm.language import identify_languages, train_language_model
from coinassay.llm.neighbours import find_nearest_neighbours
from coinassay.llm.packing import pack_documents
from coinassay.llm.quality import co_train, extract_quality_features, score_quality
from coinassay.llm.sampling import in_fold
from coinassay.llm.sharding import assign_shards, build_uniform_shard_tree, shard_for_id
from coinassay.llm.simhash import near_duplicates
from coinassay.llm.token_store import write_token_store
from coinassay.llm.tokens import Encoder, resolve_tokenizer_path
from coinassay.llm.toxicity import score_toxicity, train_toxicity_model
from coinassay.sources.scratch import scratch_path
from coinassay.sources.tables import Tables

VOCABULARY_FILE = "word_bpe_49k.json"
PACKING_END_ID = 2
STORE_END_ID = 1
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
QUERY_EVERY = 50
NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(Tables(spark, folder).path(name))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item, even a reordered one."""
    docs = read_table(spark, folder, "documents")
    return detect_contamination(docs, read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, co-training on 80% of labels."""
    labels = read_table(spark, folder, "labels")
    held_out = in_fold(5, 0)
    features = extract_quality_features(read_table(spark, folder, "documents"))
    predictions = score_quality(features, co_train(features, labels.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag toxic sentences, training on 80% of labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    predictions = score_toxicity(docs, train_toxicity_model(docs, labels))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    encoder = Encoder(resolve_tokenizer_path(VOCABULARY_FILE), PACKING_END_ID)
    return with_checksum(
        pack_documents(read_table(spark, folder, "documents"), encoder)
    ).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Insert `ids_crc32`, the CRC-32 of each packed piece's token ids, after the length column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all other embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), k=5
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a scratch token store, then read them back and checksum the ids."""
    docs = read_table(spark, folder, "documents")
    encoder = Encoder(resolve_tokenizer_path(VOCABULARY_FILE), STORE_END_ID)
    store = write_token_store(docs, scratch_path(spark, "token-store"), encoder)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(digests, build_uniform_shard_tree(NUM_SHARDS))
    return assignments.withColumn(
        "grown_shard",
        shard_for_id(F.col("doc_id"), build_uniform_shard_tree(NUM_SHARDS + 1)),
    )
