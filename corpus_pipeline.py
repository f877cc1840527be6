"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the
`labels` and `benchmark` tables. The first four stages filter rows and preserve all input columns,
regardless of their names. Every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from coinassay.llm.decontamination import drop_contaminated
from coinassay.llm.language import filter_by_language, train_language_model
from coinassay.llm.packing import pack_documents
from coinassay.llm.queries import (
    MAX_BIT_DISTANCE,
    PACKING_END_ID,
    SHINGLE_WORDS,
    VOCABULARY_FILE,
    read_table,
    with_checksum,
)
from coinassay.llm.simhash import drop_near_duplicates
from coinassay.llm.tokens import Encoder, resolve_tokenizer_path
from coinassay.llm.toxicity import drop_toxic, train_toxicity_model
from coinassay.sources.scratch import stage_to_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic ones. Keep null and empty texts."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or clearly match no corpus language.

    Rows with a null `lang` are classified by their text like any other row.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain most of a benchmark item. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's token ids and position."""
    return with_checksum(
        pack_documents(
            docs, Encoder(resolve_tokenizer_path(VOCABULARY_FILE), PACKING_END_ID)
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_to_scratch(stage_fn(spark, docs, sf_dir), name)
    return docs
