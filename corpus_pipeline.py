"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages except the last
preserve the input columns. Each result is materialized as Parquet, so losing an executor only requires recomputing
part of one stage. Every stage accepts an empty table and returns an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.dedup.lines import remove_repeated_lines
from riskloom.llm.dedup.near_copies import drop_near_duplicates
from riskloom.llm.filters.language import fit_language_model, filter_by_language
from riskloom.llm.filters.secret_scan import (
    find_secrets,
    fit_secret_filter,
    mask_secrets,
)
from riskloom.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    read_table,
)
from riskloom.llm.tokens.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from riskloom.llm.tokens.tokenizer_json import JsonTokenizer
from riskloom.llm.tokens.vocabulary_files import resolve_tokenizer_path
from riskloom.session import session_builder
from riskloom.sources.workspace import materialize, scratch_scope

_REPORT = "_line_dedup_report"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labeled rows and drop documents that clearly match none of its languages.

    Rows whose text is NULL or has no letters are dropped. Rows with a NULL ``lang`` are still classified by their text.
    """
    return filter_by_language(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank as a result."""
    deduped_df = remove_repeated_lines(docs, report=_REPORT)
    is_unchanged_or_nonblank = (F.col(_REPORT)["n_removed"] == 0) | F.col("text").rlike(
        r"\S"
    )
    return _update_char_counts(
        deduped_df.filter(is_unchanged_or_nonblank).drop(_REPORT)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping the first of each cluster."""
    return drop_near_duplicates(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, preserving all rows and leaving other text unchanged."""
    return _update_char_counts(
        mask_secrets(docs, find_secrets(docs, fit_secret_filter(docs), F.col("source")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token IDs and sequence positions. NULL text is treated as empty."""
    token_ids = JsonTokenizer(spark, resolve_tokenizer_path(TOKENIZER_FILE)).encode(
        F.col("text")
    )
    pieces_df = split_into_pieces(
        docs, token_ids, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return assign_pieces_to_sequences(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), capacity=SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table and return the pieces with their sequence assignments."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as keep_result:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep_result(final_stage(spark, docs, sf_dir))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the updated text."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    assemble_sequences(
        run(session_builder().getOrCreate(), arguments.input)
    ).write.parquet(arguments.output)
