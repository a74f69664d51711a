"""Convert raw documents to token IDs with language filtering, deduplication and decontamination.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

The ``TABLES`` directory must contain ``documents.parquet`` and ``benchmark.parquet``.

Every stage handles empty input, nulls in any column and texts of any length. All stages except the
last preserve the input columns, including any extra ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablewright.llm.decontamination import drop_contaminated, find_overlaps
from tablewright.llm.frames import stored
from tablewright.llm.jaccard_join import drop_near_duplicates
from tablewright.llm.language_id import fit_language_profiles
from tablewright.llm.piece_dropout import encode_pieces, load_piece_model
from tablewright.llm.queries import read_table
from tablewright.llm.sentence_dedup import deduplicate_sentences

# Unrelated profiles have cosine similarity within about 0.02 of zero, so this is well above noise.
MIN_LANGUAGE_SCORE = 0.1


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles on the ``lang`` labels and drop documents that match no profile.

    Null texts and texts without letters are dropped. Rows with a null ``lang`` are excluded from
    fitting but still scored; if all labels are null, the result is empty. Duplicate rows are kept.
    """
    return fit_language_profiles(docs).keep_recognised(docs, MIN_LANGUAGE_SCORE)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% Jaccard on five-word shingles).

    Texts without words never match and are kept. Duplicate rows and null IDs are dropped.
    """
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence sequences and recompute ``n_chars``.

    Documents with no remaining sentences are dropped. Null and empty texts pass through unchanged.
    """
    return deduplicate_sentences(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item or have a null ID."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_with_dropout(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``piece_ids`` per row (null for null text, empty for empty text)."""
    return encode_pieces(docs, load_piece_model())


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", decontaminate_documents),
    ("sentencepiece", encode_with_dropout),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
