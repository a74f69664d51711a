"""Jobs that run each corpus operator on a directory of Parquet tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from tablewright.llm.decontamination import find_overlaps, flag_contaminated
from tablewright.llm.jaccard_join import jaccard_join
from tablewright.llm.language_id import fit_language_profiles
from tablewright.llm.permutation_index import build_permutation_index
from tablewright.llm.piece_dropout import encode_pieces, load_piece_model
from tablewright.llm.sentence_dedup import remove_repeated_sentences
from tablewright.llm.site_templates import extract_main_text, learn_templates
from tablewright.llm.spans import total_span_length
from tablewright.llm.suffix_dedup import remove_repeated_strings
from tablewright.llm.token_attribution import OffsetEncoder, attribute_tokens, sections
from tablewright.llm.toxicity import fit_toxicity

TOXICITY_THRESHOLD = 0.7

# DuckDB reference query for near_duplicate_components, with no candidate filtering.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), grams AS (
    SELECT doc_id, unnest(list_zip(w, w[2:], w[3:])[:greatest(len(w) - 2, 1)]) AS gram FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', gram[1], gram[2], gram[3]) AS shingle FROM grams
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS member FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, learn_templates(pages))


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentence spans, keeping the first occurrence, and report what was removed."""
    return remove_repeated_sentences(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.9 on three-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    members = jaccard_join(
        docs, shingle_words=3, threshold=0.9, count_links=False
    ).members
    return members.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A third of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    predictions = fit_language_profiles(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_permutation_index(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_string_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return removal counts and a hash of the kept text."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document with BPE dropout and check that the ids decode to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, load_piece_model(model_file), verify=True).selectExpr(
        "doc_id",
        "piece_ids",
        "coalesce(array_size(piece_ids), 0) AS n_pieces",
        "lossless",
    )


def paragraph_token_counts(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Count the tokens in each paragraph from a single encoding of the whole document."""
    docs = read_table(spark, data_dir, "documents")
    return attribute_tokens(docs, sections("text"), OffsetEncoder(ranks_file)).drop(
        "name"
    )
