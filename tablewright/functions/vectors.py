"""Helpers for the ``FEATURES`` column, which is either an array of doubles or a Spark ML vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, size
from pyspark.sql.types import StructType

from tablewright.functions.expressions import (
    array_of,
    split_for_codegen,
    with_sql_columns,
    finite_or_null,
    quote_identifier,
)
from tablewright.functions.schema import FEATURES, LABEL


def _has_vector_features(df: DataFrame) -> bool:
    return isinstance(df.schema[FEATURES].dataType, VectorUDT)


def double_array(expressions: Sequence[str]) -> str:
    """Build SQL for an array of doubles that keeps its element type even when empty."""
    doubles = ", ".join(f"double({sql})" for sql in split_for_codegen(expressions))
    return f"array({doubles})" if doubles else array_of([], "DOUBLE")


def with_features(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Assemble SQL expressions with no missing values into the ``FEATURES`` array column."""
    return with_sql_columns(df, **{FEATURES: double_array(expressions)})


def as_arrays(df: DataFrame) -> DataFrame:
    """Convert ``FEATURES`` to an array column for SQL and Arrow, if needed."""
    return (
        df.withColumn(FEATURES, vector_to_array(FEATURES))
        if _has_vector_features(df)
        else df
    )


def as_vectors(df: DataFrame) -> DataFrame:
    """Convert ``FEATURES`` to a vector column for Spark ML, if needed."""
    return (
        df
        if _has_vector_features(df)
        else df.withColumn(FEATURES, array_to_vector(FEATURES))
    )


def with_class_count(df: DataFrame, n_classes: int) -> DataFrame:
    """Set the class count in the Spark ML label metadata, in case ``df`` is missing a class."""
    return df.withMetadata(
        LABEL, {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def default_feature_names(n_features: int) -> list[str]:
    """Generate the names ``f0``, ``f1``, ... for unnamed features."""
    return [f"f{i}" for i in range(n_features)]


def as_named_vectors(
    df: DataFrame, names: Sequence[str], cardinalities: Sequence[int]
) -> DataFrame:
    """Convert ``FEATURES`` to vectors with feature names and categorical cardinalities as metadata.

    Spark's trees split features with two or more categories on category subsets, not a threshold.
    """
    attributes: dict[str, list[dict]] = {}
    for i, (name, cardinality) in enumerate(zip(names, cardinalities, strict=True)):
        attr_type, extra_fields = (
            ("nominal", {"num_vals": cardinality})
            if cardinality > 1
            else ("numeric", {})
        )
        attributes.setdefault(attr_type, []).append(
            {"idx": i, "name": name} | extra_fields
        )
    metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(names)}}
    return as_vectors(df).withMetadata(FEATURES, metadata)


def feature_attributes(df: DataFrame) -> list[dict]:
    """Return each feature's ML attributes, including ``name`` and, if categorical, ``num_vals``."""
    metadata = df.schema[FEATURES].metadata.get("ml_attr", {})
    n_features = metadata.get("num_attrs")
    if n_features is None:
        n_features = max(
            (len(row[0]) for row in df.select(FEATURES).take(1)), default=0
        )
    attrs_by_index = {
        attr["idx"]: attr
        for attrs in metadata.get("attrs", {}).values()
        for attr in attrs
    }
    return [
        {"name": name} | attrs_by_index.get(i, {})
        for i, name in enumerate(default_feature_names(n_features))
    ]


def with_sparse_features(
    df: DataFrame, entries_col: str, vector_size: int
) -> DataFrame:
    """Convert ``(slot, weight)`` lists to sparse vectors, with the nonzero count in ``n_features``.

    Weights for the same slot are summed. Entries with a null or non-finite weight, or a slot
    outside ``[0, vector_size)``, are ignored. Lists are sorted and summed per row, with no shuffle.
    """
    is_valid = f"e -> e.slot >= 0 AND e.slot < {vector_size} AND {finite_or_null('e.weight')} IS NOT NULL"
    sorted_df = with_sql_columns(
        df,
        __e=f"sort_array(filter(coalesce({quote_identifier(entries_col)}, array()), {is_valid}))",
    )
    is_new_slot = "i -> get(__e, i).slot IS DISTINCT FROM get(__e, i - 1).slot"
    slot_starts_df = with_sql_columns(
        sorted_df, __starts=f"filter(sequence(0, size(__e)), {is_new_slot})"
    )
    slot_weights = "slice(__e.weight, start + 1, get(__starts, k + 1) - start)"
    total_weight = f"aggregate({slot_weights}, 0D, (so_far, weight) -> so_far + weight)"
    slot_sums = f"transform(__starts, (start, k) -> struct(get(__e, start).slot, {total_weight} AS weight))"
    summed_df = with_sql_columns(
        slot_starts_df, __sums=f"filter({slot_sums}, e -> e.weight <> 0)"
    )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    vector_struct = f"struct(0 AS type, {vector_size} AS size, __sums.slot AS indices, __sums.weight AS values)"
    wrapper_schema = StructType().add("v", VectorUDT())
    parsed = from_json(expr(f"to_json(struct({vector_struct} AS v))"), wrapper_schema)
    vectors_df = summed_df.withColumns(
        {FEATURES: parsed["v"], "n_features": size("__sums")}
    )
    result_df = vectors_df.withMetadata(
        FEATURES, {"ml_attr": {"num_attrs": vector_size}}
    )
    return result_df.drop("__e", "__starts", "__sums")
