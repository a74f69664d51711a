"""Reproducible splits and samples.

All assignments use a seeded hash of the row's key. Duplicate rows land in the same split, and
results are unaffected by row order, partitioning or executor failures.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    over,
    quote_identifier,
    deterministic_uniform,
    select,
)
from tablewright.functions.schema import FOLD, SPLIT
from tablewright.operators.ordering import RANGE_ID
from tablewright.operators.quantiles import order_statistics
from tablewright.runtime import cached

SEED = 505
TRAINING_SEED = 42
HOLDOUT_SHARE = 0.1
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.1
N_FOLDS = 5
PROFILE_SAMPLE_SIZE = 5000

WORK, HOLDOUT = "work", "holdout"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows assigned to ``split``."""
    return df.filter(f"{SPLIT} = {literal(split)}")


def with_holdout(
    df: DataFrame,
    key_cols: Sequence[str],
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign exactly ``share`` of the distinct keys, rounded up, to ``HOLDOUT``, the rest to ``WORK``.

    Only the keys are shuffled, to find the hash cutoff. The split itself is a projection.
    """
    if not 0 < share < 1:
        raise ValueError("The holdout share must lie between 0 and 1.")
    uniform_sql = deterministic_uniform(HOLDOUT, key_cols, seed)
    exact_share = Fraction(str(share))
    with cached(select(df, key_cols).distinct()) as keys_df:
        (cutoff,) = order_statistics(
            keys_df, [uniform_sql], lambda n: (math.ceil(n * exact_share),) * 2
        )
    is_holdout = (
        f"{uniform_sql} <= {literal(cutoff.values[0])}" if cutoff.values else "false"
    )
    return with_sql_columns(df, **{SPLIT: f"IF({is_holdout}, '{HOLDOUT}', '{WORK}')"})


def _with_random_stratum_rank(
    df: DataFrame, key_cols: Sequence[str], strata: Sequence[str], uniform_sql: str
) -> DataFrame:
    """Add each row's 0-based random rank in its stratum (``__place``) and the stratum's ``__size``.

    The hashes are uniform, so equal-width buckets over [0, 1) split even the largest stratum evenly.
    """
    n_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Without strata, all rows get stratum 0. Avoid a literal, which Spark drops from window keys.
    stratum_sql = (
        f"struct({', '.join(map(quote_identifier, strata))})"
        if strata
        else f"int({uniform_sql})"
    )
    bucketed_df = with_sql_columns(
        df, __stratum=stratum_sql, **{RANGE_ID: f"int({uniform_sql} * {n_buckets})"}
    )
    bucket_keys = ["__stratum", RANGE_ID]
    offsets_df = aggregate(bucketed_df, bucket_keys, n="count(*)").selectExpr(
        *bucket_keys,
        f"sum(n) {over(bucket_keys[:1], RANGE_ID)} - n AS __place",
        f"sum(n) {over(bucket_keys[:1])} AS __size",
    )
    order_sql = ", ".join([uniform_sql, *map(quote_identifier, key_cols)])
    rank_sql = f"__place + row_number() {over(bucket_keys, order_sql)} - 1"
    return with_sql_columns(
        bucketed_df.join(offsets_df, bucket_keys), __place=rank_sql
    ).drop(*bucket_keys)


def with_stratified_holdout(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Sequence[str],
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
    round_up: bool = False,
) -> DataFrame:
    """Assign ``share`` of each stratum to ``HOLDOUT``, rounded to the nearest row or rounded up.

    Keys must be unique. At least one row per stratum remains in the ``WORK`` split.
    """
    n_holdout = (
        f"ceil(__size * {share}BD)" if round_up else f"round(__size * {literal(share)})"
    )
    is_holdout = f"__place < least({n_holdout}, __size - 1)"
    ranked_df = _with_random_stratum_rank(
        df, key_cols, strata, deterministic_uniform(HOLDOUT, key_cols, seed)
    )
    return with_sql_columns(
        ranked_df, **{SPLIT: f"IF({is_holdout}, '{HOLDOUT}', '{WORK}')"}
    ).drop("__place", "__size")


def with_training_split(
    df: DataFrame,
    key_cols: Sequence[str],
    strata: Sequence[str] = (),
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
    n_folds: int = N_FOLDS,
    seed: int = TRAINING_SEED,
) -> DataFrame:
    """Split each stratum into test, validation and training sets, and assign training rows to folds.

    ``validation_share`` applies to the rows remaining after the test split. Keys must be unique.
    """
    n_test = f"round(__size * {literal(test_share)})"
    n_held_out = f"{n_test} + round((__size - {n_test}) * {literal(validation_share)})"
    assignments = {
        SPLIT: f"CASE WHEN __place < {n_test} THEN '{TEST}'"
        f" WHEN __place < {n_held_out} THEN '{VALIDATION}' ELSE '{TRAIN}' END",
        FOLD: f"IF(__place < {n_held_out}, NULL, int(__place % {n_folds}))",
    }
    ranked_df = _with_random_stratum_rank(
        df, key_cols, strata, deterministic_uniform(TEST, key_cols, seed)
    )
    return with_sql_columns(ranked_df, **assignments).drop("__place", "__size")


def sample_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    size: int = PROFILE_SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` distinct rows, or all of them if there are fewer.

    An approximate distinct key count sets a hash cutoff that pre-filters the data to about twice
    the required rows. Only those rows are shuffled.
    """
    uniform_sql = deterministic_uniform("sample", key_cols, seed)
    n_keys = df.selectExpr(f"approx_count_distinct({uniform_sql})").first()[0]
    candidates_df = df.filter(
        f"{uniform_sql} < {literal((2 * size + 200) / max(n_keys, 1))}"
    ).distinct()
    return candidates_df.orderBy(
        expr(uniform_sql), *map(quote_identifier, key_cols)
    ).limit(size)


def identifier_overlap(
    held_out_df: DataFrame,
    held_out_key: str,
    training_df: DataFrame,
    training_key: str,
    identifier: str,
) -> DataFrame:
    """Count the distinct held-out and training keys for each identifier value in the held-out set.

    Uses a union and an aggregation instead of a join, so skewed identifier values are partially
    aggregated before the shuffle.
    """

    def tag_keys(df: DataFrame, key_col: str, is_held_out: bool) -> DataFrame:
        tag_exprs = (
            f"string({quote_identifier(key_col)}) AS __key",
            f"{literal(is_held_out)} AS __held_out",
        )
        return df.filter(f"{quote_identifier(identifier)} IS NOT NULL").selectExpr(
            quote_identifier(identifier), *tag_exprs
        )

    keys_df = tag_keys(held_out_df, held_out_key, True).union(
        tag_keys(training_df, training_key, False)
    )
    counts_df = aggregate(
        keys_df.distinct(),
        [identifier],
        n_held_out="count_if(__held_out)",
        n_training="count_if(NOT __held_out)",
    )
    return with_sql_columns(
        counts_df.filter("n_held_out > 0"), seen_in_training="n_training > 0"
    )
