"""Preprocess raw columns into feature vectors with a fixed size and feature order.

All data-dependent state is computed at fit time, so new rows produce exactly the features the model
was trained on, even if they contain missing, invalid or unseen values.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.functions.expressions import (
    split_for_codegen,
    with_sql_columns,
    literal,
    select,
)
from tablewright.functions.fitted import FittedStage
from tablewright.functions.schema import (
    FEATURES,
    TIME,
    data_columns,
    require_columns,
    deduplicate_names,
)
from tablewright.functions.vectors import as_named_vectors, double_array
from tablewright.operators import encoding
from tablewright.operators.encoding import RARE_CATEGORY, ScalingStats
from tablewright.operators.imputation import (
    INDICATOR_SUFFIX,
    MISSING_CATEGORY,
    ImputationStats,
    Imputer,
    compute_imputations_and_levels,
)
from tablewright.operators.levels import LevelStats
from tablewright.operators.ordering import with_row_index
from tablewright.operators.profile import (
    DISTINCT_WITH_MISSING,
    IDENTIFIER_UNIQUENESS,
    column_summary,
    identifier_condition_sql,
)
from tablewright.operators.repair import (
    DIAGNOSIS_RULES,
    PREPROCESSING_RULES,
    ConversionRule,
    TextConverter,
    fit_text_converter,
)
from tablewright.runtime import new_scratch_path

# Column encodings, also used as feature kinds. GROUPED applies ONE_HOT after grouping rare values
# into a single level.
NUMBER, INDICATOR = "number", "indicator"
ONE_HOT = "one_hot"
GROUPED = "grouped"
CODE = "code"
HASH = "hash"

DATE = "date"
IDENTIFIER = "identifier"
NUMERIC = "numeric"
HIGH_CARDINALITY = "high_cardinality"
LOW_CARDINALITY = "low_cardinality"

# Options for which columns get a missing-value indicator.
NO_COLUMN = "none"
COLUMNS_WITH_GAPS = "with_gaps"
EVERY_COLUMN = "all"


@dataclass(frozen=True)
class PreprocessingConfig:
    """Configuration for column preprocessing.

    Categorical columns with more than ``max_levels`` distinct values use the ``many_levels``
    encoding, and the rest use ``few_levels``; ``overrides`` sets the encoding per column. The hash
    width scales with the number of distinct hashed values, bounded by ``hash_widths``. All-missing
    columns are omitted from the feature vector unless ``keep_empty`` is set.
    """

    few_levels: str = ONE_HOT
    many_levels: str = HASH
    overrides: Mapping[str, str] | None = None
    standardise: bool = False
    indicators: str = COLUMNS_WITH_GAPS
    keep_empty: bool = False
    sparse: bool = False
    max_levels: int = encoding.MAX_LEVELS
    min_frequent_share: float = encoding.MIN_FREQUENT_SHARE
    hash_widths: tuple[int, int] = (8, 20)

    @property
    def levels_needed(self) -> int:
        """The number of most frequent levels required to encode a column."""
        return max(
            self.max_levels, encoding.max_frequent_levels(self.min_frequent_share)
        )

    def encoding_of(self, column: str, level_stats: LevelStats) -> str:
        default = (
            self.many_levels
            if level_stats.cardinality > self.max_levels
            else self.few_levels
        )
        return (self.overrides or {}).get(column, default)

    def hash_width(self, n_values: int) -> int:
        return (
            encoding.hash_width(n_values, *self.hash_widths)
            if n_values
            else self.hash_widths[1]
        )


LINEAR_MODEL_CONFIG = PreprocessingConfig(ONE_HOT, GROUPED, standardise=True)
TREE_MODEL_CONFIG = PreprocessingConfig(CODE, HASH, hash_widths=(16, 20))
HASH_ENCODING_CONFIG = PreprocessingConfig(
    HASH, HASH, hash_widths=(encoding.HASH_WIDTH, encoding.HASH_WIDTH)
)
IMPUTE_ONLY_CONFIG = PreprocessingConfig(indicators=NO_COLUMN, keep_empty=True)
IMPUTE_AND_STANDARDISE_CONFIG = PreprocessingConfig(
    indicators=NO_COLUMN, keep_empty=True, standardise=True
)


class LevelLookupTable(NamedTuple):
    """A Parquet table mapping ``level`` to ``code``, for columns with too many levels to inline."""

    path: str
    size: int


class ColumnPlan(NamedTuple):
    """Fitted preprocessing parameters for one column."""

    fill: ImputationStats
    encoding: str
    flagged: bool
    levels: Sequence[str] = ()
    scale: ScalingStats | None = None
    table: LevelLookupTable | None = None

    @property
    def n_levels(self) -> int:
        return self.table.size if self.table else len(self.levels)

    @property
    def value(self) -> str:
        """SQL for the imputed column, standardised if ``scale`` is set."""
        return (
            self.scale.standardise(self.fill.filled) if self.scale else self.fill.filled
        )


class Feature(NamedTuple):
    """One feature vector element. Hash buckets combine columns, so they have no ``source``."""

    name: str
    source: str | None
    kind: str
    sql: str
    n_levels: int = 0


def _code_column(index: int) -> str:
    return f"__code{index}"


def _column_features(plan: ColumnPlan, code_col: str) -> Iterator[Feature]:
    """Yield the features derived from a single column, excluding shared hash buckets."""
    name = plan.fill.column
    if plan.encoding == NUMBER:
        yield Feature(name, name, NUMBER, plan.value if plan.fill.n_present else "0D")
    elif plan.encoding == CODE:
        yield Feature(f"{name}_code", name, CODE, code_col, plan.n_levels + 1)
    else:
        for index, level in enumerate(plan.levels[1:], 1):
            yield Feature(
                f"{name}_{level}", name, ONE_HOT, f"int({code_col} = {index})"
            )
    if plan.flagged:
        yield Feature(name + INDICATOR_SUFFIX, name, INDICATOR, plan.fill.indicator)


class Preprocessor(FittedStage):
    """Converts text, imputes missing values, encodes categories and adds the ``FEATURES`` vector."""

    @staticmethod
    def of(
        plans: Sequence[ColumnPlan],
        hash_width: int,
        converter: TextConverter,
        sparse: bool = False,
    ) -> Preprocessor:
        params = {"plans": plans, "hash_width": hash_width, "sparse": sparse}
        return Preprocessor(params | {"conversions": converter.conversions})

    @property
    def plans(self) -> list[ColumnPlan]:
        return [
            ColumnPlan(
                ImputationStats(*imputation),
                encoding_type,
                has_indicator,
                levels,
                scale and ScalingStats(*scale),
                table and LevelLookupTable(*table),
            )
            for imputation, encoding_type, has_indicator, levels, scale, table in self._values[
                "plans"
            ]
        ]

    @property
    def columns(self) -> list[str]:
        return [plan.fill.column for plan in self.plans]

    @property
    def hash_width(self) -> int:
        return self._values["hash_width"]

    def only(self, columns: Collection[str]) -> Preprocessor:
        """Return a copy of this preprocessor restricted to ``columns``."""
        selected_plans = [plan for plan in self.plans if plan.fill.column in columns]
        return Preprocessor(self._values | {"plans": selected_plans})

    @property
    def features(self) -> list[Feature]:
        """The features in vector order, with unique names.

        One-hot features come last, so a name derived from a data value cannot displace another
        feature's name during deduplication.
        """
        plans = {_code_column(index): plan for index, plan in enumerate(self.plans)}
        features = [
            feature
            for code_col, plan in plans.items()
            for feature in _column_features(plan, code_col)
        ]
        if hashed_cols := [
            code_col for code_col, plan in plans.items() if plan.encoding == HASH
        ]:
            bucket_totals = encoding.bucket_totals_sql(hashed_cols, self.hash_width)
            features += [
                Feature(name, None, HASH, total)
                for name, total in bucket_totals.items()
            ]
        features.sort(key=lambda feature: feature.kind == ONE_HOT)
        names = deduplicate_names(feature.name for feature in features)
        return [feature._replace(name=name) for feature, name in zip(features, names)]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def names_of(self, kind: str) -> list[str]:
        """Return the names of the features of the given kind."""
        return [feature.name for feature in self.features if feature.kind == kind]

    def _code(self, plan: ColumnPlan, lookup_col: str) -> str:
        value = plan.value
        if plan.table:
            return f"int(coalesce({lookup_col}, {plan.n_levels}))"
        if plan.encoding == HASH:
            return encoding.signed_bucket_sql(
                literal(plan.fill.column), value, self.hash_width
            )
        if plan.encoding == GROUPED:
            value = encoding.group_rare_levels_sql(value, plan.levels)
        return encoding.level_code(value, plan.levels)

    def _with_columns(self, df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
        """Convert text columns, then add ``expressions``, which may reference the category codes."""
        require_columns(df, *self.columns)
        df = TextConverter(self._values["conversions"]).transform(df)
        code_exprs = {}
        for index, plan in enumerate(self.plans):
            code_col = _code_column(index)
            if plan.table:
                lookup_df = df.sparkSession.read.parquet(plan.table.path).toDF(
                    "__level", code_col
                )
                df = df.join(lookup_df, expr(f"__level = {plan.value}"), "left").drop(
                    "__level"
                )
            if plan.encoding != NUMBER:
                code_exprs[code_col] = self._code(plan, code_col)
        return with_sql_columns(with_sql_columns(df, **code_exprs), **expressions).drop(
            *code_exprs
        )

    def as_arrays(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``FEATURES`` as an array of doubles."""
        return self._with_columns(
            df, {FEATURES: double_array([f.sql for f in self.features])}
        )

    def as_table(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with input columns imputed in place and a new column per derived feature."""
        derived = [feature for feature in self.features if feature.kind != NUMBER]
        candidate_names = (feature.name.replace("${", "$_{") for feature in derived)
        names = (
            self.columns
            + deduplicate_names([*df.columns, *candidate_names], str.lower)[
                len(df.columns) :
            ]
        )
        expressions = [plan.value for plan in self.plans] + [
            feature.sql for feature in derived
        ]
        return self._with_columns(df, dict(zip(names, split_for_codegen(expressions))))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n_levels = [feature.n_levels for feature in self.features]
        dense_df = as_named_vectors(
            self.as_arrays(dataset), self.feature_names, n_levels
        )
        if not self._values["sparse"]:
            return dense_df
        assembler = VectorAssembler(inputCols=["__dense"], outputCol=FEATURES)
        compressed_df = assembler.transform(
            dense_df.withColumnRenamed(FEATURES, "__dense")
        )
        return as_named_vectors(
            compressed_df.drop("__dense"), self.feature_names, n_levels
        )


def _write_level_lookup(
    df: DataFrame, imputation: ImputationStats, path: str
) -> LevelLookupTable:
    """Write a lookup table that indexes a column's distinct imputed values in code point order.

    The values are range partitioned so that no single task holds them all.
    """
    lookup_df = with_row_index(
        select(df, level=imputation.filled).distinct(), ["level"], "code"
    )
    lookup_df.write.parquet(path)
    return LevelLookupTable(path, lookup_df.count())


def _build_column_plan(
    imputation: ImputationStats,
    level_stats: LevelStats | None,
    recipe: PreprocessingConfig,
    write_lookup: Callable[[ImputationStats], LevelLookupTable],
) -> ColumnPlan:
    indicator_by_option = {
        NO_COLUMN: False,
        COLUMNS_WITH_GAPS: imputation.n_missing > 0,
        EVERY_COLUMN: True,
    }
    has_indicator = indicator_by_option[recipe.indicators]
    if level_stats is None:
        return ColumnPlan(imputation, NUMBER, has_indicator)
    encoding_type = recipe.encoding_of(imputation.column, level_stats)
    if encoding_type == HASH:
        return ColumnPlan(imputation, encoding_type, has_indicator)
    if encoding_type == GROUPED:
        frequent = level_stats.frequent(recipe.min_frequent_share)
        rare = [RARE_CATEGORY] if len(frequent) < level_stats.n_distinct else []
        return ColumnPlan(
            imputation, encoding_type, has_indicator, sorted({*frequent, *rare})
        )
    if encoding_type == CODE:
        imputation = imputation._replace(value=MISSING_CATEGORY)
        if not level_stats.is_complete:
            return ColumnPlan(
                imputation, encoding_type, has_indicator, table=write_lookup(imputation)
            )
    return ColumnPlan(
        imputation, encoding_type, has_indicator, level_stats.filled(imputation.value)
    )


def build_preprocessor(
    converted_df: DataFrame,
    imputations: Sequence[ImputationStats],
    level_stats: Mapping[str, LevelStats],
    recipe: PreprocessingConfig,
    converter: TextConverter | None = None,
    folder: str | None = None,
) -> Preprocessor:
    """Build a preprocessor from precomputed imputation and level statistics.

    ``converted_df`` is only scanned to compute scaling statistics and to write lookup tables for
    ordinal-encoded columns whose levels are not all listed in ``level_stats``.
    """

    def write_lookup(imputation: ImputationStats) -> LevelLookupTable:
        base_dir = folder or new_scratch_path(converted_df.sparkSession, "levels")
        return _write_level_lookup(
            converted_df,
            imputation,
            f"{base_dir}/levels_{[*level_stats].index(imputation.column)}.parquet",
        )

    imputations = [
        stats for stats in imputations if stats.n_present or recipe.keep_empty
    ]
    plans = [
        _build_column_plan(
            stats,
            level_stats[stats.column] if stats.is_text else None,
            recipe,
            write_lookup,
        )
        for stats in imputations
    ]
    if recipe.standardise:
        numeric_imputations = [stats for stats in imputations if not stats.is_text]
        imputed_df = Imputer(numeric_imputations).apply(converted_df)
        scaling_stats = encoding.fit_scaling_stats(
            imputed_df, [stats.column for stats in numeric_imputations]
        )
        plans = [
            plan._replace(scale=scaling_stats.get(plan.fill.column)) for plan in plans
        ]
    n_hashed_values = sum(
        level_stats[plan.fill.column].cardinality
        for plan in plans
        if plan.encoding == HASH
    )
    converter = (converter or TextConverter({})).only(
        [stats.column for stats in imputations]
    )
    return Preprocessor.of(
        plans, recipe.hash_width(n_hashed_values), converter, recipe.sparse
    )


class ColumnRole(NamedTuple):
    column_name: str
    role: str
    n_distinct: int


def infer_column_roles(
    df: DataFrame,
    exclude: Collection[str] = (),
    max_levels: int = encoding.MAX_LEVELS,
    identifier_uniqueness: float = IDENTIFIER_UNIQUENESS,
    rules: Sequence[ConversionRule] = PREPROCESSING_RULES,
) -> tuple[list[ColumnRole], TextConverter]:
    """Return the inferred role of each raw column and a converter for numbers stored as text."""
    converter = fit_text_converter(df, rules, exclude)
    numeric_converter = converter.numbers_only()
    summary_df = with_sql_columns(
        column_summary(
            numeric_converter.transform(df), data_columns(df, exclude=exclude)
        ),
        cardinality=DISTINCT_WITH_MISSING,
        is_identifier=identifier_condition_sql(identifier_uniqueness),
    )
    roles = []
    for column in sorted(
        summary_df.collect(), key=lambda row: df.columns.index(row.column_name)
    ):
        if column.storage == TIME or column.column_name in converter.date_columns:
            role = DATE
        elif column.is_identifier:
            role = IDENTIFIER
        elif column.is_number:
            role = NUMERIC
        else:
            role = (
                HIGH_CARDINALITY if column.cardinality > max_levels else LOW_CARDINALITY
            )
        roles.append(ColumnRole(column.column_name, role, column.cardinality))
    return roles, numeric_converter


def fit_preprocessor(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    recipe: PreprocessingConfig = LINEAR_MODEL_CONFIG,
    exclude: Collection[str] = (),
    folder: str | None = None,
) -> Preprocessor:
    """Fit a preprocessor on ``columns``, using their existing data types.

    If ``columns`` is None, all columns except dates, identifiers and ``exclude`` are used, and text
    containing numbers, currency amounts, percentages or quantities is parsed as numeric.
    Ordinal-encoded columns may have any number of levels; large vocabularies are written to lookup
    tables in ``folder``, which must remain available at transform time.
    """
    converter = TextConverter({})
    if columns is None:
        rules = (*PREPROCESSING_RULES, *DIAGNOSIS_RULES)
        roles, converter = infer_column_roles(
            df, exclude, recipe.max_levels, rules=rules
        )
        columns = [name for name, role, _ in roles if role not in (DATE, IDENTIFIER)]
    converted_df = converter.transform(df)
    imputations, level_stats = compute_imputations_and_levels(
        converted_df, columns, recipe.levels_needed
    )
    return build_preprocessor(
        converted_df, imputations, level_stats, recipe, converter, folder
    )
