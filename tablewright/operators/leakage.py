"""Detect target leakage from column values and column names.

The checks run on labelled rows. Value checks share one set of value counts by class; numeric checks
share one scan for correlations and a few more for all univariate logistic fits. An undefined score
is null and produces no flag, so a degenerate column cannot abort the audit.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    numeric_sql,
    select,
    categorical_sql,
)
from tablewright.functions.schema import CATEGORICAL, LABEL, NUMERIC, data_columns
from tablewright.functions.vectors import with_features
from tablewright.models.logistic import CLASS, LogisticFit, fit_logistic_models
from tablewright.models.newton import Problem
from tablewright.operators.cells import (
    COLUMN_KEY,
    VALUE_IS_NOT_NULL,
    VALUE_COLUMNS,
    cells,
    value_counts,
)
from tablewright.operators.ordering import with_row_index
from tablewright.operators.target import MAX_CLASSES, Target
from tablewright.runtime import run_concurrently

# Words in a column's name which suggest that it is only known after the outcome.
SUSPICIOUS_WORDS = (
    "status",
    "outcome",
    "label",
    "final",
    "result",
    "decision",
    "paid",
    "closed",
)

FLAG_SCHEMA = "column_name STRING, check_name STRING, score DOUBLE, class_name STRING"
NAME_CHECK = "name"

_MAX_BROADCAST_CLASSES = 100_000


@dataclass(frozen=True)
class LeakageThresholds:
    """Thresholds for flagging a column. Purity ignores values with under ``min_count`` rows."""

    min_count: int = 100
    purity: float = 0.95
    mutual_info: float = 0.1
    correlation: float = 0.9
    accuracy: float = 0.99
    r2: float = 0.95


DEFAULT_THRESHOLDS = LeakageThresholds()


class LeakageFlag(NamedTuple):
    """A check triggered by one column. Purity flags also record the leaked class."""

    column_name: str
    check_name: str
    score: float | None = None
    class_name: str | None = None


def has_suspicious_name(column: str) -> bool:
    return any(word in column.lower() for word in SUSPICIOUS_WORDS)


def aggregate_class_counts(
    counts_df: DataFrame, keys: Sequence[str] = COLUMN_KEY, n_classes: int = MAX_CLASSES
) -> DataFrame:
    """Aggregate counts by value and ``LABEL`` into one row per value, for up to ``n_classes``.

    ``disorder`` is the entropy of the value's class distribution, weighted by its row count ``n``.
    """
    return aggregate(
        counts_df,
        [*keys, *VALUE_COLUMNS],
        n="sum(n)",
        n_positive=f"sum(IF({LABEL} = 1, n, 0))",
        n_commonest="max(n)",
        commonest=f"max_by({LABEL}, n * {n_classes} - bigint({LABEL}))",
        disorder="sum(n) * ln(sum(n)) - sum(n * ln(n))",
    )


def compute_class_stats_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``aggregate_class_counts`` to every value of the given columns, including null."""
    return aggregate_class_counts(value_counts(df, columns, [LABEL]))


def label_entropy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``entropy`` of each group's labels, in nats."""
    class_counts_df = aggregate(df, [*by, LABEL], n="count(*)")
    return aggregate(
        class_counts_df, by, entropy="ln(sum(n)) - sum(n * ln(n)) / sum(n)"
    )


def mutual_info(entropy: str) -> str:
    """Return SQL for mutual information with the target, over ``compute_purity_and_information``."""
    return f"IF({entropy} - entropy_left < 1e-12, 0D, {entropy} - entropy_left)"


def compute_purity_and_information(
    class_stats_df: DataFrame,
    is_binary: str,
    min_count: int = DEFAULT_THRESHOLDS.min_count,
    keys: Sequence[str] = COLUMN_KEY,
) -> DataFrame:
    """Compute each column's conditional entropy and purest value with at least ``min_count`` rows.

    Where the SQL predicate ``is_binary`` is true, purity is the positive rate, since a rare outcome
    would make nearly every value look pure in the negative class. Otherwise it is the proportion of
    the value's majority class. Ties are broken by lowest class index, then by smallest value.
    """
    candidate_sql = (
        f"struct(-IF({is_binary}, n_positive, n_commonest) / n AS impurity,"
        f" IF({is_binary}, 1, int(commonest)) AS label, number, text, n)"
    )
    column_stats_df = aggregate(
        class_stats_df,
        keys,
        n_categories="count(*)",
        has_value=f"bool_or({VALUE_IS_NOT_NULL})",
        entropy_left="sum(disorder) / sum(n)",
        lookup_accuracy="sum(n_commonest) / sum(n)",
        purest=f"min(IF({VALUE_IS_NOT_NULL} AND n >= {min_count}, {candidate_sql}, NULL))",
    )
    flattened_df = column_stats_df.selectExpr(
        "*", "purest.*", "abs(purest.impurity) AS purity"
    )
    return flattened_df.drop("purest", "impurity")


def stump_accuracies(
    df: DataFrame, columns: Sequence[str], n_classes: int
) -> DataFrame:
    """Compute the majority-class, decision stump and lookup accuracy of each categorical column.

    A split that predicts classes a and b is optimal when each value is assigned to the more
    frequent of the two, so the exact best split needs only one sum per pair of classes.
    """
    count_exprs = {
        f"n{k}": f"sum(IF({LABEL} = {k}, n, 0))" for k in range(max(n_classes, 1))
    }
    pivoted_df = aggregate(
        value_counts(df, columns, [LABEL]), [*COLUMN_KEY, *VALUE_COLUMNS], **count_exprs
    )
    counts_sql = f"array({', '.join(count_exprs)})"
    pair_sums_sql = ", ".join(
        f"sum(greatest(n_first, {other}))" for other in count_exprs
    )
    by_first_class_df = aggregate(
        pivoted_df.selectExpr(
            "*", f"posexplode({counts_sql}) AS (first_class, n_first)"
        ),
        [*COLUMN_KEY, "first_class"],
        has_value=f"bool_or({VALUE_IS_NOT_NULL})",
        base="sum(n_first)",
        stump=f"array_max(array({pair_sums_sql}))",
        lookup=f"sum(array_max({counts_sql}))",
    )
    rules = ("base", "stump", "lookup")
    accuracy_exprs = {f"{rule}_accuracy": f"max({rule}) / sum(base)" for rule in rules}
    return aggregate(
        by_first_class_df.filter("has_value"), COLUMN_KEY, **accuracy_exprs
    )


# Pearson's r of labelled cells after mean imputation. An imputed cell adds nothing to the
# covariance or to the column's sum of squared deviations, so the mean needs no separate pass.
_MEAN_IMPUTED_R = (
    f"try_divide(covar_pop(number, {LABEL}) * sqrt(count(number) / count(*)),"
    f" stddev_pop(number) * stddev_pop({LABEL}))"
)
MEAN_IMPUTED_CORRELATION = (
    f"CASE WHEN min(number) < max(number) AND min({LABEL}) < max({LABEL})"
    f" AND NOT isnan({_MEAN_IMPUTED_R}) THEN sign({_MEAN_IMPUTED_R}) * least(abs({_MEAN_IMPUTED_R}), 1D) END"
)


class TargetCorrelation(NamedTuple):
    """A column's mean over ``n`` rows, and its ``r`` after mean-imputing ``n_filled`` nulls."""

    n: int = 0
    n_filled: int = 0
    mean: float | None = None
    r: float | None = None

    @property
    def r2(self) -> float | None:
        return None if self.r is None else self.r**2


def target_correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, TargetCorrelation]:
    """Correlate each numeric column with the label, in one scan."""
    stats_df = aggregate(
        cells(df, columns, [LABEL]),
        COLUMN_KEY,
        n="count(*)",
        n_filled="count_if(number IS NULL)",
        mean="IF(min(number) < max(number), avg(number), min(number))",
        r=MEAN_IMPUTED_CORRELATION,
    )
    correlations = {
        name: TargetCorrelation(*values) for name, *values in stats_df.collect()
    }
    return {name: correlations.get(name, TargetCorrelation()) for name in columns}


def fit_univariate_models(
    df: DataFrame, correlations: Mapping[str, TargetCorrelation], n_classes: int = 2
) -> dict[str, LogisticFit]:
    """Fit a logistic regression to each mean-imputed column, skipping all-null columns."""
    means = {
        name: stats.mean
        for name, stats in correlations.items()
        if stats.mean is not None
    }
    imputed_exprs = [
        f"coalesce({numeric_sql(name)}, {literal(mean)})"
        for name, mean in means.items()
    ]
    problems = [Problem([index]) for index in range(len(means))]
    fits = fit_logistic_models(
        with_features(df, imputed_exprs), len(means), problems, n_classes
    )
    return dict(zip(means, fits))


def check_value_leakage(
    df: DataFrame,
    class_stats_df: DataFrame,
    target: Target,
    categorical: Collection[str],
    limits: LeakageThresholds = DEFAULT_THRESHOLDS,
    decode_label: Callable[[int], object] | None = None,
) -> list[LeakageFlag]:
    """Check purity for all columns, and mutual information and accuracy for ``categorical`` ones."""
    decode_label = decode_label or target.classes.__getitem__
    (entropy,) = label_entropy(df).first()
    scores_df = compute_purity_and_information(
        class_stats_df, literal(target.is_binary), limits.min_count
    )

    def iter_flags(row: Row) -> Iterator[LeakageFlag]:
        name = row.column_name
        if row.purity is not None and row.purity >= limits.purity:
            yield LeakageFlag(name, "purity", row.purity, str(decode_label(row.label)))
        if name in categorical and row.has_value:
            if row.mutual_info > limits.mutual_info:
                yield LeakageFlag(name, "mutual_info", row.mutual_info)
            if target.is_binary and row.lookup_accuracy >= limits.accuracy:
                yield LeakageFlag(name, "accuracy", row.lookup_accuracy)

    rows = with_sql_columns(
        scores_df, mutual_info=mutual_info(literal(entropy))
    ).collect()
    return [flag for row in rows for flag in iter_flags(row)]


def check_numeric_leakage(
    df: DataFrame,
    correlations: Mapping[str, TargetCorrelation],
    target: Target,
    limits: LeakageThresholds = DEFAULT_THRESHOLDS,
) -> list[LeakageFlag]:
    """Flag numeric columns that predict the target almost perfectly on their own."""
    defined = {
        name: stats for name, stats in correlations.items() if stats.r is not None
    }
    if target.is_regression:
        return [
            LeakageFlag(name, "r2", c.r2)
            for name, c in defined.items()
            if c.r2 > limits.r2
        ]
    fits = (
        fit_univariate_models(df, correlations, target.n_classes)
        if target.n_classes > 1
        else {}
    )
    high_correlation = {
        name: abs(c.r) for name, c in defined.items() if abs(c.r) > limits.correlation
    }
    high_accuracy = {
        name: f.accuracy
        for name, f in fits.items()
        if (f.accuracy or 0) >= limits.accuracy
    }
    return [
        *(
            LeakageFlag(name, "point_biserial", r)
            for name, r in high_correlation.items()
            if target.is_binary
        ),
        *(
            LeakageFlag(name, "accuracy", accuracy)
            for name, accuracy in high_accuracy.items()
        ),
    ]


def check_suspicious_names(columns: Iterable[str]) -> list[LeakageFlag]:
    """Flag columns whose name contains a suspicious word."""
    return [
        LeakageFlag(name, NAME_CHECK) for name in columns if has_suspicious_name(name)
    ]


def audit_leakage(
    df: DataFrame,
    target: Target | str,
    exclude: Collection[str] = (),
    limits: LeakageThresholds = DEFAULT_THRESHOLDS,
) -> list[LeakageFlag]:
    """Run every check that applies to the target type on the raw feature columns."""
    target = Target.of(df, target)
    labelled_df = target.labelled(df)
    features_df = labelled_df.drop(target.column, *exclude)
    columns = data_columns(features_df)

    def run_value_checks() -> list[LeakageFlag]:
        class_stats_df = compute_class_stats_by_value(labelled_df, columns)
        return check_value_leakage(
            labelled_df,
            class_stats_df,
            target,
            data_columns(features_df, *CATEGORICAL),
            limits,
        )

    def run_numeric_checks() -> list[LeakageFlag]:
        correlations = target_correlations(
            labelled_df, data_columns(features_df, *NUMERIC)
        )
        return check_numeric_leakage(labelled_df, correlations, target, limits)

    checks = (
        [run_numeric_checks]
        if target.is_regression
        else [run_value_checks, run_numeric_checks]
    )
    flags = [
        flag for result in run_concurrently(*checks) for flag in result
    ] + check_suspicious_names(columns)
    return sorted(flags, key=lambda flag: columns.index(flag.column_name))


def audit_value_leakage(
    df: DataFrame,
    target: str,
    exclude: Collection[str] = (),
    limits: LeakageThresholds = DEFAULT_THRESHOLDS,
) -> list[LeakageFlag]:
    """Run only the model-free checks: purity, mutual information and column names.

    Classes are indexed in a DataFrame and never collected, so the target can have any cardinality.
    """
    features_df = df.drop(target, *exclude)
    columns = data_columns(features_df)
    categorical = data_columns(features_df, *CATEGORICAL)
    non_null_df = with_sql_columns(df, **{CLASS: categorical_sql(target)}).filter(
        f"{CLASS} IS NOT NULL"
    )
    classes_df = with_row_index(select(non_null_df, [CLASS]).distinct(), [CLASS], LABEL)
    n_classes = classes_df.count()
    labelled_df = non_null_df.join(
        broadcast(classes_df) if n_classes <= _MAX_BROADCAST_CLASSES else classes_df,
        CLASS,
    )
    class_stats_df = aggregate_class_counts(
        value_counts(labelled_df, columns, [LABEL]), n_classes=n_classes
    )

    def decode_label(label: int) -> str:
        return classes_df.filter(f"{LABEL} = {label}").first()[CLASS]

    placeholder_target = Target(target, classes=(), multiclass=True)
    flags = check_value_leakage(
        labelled_df,
        class_stats_df,
        placeholder_target,
        categorical,
        limits,
        decode_label,
    ) + check_suspicious_names(columns)
    return sorted(flags, key=lambda flag: columns.index(flag.column_name))


def drop_flagged_columns(
    df: DataFrame, flags: Iterable[LeakageFlag], by_name: bool = True
) -> DataFrame:
    """Drop flagged columns. If ``by_name`` is false, keep those flagged only for their name.

    The target is never audited, so it is never dropped.
    """
    flagged = {
        flag.column_name for flag in flags if by_name or flag.check_name != NAME_CHECK
    }
    return select(df, [name for name in df.columns if name not in flagged])
