"""Target column definition and label encoding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    with_sql_columns,
    is_one_of,
    literal,
    numeric_sql,
    quote_identifier,
    categorical_sql,
)
from tablewright.functions.schema import LABEL, NUMERIC, data_columns, require_columns

CLASSIFICATION = "classification"
MULTICLASS = "multiclass"
REGRESSION = "regression"

# A numeric target with more distinct values than this is treated as a regression target.
MAX_NUMERIC_CLASSES = 10
MAX_CLASSES = 1000


def _is_high_cardinality(values_df: DataFrame) -> bool:
    """Check whether cardinality far exceeds the class limit, approximating to avoid a shuffle."""
    (approx_distinct,) = (
        values_df.toDF("value").selectExpr("approx_count_distinct(value)").first()
    )
    return approx_distinct > 2 * MAX_NUMERIC_CLASSES


@dataclass(frozen=True)
class Target:
    """A target column and its classes in ascending order (None for regression).

    The label is the class index for classification and the target value for regression. With two
    classes, the second is the positive class unless ``multiclass`` is set.
    """

    column: str
    classes: tuple[int | float | str, ...] | None = None
    multiclass: bool = False

    @staticmethod
    def binary(column: str) -> Target:
        """Create a 0/1 target. Rows with any other value are unlabelled."""
        return Target(column, (0, 1))

    @staticmethod
    def infer(df: DataFrame, column: str, task: str | None = None) -> Target:
        """Infer the classes from ``df``, along with the task type if ``task`` is omitted."""
        require_columns(df, column)
        if task == REGRESSION:
            return Target(column)
        is_numeric = column in data_columns(df, *NUMERIC)
        non_null_df = df.filter(
            f"{numeric_sql(column) if is_numeric else quote_identifier(column)} IS NOT NULL"
        )
        values_df = non_null_df.selectExpr(
            quote_identifier(column) if is_numeric else categorical_sql(column)
        )
        if task is None and is_numeric and _is_high_cardinality(values_df):
            return Target(column)
        classes = sorted(
            row[0] for row in values_df.distinct().limit(MAX_CLASSES + 1).collect()
        )
        if task is None and is_numeric and len(classes) > MAX_NUMERIC_CLASSES:
            return Target(column)
        if len(classes) > MAX_CLASSES:
            raise ValueError(
                f"The target {column!r} has more than {MAX_CLASSES} classes."
            )
        return Target(column, tuple(classes), multiclass=task == MULTICLASS)

    @staticmethod
    def of(df: DataFrame, target: Target | str) -> Target:
        """Return ``target`` unchanged, or infer it from ``df`` if it is a column name."""
        return Target.infer(df, target) if isinstance(target, str) else target

    @property
    def is_regression(self) -> bool:
        return self.classes is None

    @property
    def is_binary(self) -> bool:
        return self.n_classes == 2 and not self.multiclass

    @property
    def n_classes(self) -> int:
        return len(self.classes or ())

    @property
    def task(self) -> str:
        return REGRESSION if self.is_regression else CLASSIFICATION

    @property
    def _class_array(self) -> str:
        return f"array({', '.join(map(literal, self.classes)) or 'string(NULL)'})"

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a valid target and add the ``LABEL`` column."""
        require_columns(df, self.column)
        if self.is_regression:
            value_expr = numeric_sql(self.column)
            return with_sql_columns(
                df.filter(f"{value_expr} IS NOT NULL"), **{LABEL: value_expr}
            )
        has_string_classes = all(isinstance(name, str) for name in self.classes)
        value_expr = (
            categorical_sql(self.column)
            if has_string_classes
            else quote_identifier(self.column)
        )
        label_expr = f"double(array_position({self._class_array}, {value_expr}) - 1)"
        return with_sql_columns(
            df.filter(is_one_of(value_expr, self.classes)), **{LABEL: label_expr}
        )

    def value_of(self, label_expr: str) -> str:
        """Return a SQL expression that decodes a label to its original target value."""
        return (
            label_expr
            if self.is_regression
            else f"{self._class_array}[int({label_expr})]"
        )
