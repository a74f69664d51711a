"""Single-pass scatter matrices (second moments) for numeric data with no missing values.

The moments are stored as the R factor of a QR decomposition, merged block by block (tall-and-skinny
QR). Accumulating the Gram matrix directly would square the condition number and lose the precision
needed to distinguish near collinearity from exact collinearity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.expressions import select
from tablewright.operators.blocks import batch_to_matrix, aggregate_blocks
from tablewright.runtime import estimate_shuffle_partitions

MAX_COLUMNS = 2000


@dataclass(frozen=True)
class ScatterMatrix:
    """Second moments stored as ``factor``, the R in the QR decomposition of ``[1, X - origin]``.

    ``origin`` is one of the input rows, so constant columns become exactly zero and large offsets
    cause no loss of precision.
    """

    n: int
    origin: np.ndarray
    factor: np.ndarray

    @staticmethod
    def empty(n_columns: int) -> ScatterMatrix:
        return ScatterMatrix(
            0, np.zeros(n_columns), np.zeros((n_columns + 1, n_columns + 1))
        )

    @staticmethod
    def of(block: np.ndarray) -> ScatterMatrix:
        if not len(block):
            return ScatterMatrix.empty(block.shape[1])
        shifted = np.column_stack([np.ones(len(block)), block - block[0]])
        return ScatterMatrix(len(block), block[0].copy(), _qr_r_factor(shifted))

    @staticmethod
    def merged(*parts: ScatterMatrix) -> ScatterMatrix:
        origin = next((part.origin for part in parts if part.n), parts[0].origin)
        stacked = np.vstack([part.about(origin) for part in parts])
        return ScatterMatrix(
            sum(part.n for part in parts), origin, _qr_r_factor(stacked)
        )

    def about(self, origin: np.ndarray | float) -> np.ndarray:
        """Return a triangular factor with the same Gram matrix as ``[1, X - origin]``."""
        shifted = self.factor.copy()
        shifted[0, 1:] += shifted[0, 0] * (self.origin - origin)
        return shifted

    @property
    def centred(self) -> np.ndarray:
        """A triangular factor with the same Gram matrix as ``X - mean``."""
        return self.factor[1:, 1:]

    @property
    def mean(self) -> np.ndarray:
        return self.origin + self.factor[0, 1:] / (self.factor[0, 0] or 1.0)

    @property
    def squares(self) -> np.ndarray:
        """Each column's sum of squared deviations from its mean."""
        return (self.centred**2).sum(axis=0)

    @property
    def is_constant(self) -> np.ndarray:
        return self.squares == 0

    def deviation(self, lost_degrees: int = 0) -> np.ndarray:
        return np.sqrt(self.squares / max(self.n - lost_degrees, 1))

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with 0 for constant columns."""
        normalised = normalise_columns(self.centred)
        return (normalised.T @ normalised).clip(-1, 1)

    def select(self, column_indices: Sequence[int]) -> ScatterMatrix:
        """Return the scatter matrix for a subset of the columns."""
        indices = np.asarray(column_indices, dtype=int)
        return ScatterMatrix(
            self.n,
            self.origin[indices],
            _qr_r_factor(self.factor[:, np.r_[0, indices + 1]]),
        )


def _qr_r_factor(matrix: np.ndarray) -> np.ndarray:
    factor = np.linalg.qr(matrix, mode="r")
    return np.pad(factor, ((0, matrix.shape[1] - len(factor)), (0, 0)))


def normalise_columns(matrix: np.ndarray) -> np.ndarray:
    """Scale every non-zero column to unit L2 norm."""
    norms = np.linalg.norm(matrix, axis=0)
    return matrix / np.where(norms > 0, norms, 1.0)


def scatter_by_fold(
    df: DataFrame,
    expressions: Sequence[str],
    fold_sql: str,
    n_folds: int,
    n_columns: int | None = None,
) -> list[ScatterMatrix]:
    """Compute a scatter matrix per fold. Pass ``n_columns`` if any expression is an array."""
    n_columns = len(expressions) if n_columns is None else n_columns
    if n_columns > MAX_COLUMNS:
        raise ValueError(
            f"{n_columns} columns exceed the {MAX_COLUMNS} that a dense matrix may have."
        )
    fold_moments = aggregate_blocks(
        df,
        [fold_sql, *expressions],
        lambda block: [
            ScatterMatrix.of(block[block[:, 0] == k, 1:]) for k in range(n_folds)
        ],
        lambda left, right: list(map(ScatterMatrix.merged, left, right)),
    )
    return fold_moments or [ScatterMatrix.empty(n_columns)] * n_folds


def compute_scatter(
    df: DataFrame, expressions: Sequence[str], n_columns: int | None = None
) -> ScatterMatrix:
    """Compute the scatter matrix of SQL expressions, which must have no missing values."""
    return scatter_by_fold(df, expressions, "0", 1, n_columns)[0]


def _iter_group_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, ScatterMatrix]]:
    """Yield the group metadata and moments for each run of rows with the same ``group``."""
    for batch in filter(len, batches):
        group_ids = batch["group"].to_numpy()
        boundaries = np.flatnonzero(group_ids[1:] != group_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries, len(group_ids)]):
            (metadata,) = batch[start : start + 1].drop_columns("values").to_pylist()
            yield metadata, ScatterMatrix.of(
                batch_to_matrix(batch[start:end].select(["values"]))
            )


def scatter_by_group(
    df: DataFrame,
    group_col: str,
    values_sql: str,
    finalise: Callable[..., dict],
    schema: str,
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per integer ``group_col`` value, built by calling ``finalise`` on its moments.

    ``values_sql`` is an array expression with a fixed length per group. Each task pre-aggregates its
    rows, so a large group is shuffled as one small matrix per partition. ``metadata_cols`` must be
    constant within a group and are passed to ``finalise`` as keyword arguments.
    """
    output_schema = StructType.fromDDL(f"{group_col} BIGINT, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for metadata, runs in groupby(_iter_group_moments(batches), itemgetter(0)):
            moments = reduce(ScatterMatrix.merged, map(itemgetter(1), runs))
            pickled = cloudpickle.dumps(
                (vars(moments), {name: metadata[name] for name in metadata_cols})
            )
            yield pa.record_batch({"group": [metadata["group"]], "moments": [pickled]})

    def finalise_group(partials: pa.Table) -> pa.Table:
        parts = [cloudpickle.loads(part.as_buffer()) for part in partials["moments"]]
        moments = reduce(
            ScatterMatrix.merged, (ScatterMatrix(**fields) for fields, _ in parts)
        )
        row = {group_col: partials["group"][0].as_py()} | finalise(
            moments, **parts[0][1]
        )
        return pa.Table.from_pylist([row], arrow_schema)

    sorted_df = select(
        df, metadata_cols, group=f"bigint({group_col})", values=values_sql
    ).sortWithinPartitions("group")
    partials_df = sorted_df.mapInArrow(reduce_partition, "group BIGINT, moments BINARY")
    # The matrices are small but compute-heavy, so repartition explicitly to prevent AQE coalescing.
    repartitioned_df = partials_df.repartition(estimate_shuffle_partitions(df), "group")
    return repartitioned_df.groupBy("group").applyInArrow(finalise_group, output_schema)
