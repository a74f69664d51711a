"""Per-group logistic regression, with all groups fitted in the same Spark jobs.

Each group is split into partitions of bounded size. Its problems are first solved on the largest
partition, which completes the fit for single-partition groups. Larger groups use that as a warm
start for Newton iterations over all their partitions, with solver state stored in a table. No task
holds an entire large group, and the job count depends on the number of iterations, not of groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.expressions import aggregate, select
from tablewright.functions.schema import FEATURES, FOLD
from tablewright.models.logistic import n_outputs
from tablewright.models.newton import (
    MAX_PASSES,
    Problem,
    SolverState,
    Solution,
    merge_stats,
    advance_solver,
    compute_block_stats,
    fit_subsample,
    pending_trials,
    recentre_coefficients,
)
from tablewright.runtime import checkpoint, estimate_shuffle_partitions, union_all
from tablewright.sources.files import materialise_to_parquet

MARGINS = "__margins"

_FIT_TYPE = (
    "STRUCT<accuracy: DOUBLE, log_loss: DOUBLE, coefficients: ARRAY<ARRAY<DOUBLE>>>"
)
_STATE_SCHEMA = f"group BIGINT, state BINARY, fits ARRAY<{_FIT_TYPE}>"
_STATS_SCHEMA = "group BIGINT, part BIGINT, sums BINARY"
_FAN_IN = 256


def problem_sql(columns: str, l2: str = "1D", held_out: str = "int(NULL)") -> str:
    """Build a SQL struct for one ``Problem`` from SQL expressions for its fields."""
    return f"named_struct('columns', {columns}, 'l2', {l2}, 'held_out', {held_out})"


def margins_sql(coefficients: str, features: str) -> str:
    """Build SQL that computes one margin per row of ``coefficients`` (intercept, then slopes)."""
    terms = f"zip_with(array_prepend({features}, 1D), weights, (value, weight) -> value * weight)"
    return (
        f"transform({coefficients}, weights -> aggregate({terms}, 0D, (a, b) -> a + b))"
    )


def _margins_of_part(schema: pa.Schema, rows: pa.Table, models: pa.Table) -> pa.Table:
    if not len(rows) or not len(models):
        return schema.empty_table()
    values = rows[FEATURES].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    columns = values.reshape(len(rows), -1).T
    rows_by_model = [np.arange(len(rows))] * len(models)
    if FOLD in models.column_names:
        folds = rows[FOLD].to_numpy()
        rows_by_model = [
            np.flatnonzero(folds == fold) for fold in models[FOLD].to_pylist()
        ]
    margins = []
    for row_idx, cell in zip(rows_by_model, models["coefficients"]):
        weights = (
            cell.values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(cell), -1)
            .T
        )
        margins.append(np.zeros((len(row_idx), len(cell))) + weights[0])
        # Unlike a matrix product, this rounds identical rows identically, preserving tied scores.
        with np.errstate(all="ignore"):
            for column, slopes in zip(
                columns[:, row_idx, None], weights[1:], strict=True
            ):
                margins[-1] += column * slopes
    model_idx = np.arange(len(models)).repeat(list(map(len, rows_by_model)))
    offsets = np.r_[
        0, np.array([block.shape[1] for block in margins]).take(model_idx).cumsum()
    ]
    margin_lists = pa.ListArray.from_arrays(offsets, np.concatenate(margins, axis=None))
    tables = (
        models.drop_columns("coefficients").take(model_idx),
        rows.drop_columns(FEATURES)
        .take(np.concatenate(rows_by_model))
        .append_column(MARGINS, margin_lists),
    )
    joined = {name: table[name] for table in tables for name in table.column_names}
    return pa.table(joined, schema=schema)


def with_margins(
    df: DataFrame, group_col: str, partition_col: str, models_df: DataFrame
) -> DataFrame:
    """Join each row to every model in its group, adding the model's columns and ``MARGINS``.

    The margins match ``margins_sql`` and replace ``FEATURES`` and ``coefficients``. Models are
    replicated per partition rather than per row. A model with a ``FOLD`` scores only that fold.
    """
    keys = [group_col, partition_col]
    partition_models = select(df, keys).distinct().join(models_df, group_col)
    model_fields = models_df.drop("coefficients", *df.columns).schema
    margin_fields = StructType.fromDDL(f"{MARGINS} ARRAY<DOUBLE>")
    schema = StructType(
        [*df.drop(FEATURES).schema, *model_fields, *margin_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    cogrouped = df.groupBy(keys).cogroup(partition_models.groupBy(keys))
    return cogrouped.applyInArrow(
        lambda rows, models: _margins_of_part(arrow_schema, rows, models), schema
    )


def _map_rows(df: DataFrame, func: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply ``func`` to each row. Intended for a few large rows holding a ``block`` or solver state."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def decode_cell(name: str, cell: pa.Scalar) -> object:
        if name == "block":
            return (
                cell.values.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(cell), -1)
            )
        return (
            cloudpickle.loads(cell.as_buffer())
            if name in ("state", "sums")
            else cell.as_py()
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells in zip(*batch.columns):
                row = dict(
                    zip(batch.schema.names, map(decode_cell, batch.schema.names, cells))
                )
                with np.errstate(all="ignore"):
                    result = {"group": row["group"]} | func(row)
                yield pa.RecordBatch.from_pylist([result], arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _finalize_fits(
    problems: Sequence[Problem], solutions: Sequence[Solution], centre: np.ndarray
) -> dict:
    fits = []
    for problem, solution in zip(problems, solutions):
        fits.append({})
        if solution.coefficients is not None:
            n = solution.class_sizes.sum()
            weights = recentre_coefficients(solution.coefficients, problem, -centre)
            weights = (
                np.vstack([0 * weights, weights]) if len(weights) == 1 else weights
            )
            fits[-1].update(
                accuracy=solution.n_right / n,
                log_loss=solution.loss / n,
                coefficients=list(weights),
            )
    return {"fits": fits}


def _init_fit_state(row: dict) -> dict:
    problems = [Problem(**fields) for fields in row["problems"]]
    fraction = len(row["block"]) / row["n"]
    output_dim = n_outputs(row["n_classes"])
    centre, solutions, warm_starts = fit_subsample(
        row["block"], fraction, problems, output_dim
    )
    if fraction == 1:
        return _finalize_fits(problems, solutions, centre)
    return {
        "state": cloudpickle.dumps(
            (problems, centre, list(map(SolverState, warm_starts)))
        )
    }


def _compute_partial_stats(row: dict) -> dict:
    problems, centre, states = row["state"]
    stats = compute_block_stats(row["block"], centre, problems, pending_trials(states))
    return {"part": row["part"] % _FAN_IN, "sums": cloudpickle.dumps(stats)}


def _reduce_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = []
    for batch in batches:
        batch_stats = [cloudpickle.loads(cell.as_buffer()) for cell in batch["sums"]]
        merged = [reduce(merge_stats, merged + batch_stats)]
    yield batch[:1].drop_columns("sums").append_column(
        "sums", [cloudpickle.dumps(merged[0])]
    )


def _advance_fit_state(row: dict, is_last: bool) -> dict:
    problems, centre, states = row["state"]
    for index, stats in row["sums"].items():
        states[index] = advance_solver(problems[index], states[index], stats)
    if is_last or not pending_trials(states):
        return _finalize_fits(problems, [state.solution for state in states], centre)
    return {"state": cloudpickle.dumps((problems, centre, states))}


def fit_by_group(
    df: DataFrame,
    group_col: str,
    partition_col: str,
    values_sql: str,
    tasks_df: DataFrame,
) -> DataFrame:
    """Fit the ``problems`` of each non-empty group in ``tasks_df`` and return their ``fits``.

    ``values_sql`` evaluates to a row's ``[label, fold, *features]``, and ``tasks_df`` must also have
    ``n_classes``. Each fit has ``accuracy``, ``log_loss`` and one row of softmax ``coefficients``
    per class. These are all null if there are fewer than two classes or the fit doesn't converge;
    other fits are unaffected.
    """
    keyed_df = select(
        df,
        group=f"bigint({group_col})",
        part=f"bigint({partition_col})",
        values=values_sql,
    )
    blocks = checkpoint(
        aggregate(keyed_df, ["group", "part"], block="sort_array(collect_list(values))")
    )
    largest_partitions = aggregate(
        blocks,
        ["group"],
        n="sum(size(block))",
        part="max(struct(size(block), part)).part",
    )
    initial_tasks = select(tasks_df, ["n_classes", "problems"], group=group_col).join(
        largest_partitions, "group"
    )
    # Blocks are small but compute-heavy, so shuffle partitions must not be coalesced by size.
    initial_blocks = blocks.repartition(
        estimate_shuffle_partitions(df), "group", "part"
    ).join(initial_tasks, ["group", "part"])
    states = [
        materialise_to_parquet(
            _map_rows(initial_blocks, _init_fit_state, _STATE_SCHEMA)
        )
    ]
    while not (pending := states[-1].where("state IS NOT NULL").drop("fits")).isEmpty():
        partition_states = select(blocks, ["group", "part"]).join(pending, "group")
        if len(states) == 1:
            blocks = materialise_to_parquet(
                blocks.join(partition_states, ["group", "part"], "left_semi")
            )
        stats = _map_rows(
            blocks.join(partition_states, ["group", "part"]),
            _compute_partial_stats,
            _STATS_SCHEMA,
        )
        for keys in (["group", "part"], ["group"]):
            stats = stats.groupBy(keys).applyInArrow(_reduce_stats, _STATS_SCHEMA)
        step = partial(_advance_fit_state, is_last=len(states) == MAX_PASSES)
        states.append(
            materialise_to_parquet(
                _map_rows(pending.join(stats, "group"), step, _STATE_SCHEMA)
            )
        )
    return select(
        union_all(states).where("state IS NULL"), **{group_col: "group"}, fits="fits"
    )
