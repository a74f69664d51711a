"""Write the data for residual diagnostic charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.functions.expressions import select
from tablewright.functions.schema import LABEL, PREDICTION, RESIDUAL
from tablewright.operators.residuals import (
    histogram,
    with_bins,
    with_leverage,
    with_normal_quantiles,
)
from tablewright.plans.diagnosis import Diagnosis
from tablewright.sources.outputs import OutputWriter


def write_charts(
    diagnosis: Diagnosis, writer: OutputWriter, key_columns: Sequence[str] = ()
) -> DataFrame | None:
    """Write ``chart_points`` (one row per training row) and ``chart_histogram``.

    For regression, the points support residuals-vs-fitted, normal Q-Q and residuals-vs-leverage
    plots. For binary targets, they are Pearson residuals against predicted probabilities, and the
    histogram uses the residuals' signed square roots. Multiclass targets have no charts.
    """
    residuals_df = diagnosis.baseline.residuals
    if residuals_df is None:
        return None
    chart_columns = {"actual": LABEL, "fitted": PREDICTION, "residual": RESIDUAL}
    if diagnosis.examination.target.is_regression:
        residuals_df = with_normal_quantiles(
            with_bins(with_leverage(residuals_df))[0], key_columns
        )
        chart_columns |= {
            name: name
            for name in ("leverage", "normal_quantile", "line_value", "bin_no")
        }
    else:
        chart_columns["root_residual"] = f"sign({RESIDUAL}) * sqrt(abs({RESIDUAL}))"
    points_df = writer.table(
        "chart_points", select(residuals_df, key_columns, **chart_columns)
    )
    histogram_column = (
        "root_residual" if "root_residual" in chart_columns else "residual"
    )
    writer.table("chart_histogram", histogram(points_df, histogram_column))
    return points_df
