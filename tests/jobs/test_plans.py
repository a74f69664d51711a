"""Check that job query plans contain no operators that only scale to small tables."""

import re

import pytest

from tablewright.operators.levels import describe_levels
from tablewright.queries import (
    cleaning,
    evaluation,
    leakage,
    profiling,
    splitting,
    uploads,
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job):
        job(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        cleaning.encoding_issue_report,
        evaluation.binary_metrics,
        evaluation.multiclass_metrics,
        evaluation.best_model_per_run,
        leakage.target_purity,
        leakage.category_stump_accuracy,
        profiling.identifier_columns,
        splitting.stratified_three_way_split,
        splitting.holdout_identifier_overlap,
        uploads.upload_schema_inference,
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan_of(job)
    )


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(evaluation.regression_metrics)
    assert "EqualTo(task,regression)" in plan and "probabilities" not in plan


def test_spark_job_count_does_not_grow_with_column_count(spark):
    def count_jobs(n_columns):
        df = spark.range(100).selectExpr(
            *(f"string(id % 7) AS c{i}" for i in range(n_columns))
        )
        spark.sparkContext.setJobGroup(f"width {n_columns}", "")
        describe_levels(df, df.columns)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"width {n_columns}")
        )

    assert count_jobs(40) <= count_jobs(2) + 2
