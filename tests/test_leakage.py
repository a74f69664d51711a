import numpy as np
import pandas as pd
import pytest

from tablewright.functions.schema import MissingColumnError
from tablewright.operators import leakage
from tablewright.operators.leakage import (
    LeakageThresholds,
    audit_leakage,
    drop_flagged_columns,
)
from tablewright.operators.target import Target


def group_checks_by_column(flags):
    checks_by_column = {}
    for flag in flags:
        checks_by_column.setdefault(flag.column_name, set()).add(flag.check_name)
    return checks_by_column


def test_flags_binary_target_copies_despite_degenerate_columns(spark):
    rng = np.random.default_rng(123)
    label = rng.integers(0, 2, 1000)
    pdf = pd.DataFrame(
        {
            "label": label,
            "noise": rng.normal(size=1000),
            "inverse": 1 - label,
            "word": np.where(label == 1, "bad", None),
            "kind": rng.choice(["a", "b", None], 1000),
            "overflowing": rng.normal(size=1000) * 1e300,
            "empty": np.nan,
        }
    )
    assert group_checks_by_column(
        audit_leakage(spark.createDataFrame(pdf), "label")
    ) == {
        "inverse": {"purity", "point_biserial", "accuracy"},
        "word": {"purity", "mutual_info", "accuracy"},
    }


def test_flags_category_that_identifies_one_of_three_classes(spark):
    rng = np.random.default_rng(42)
    classes = rng.choice(["A", "B", "C"], 500, p=[0.5, 0.3, 0.2])
    marker = np.where(classes == "A", "special", rng.choice(["u", "v", "w"], 500))
    pdf = pd.DataFrame({"y": classes, "marker": marker, "noise": rng.normal(size=500)})
    flags = audit_leakage(
        spark.createDataFrame(pdf), "y", limits=LeakageThresholds(10, purity=0.9)
    )
    assert group_checks_by_column(flags) == {"marker": {"purity", "mutual_info"}}
    assert flags[0] == ("marker", "purity", 1.0, "A")


def test_flags_only_near_deterministic_regressors(spark):
    x, feature_noise, target_noise = np.random.default_rng(1).normal(size=(3, 300))
    pdf = pd.DataFrame(
        {
            "weak": x + 10 * feature_noise,
            "strong": 10 * x,
            "y": 10 * x + target_noise / 10,
        }
    )
    assert group_checks_by_column(audit_leakage(spark.createDataFrame(pdf), "y")) == {
        "strong": {"r2"}
    }


def test_dropping_by_name_is_optional_and_preserves_target(frame):
    df = frame(
        "Finalist INT, unpaid_total INT, ok INT, label INT",
        [(1, 1, 1, 0), (1, 1, 1, 1)],
    )
    flags = audit_leakage(df, "label")
    assert drop_flagged_columns(df, flags).columns == ["ok", "label"]
    assert drop_flagged_columns(df, flags, by_name=False).columns == df.columns


def test_best_stump_split_can_exclude_most_frequent_class(frame):
    counts = {
        ("x", "a"): 4,
        ("x", "b"): 5,
        ("y", "a"): 4,
        ("y", "c"): 5,
        (None, "a"): 1,
    }
    counts |= {(None, "b"): 1, ("z", "d"): 1}
    df = frame(
        "value STRING, y STRING", [pair for pair, n in counts.items() for _ in range(n)]
    )
    target = Target.infer(df, "y")
    (actual,) = leakage.stump_accuracies(target.labelled(df), ["value"], 4).collect()
    assert actual[1:] == pytest.approx((9 / 21, 11 / 21, 12 / 21))


def test_infers_task_type_from_target_values(spark):
    df = spark.range(2000).selectExpr(
        "id % 10 AS ten", "id % 11 AS more", "string(id) AS text"
    )
    assert Target.infer(df, "ten").classes == tuple(range(10))
    assert Target.infer(df, "more").is_regression
    with pytest.raises(ValueError, match="classes"):
        Target.infer(df, "text")
    with pytest.raises(MissingColumnError):
        Target.infer(df, "absent")


def test_flags_numeric_column_that_separates_three_classes(spark):
    df = spark.range(600).selectExpr(
        "string(id % 3) AS y", "id % 3 * 9 + sin(id) AS leak", "cos(id) AS noise"
    )
    assert group_checks_by_column(audit_leakage(df, "y")) == {"leak": {"accuracy"}}


def test_value_leakage_audit_supports_high_cardinality_targets(spark):
    df = spark.range(3000).selectExpr(
        "string(least(id, 2500)) AS y", "id >= 2500 AS marker"
    )
    purity, mutual_info = leakage.audit_value_leakage(df, "y")
    assert purity == ("marker", "purity", 1.0, "2500")
    assert mutual_info.score == pytest.approx(np.log(6) / 6 + np.log(6 / 5) * 5 / 6)
