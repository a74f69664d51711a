import math

import numpy as np
import pandas as pd

from tablewright.functions.schema import ROW_INDEX
from tablewright.queries import splitting


def build_loan_groupings(loans):
    """Return the grouping keys used to check a random sample of loans for bias."""
    by_id, by_time = (
        pd.qcut(loans[c].rank(method="first"), 5) for c in ("loan_id", "issued_at")
    )
    return [
        by_id,
        by_time,
        loans.loan_id % 10,
        loans.broker_code == "WEB-DIRECT",
        loans.defaulted,
    ]


def test_attach_row_index_writes_all_rows_and_columns(run, table, tmp_path):
    run(splitting.attach_row_index, tmp_path)
    written = pd.read_parquet(tmp_path / "loans.parquet")
    assert list(written) == [*table("loans"), ROW_INDEX]
    assert sorted(written[ROW_INDEX]) == list(range(len(table("loans"))))


def test_holdout_is_exact_ten_percent_random_sample(run, table, tmp_path):
    loans = table("loans")
    split = run(splitting.holdout_split, tmp_path).merge(
        loans.drop_duplicates("loan_id")
    )
    is_holdout = split.data_split == "holdout"
    assert len(split) == loans.loan_id.nunique() and is_holdout.sum() == math.ceil(
        len(split) / 10
    )
    for grouping in build_loan_groupings(split):
        groups = is_holdout.groupby(grouping, observed=True)
        assert (
            (groups.sum() - groups.size() / 10).abs() <= 2 * np.sqrt(groups.size())
        ).all()
    work, holdout = (
        pd.read_parquet(tmp_path / f"{name}.parquet") for name in ("work", "holdout")
    )
    assert set(holdout.loan_id) == set(split.loan_id[is_holdout])
    assert set(work.loan_id) == set(split.loan_id[~is_holdout]) and len(work) + len(
        holdout
    ) == len(loans)


def test_three_way_split_is_stratified_with_balanced_folds(run, table):
    split = run(splitting.stratified_three_way_split)
    resolved = table("dunning_cases").dropna(subset="resolution")
    assert sorted(split.case_id) == sorted(resolved.case_id)
    assert (split.fold.notna() == (split.data_split == "train")).all()
    for _, cases in split.groupby("resolution"):
        n_test, n_validation = (
            (cases.data_split == name).sum() for name in ("test", "validation")
        )
        assert abs(n_test - len(cases) / 5) <= 1
        assert abs(n_validation - (len(cases) - n_test) / 10) <= 1
        assert np.ptp([(cases.fold == fold).sum() for fold in range(5)]) <= 1


def test_sample_is_uniform_over_distinct_loans(run, table):
    loans = table("loans").drop_duplicates("loan_id")
    sample = run(splitting.profile_sample)
    assert len(sample.merge(loans)) == sample.loan_id.nunique() == min(5000, len(loans))
    is_sampled = loans.loan_id.isin(sample.loan_id)
    for grouping in build_loan_groupings(loans):
        groups = is_sampled.groupby(grouping, observed=True)
        assert (
            (groups.sum() / len(sample) - groups.size() / len(loans)).abs() <= 0.03
        ).all()
