"""Batch version of ``examine``: type inference, imputation and leakage checks for all uploads.

Applies the same rules as for a single CSV table, with ``upload_id`` added to every grouping key.
Cost therefore depends on the total number of lines, not on how they are split across files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.expressions import (
    aggregate,
    with_sql_columns,
    finite_or_null,
    is_one_of,
    over,
    select,
)
from tablewright.functions.parsing import BOOLEAN_PATTERN, contains, matches
from tablewright.functions.schema import FEATURES, LABEL
from tablewright.models.grouped import fit_by_group, problem_sql
from tablewright.models.preparation import PreprocessingConfig
from tablewright.operators import encoding, leakage, repair
from tablewright.operators.cells import VALUE_COLUMNS
from tablewright.operators.leakage import LeakageThresholds
from tablewright.operators.profile import (
    DISTINCT_WITH_MISSING,
    LOOKS_LIKE_IDENTIFIER,
    skewness_from_counts,
    summarise_counts,
)
from tablewright.operators.quantiles import medians_by_group
from tablewright.operators.target import (
    CLASSIFICATION,
    MAX_CLASSES,
    MAX_NUMERIC_CLASSES,
    REGRESSION,
)
from tablewright.plans.examination import CATEGORICAL, DATE, IDENTIFIER, NUMERIC
from tablewright.runtime import checkpoint
from tablewright.sources import uploads as files
from tablewright.sources.uploads import (
    FIELD_KEY,
    SLICE_KEY,
    UPLOAD_KEY,
    join_upload_metadata,
)

IS_REGRESSION = f"task = '{REGRESSION}'"

# Per-column fields included in the report. ``support`` is the number of rows per distinct value:
# when it is low, any categorical column can appear to predict the target.
REPORTED_COLUMNS = """transform(columns, c -> struct(
    c.field_no, c.name, c.kind, c.conversion, c.n_missing, c.n_distinct,
    IF(c.n_missing > 0, c.median, NULL) AS fill_number,
    IF(c.n_missing > 0, c.mode, NULL) AS fill_text,
    c.leaks, c.purity, c.mutual_info, c.accuracy, c.r, c.support))"""

_PREPROCESSING_CONFIG = PreprocessingConfig()
_NON_EMPTY_FEATURES = "filter(features, c -> c.n_distinct > 0)"
_HASHED_FEATURES = "filter(features, c -> c.mode IS NOT NULL AND c.levels IS NULL)"

_BOOLEAN_RULE = repair.ConversionRule(
    "boolean", f"bool_and({matches('trim(text)', BOOLEAN_PATTERN)})"
)
_CONVERSION_RULES = (repair.ALL_NUMBERS_RULE, _BOOLEAN_RULE, *repair.DIAGNOSIS_RULES)
_IS_NUMBER = f"coalesce({is_one_of('conversion', repair.NUMBER_PARSERS)}, false)"

# Parse ``text`` into a cell struct according to its ``conversion``. Plain numbers keep their raw
# text only if casting to double would lose precision; repaired numbers always keep it.
_PARSE_NUMBER_CASES = " ".join(
    f"WHEN '{name}' THEN {parser('text')}"
    for name, parser in repair.NUMBER_PARSERS.items()
)
_PARSE_CELL_SQL = f"""transform(array(CASE conversion {_PARSE_NUMBER_CASES} END), x -> named_struct(
    'number', {finite_or_null("x")} + 0D,
    'text', CASE conversion WHEN 'boolean' THEN lower(trim(text))
        WHEN 'number' THEN IF(abs(x) >= {2**53} AND {matches("trim(text)", "[-+]?[0-9]+")},
            trim(text), NULL)
        ELSE text END))[0]"""


class ParsedUploads(NamedTuple):
    """``verdicts`` holds each upload's ``task``, or the ``reason`` it cannot be modelled.
    ``records`` holds the rows with a non-null ``target``, with one ``texts`` entry per column.
    """

    verdicts: DataFrame
    records: DataFrame


def parse_uploads(uploads_df: DataFrame, upload_lines_df: DataFrame) -> ParsedUploads:
    lines_df = checkpoint(files.parse_lines(upload_lines_df))
    file_checks_df = checkpoint(files.validate(uploads_df, lines_df))
    target_index_expr = "int(array_position(header, target_column) - 1)"
    accepted_df = select(
        file_checks_df.filter("reason IS NULL"), UPLOAD_KEY, target_no=target_index_expr
    )
    data_df = with_sql_columns(
        join_upload_metadata(lines_df.filter("NOT is_header"), accepted_df),
        texts=files.VALUES_EXPR,
    )
    data_df = with_sql_columns(data_df, text="texts[target_no]", n="1L")
    parsed_df = join_upload_metadata(
        data_df, repair.choose_conversions(data_df, _CONVERSION_RULES, UPLOAD_KEY)
    )
    parsed_df = select(
        parsed_df,
        [*SLICE_KEY, "line_no", "target_no", "texts"],
        actual="text",
        target=_PARSE_CELL_SQL,
    )
    records_df = checkpoint(parsed_df).filter(
        "target.number IS NOT NULL OR target.text IS NOT NULL"
    )

    is_continuous = f"count(target.number) > {MAX_NUMERIC_CLASSES}"
    target_stats_df = aggregate(
        aggregate(records_df, [*UPLOAD_KEY, "target"], n="count(*)"),
        UPLOAD_KEY,
        n_values="count(*)",
        n_present="sum(n)",
        task=f"IF({is_continuous}, '{REGRESSION}', '{CLASSIFICATION}')",
    )
    reason_expr = f"""CASE WHEN reason IS NOT NULL THEN reason
        WHEN n_values IS NULL THEN 'No line has a target.'
        WHEN n_values < 2 THEN 'The target never varies.'
        WHEN n_values > {MAX_CLASSES} AND NOT {IS_REGRESSION}
        THEN 'The target has more than {MAX_CLASSES} classes.' END"""
    validation_df = select(
        file_checks_df.join(target_stats_df, UPLOAD_KEY, "left"),
        [*UPLOAD_KEY, "status", "target_column", "task", "n_present"],
        reason=reason_expr,
        names=files.column_names("header"),
    )
    return ParsedUploads(checkpoint(validation_df), records_df)


def infer_upload_schemas(records_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Infer the column ``conversions`` and sorted target ``classes`` for each valid upload.

    Classes use parsed values, so '1' equals '1.0'. A class's ``name`` is its most common raw text.
    """
    valid_uploads_df = select(
        validation_df.filter("reason IS NULL"), [*UPLOAD_KEY, "task", "names"]
    )
    raw_values_df = records_df.selectExpr(
        *UPLOAD_KEY, "1L AS n", "posexplode(texts) AS (field_no, text)"
    )
    conversions_df = aggregate(
        repair.choose_conversions(raw_values_df, _CONVERSION_RULES, FIELD_KEY),
        UPLOAD_KEY,
        conversions="sort_array(collect_list(struct(field_no, conversion))).conversion",
    )
    classification_df = join_upload_metadata(
        records_df, valid_uploads_df.filter(f"NOT {IS_REGRESSION}")
    )
    raw_label_counts_df = aggregate(
        classification_df, [*UPLOAD_KEY, "target", "actual"], n="count(*)"
    )
    class_names_df = aggregate(
        raw_label_counts_df,
        [*UPLOAD_KEY, "target"],
        name="min(struct(-n, actual)).actual",
        n="sum(n)",
    )
    classes_df = aggregate(
        class_names_df,
        UPLOAD_KEY,
        classes="sort_array(collect_list(struct(target, name, n)))",
    )
    schemas_df = valid_uploads_df.join(conversions_df, UPLOAD_KEY).join(
        classes_df, UPLOAD_KEY, "left"
    )
    return checkpoint(
        with_sql_columns(schemas_df, n_classes="coalesce(array_size(classes), 0)")
    )


def with_parsed_cells(records_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Replace ``texts`` with parsed ``cells`` and add ``LABEL`` (-1 for an unknown class)."""
    metadata_df = select(
        schemas_df, [*UPLOAD_KEY, "conversions", "n_classes"], values="classes.target"
    )
    labelled_df = with_sql_columns(
        join_upload_metadata(records_df, metadata_df).filter(
            "n_classes > 0 OR target.number IS NOT NULL"
        ),
        cells=f"zip_with(conversions, texts, (conversion, text) -> {_PARSE_CELL_SQL})",
        **{
            LABEL: "IF(n_classes = 0, target.number, array_position(values, target) - 1)"
        },
    )
    return labelled_df.drop("conversions", "values", "texts", "target")


def _compute_value_stats(
    labelled_df: DataFrame, schemas_df: DataFrame, thresholds: LeakageThresholds
) -> DataFrame:
    """Return one row of statistics per feature column, derived from its value counts by class."""
    with_conversions_df = join_upload_metadata(
        labelled_df, select(schemas_df, [*UPLOAD_KEY, "conversions"])
    )
    exploded_df = with_conversions_df.selectExpr(
        "*", "posexplode(cells) AS (field_no, cell)"
    )
    feature_cells_df = with_sql_columns(
        exploded_df.filter("field_no <> target_no"), conversion="conversions[field_no]"
    )
    # For repaired columns, check purity on both the parsed numbers and the raw text.
    is_repaired = f"{_IS_NUMBER} AND conversion <> 'number'"
    group_keys = [*FIELD_KEY, "n_classes", "conversion"]
    values_df = select(
        with_sql_columns(
            feature_cells_df,
            as_stored=f"explode(array_distinct(array(false, {is_repaired})))",
        ),
        [*group_keys, "as_stored"],
        number="IF(as_stored, NULL, cell.number)",
        text=f"IF({is_repaired} AND NOT as_stored, NULL, cell.text)",
        **{LABEL: f"IF(n_classes > 0, {LABEL}, 0)"},
    )
    class_counts_df = aggregate(
        values_df, [*group_keys, "as_stored", *VALUE_COLUMNS, LABEL], n="count(*)"
    )
    value_counts_df = checkpoint(
        leakage.aggregate_class_counts(class_counts_df, [*group_keys, "as_stored"])
    )
    parsed_counts_df = value_counts_df.filter("NOT as_stored")
    text_counts_df = parsed_counts_df.filter(f"text IS NOT NULL AND NOT {_IS_NUMBER}")
    # Spark applies the top-N limit within each task before shuffling for this window.
    ranked_df = with_sql_columns(
        text_counts_df, place=f"row_number() {over(FIELD_KEY, 'n DESC, text')}"
    )
    levels_df = aggregate(
        ranked_df.filter(f"place <= {_PREPROCESSING_CONFIG.max_levels}"),
        FIELD_KEY,
        mode="min_by(text, place)",
        levels="sort_array(collect_list(text))",
    )
    leakage_stats_df = leakage.compute_purity_and_information(
        value_counts_df, "n_classes = 2", thresholds.min_count, FIELD_KEY
    )
    stats_df = (
        with_sql_columns(
            summarise_counts(parsed_counts_df, group_keys), is_number=_IS_NUMBER
        )
        .join(
            select(
                leakage_stats_df,
                [*FIELD_KEY, "purity", "entropy_left", "lookup_accuracy"],
            ),
            FIELD_KEY,
        )
        .join(skewness_from_counts(parsed_counts_df, FIELD_KEY), FIELD_KEY)
        .join(medians_by_group(parsed_counts_df, FIELD_KEY), FIELD_KEY, "left")
        .join(levels_df, FIELD_KEY, "left")
        .join(
            leakage.label_entropy(labelled_df.filter("n_classes > 0"), UPLOAD_KEY),
            UPLOAD_KEY,
            "left",
        )
        .join(select(schemas_df, [*UPLOAD_KEY, "names"]), UPLOAD_KEY)
    )
    kind_expr = f"""CASE WHEN {is_one_of("conversion", repair.DATE_PARSERS)} THEN '{DATE}'
        WHEN {LOOKS_LIKE_IDENTIFIER} THEN '{IDENTIFIER}'
        WHEN is_number THEN '{NUMERIC}' ELSE '{CATEGORICAL}' END"""
    needs_categorical_checks = (
        f"kind = '{CATEGORICAL}' AND n_distinct > 0 AND n_classes > 0"
    )
    return select(
        with_sql_columns(stats_df, kind=kind_expr),
        [*group_keys, "kind", "n_missing", "n_distinct"],
        name="names[field_no]",
        median=f"IF(kind = '{NUMERIC}', median, NULL)",
        fill=f"IF(kind = '{NUMERIC}', median, mean)",
        mode=f"IF(kind = '{CATEGORICAL}', mode, NULL)",
        levels=f"IF({DISTINCT_WITH_MISSING} <= {_PREPROCESSING_CONFIG.max_levels}, levels, NULL)",
        purity="IF(n_classes > 0, purity, NULL)",
        mutual_info=f"IF({needs_categorical_checks}, {leakage.mutual_info('entropy')}, NULL)",
        lookup_accuracy=f"IF({needs_categorical_checks} AND n_classes = 2, lookup_accuracy, NULL)",
        support=f"n_rows / {DISTINCT_WITH_MISSING}",
    )


def _compute_numeric_stats(
    labelled_df: DataFrame, value_stats_df: DataFrame
) -> DataFrame:
    """Compute the mean, standard deviation, target correlation ``r`` and univariate model accuracy
    for each imputed numeric column."""
    fill_values_df = aggregate(
        value_stats_df.filter("fill IS NOT NULL"),
        [*UPLOAD_KEY, "n_classes"],
        numbers="sort_array(collect_list(struct(field_no, fill)))",
    )
    imputed_df = with_sql_columns(
        join_upload_metadata(labelled_df, fill_values_df.drop("n_classes")),
        x="transform(numbers, c -> coalesce(cells[c.field_no].number, c.fill))",
    )
    moments_df = aggregate(
        imputed_df.selectExpr(
            *UPLOAD_KEY,
            LABEL,
            "inline(arrays_zip(numbers.field_no, x)) AS (field_no, number)",
        ),
        FIELD_KEY,
        r=leakage.MEAN_IMPUTED_CORRELATION,
        mean="avg(number)",
        deviation="IF(min(number) < max(number), stddev_pop(number), 0)",
    )
    univariate_problems_expr = (
        f"transform(numbers, (c, position) -> {problem_sql('array(position)')})"
    )
    tasks_df = with_sql_columns(
        fill_values_df.filter("n_classes > 1"), problems=univariate_problems_expr
    )
    fits_df = fit_by_group(
        imputed_df.filter("n_classes > 1"),
        *SLICE_KEY,
        f"array({LABEL}, 0D) || x",
        tasks_df,
    )
    accuracies_df = fits_df.join(fill_values_df, UPLOAD_KEY).selectExpr(
        *UPLOAD_KEY,
        "inline(arrays_zip(numbers.field_no, fits.accuracy)) AS (field_no, fit_accuracy)",
    )
    return moments_df.join(accuracies_df, FIELD_KEY, "left")


def profile_uploads(
    labelled_df: DataFrame, schemas_df: DataFrame, thresholds: LeakageThresholds
) -> DataFrame:
    """Extend ``schemas_df`` with each upload's ``n_labelled`` count, profiled ``columns``, usable
    ``features``, ``hash_width`` and ``sources`` (the source column of each encoded feature).
    """
    value_stats_df = checkpoint(
        _compute_value_stats(labelled_df, schemas_df, thresholds)
    )
    column_stats_df = with_sql_columns(
        value_stats_df.join(
            _compute_numeric_stats(labelled_df, value_stats_df), FIELD_KEY, "left"
        ),
        accuracy="coalesce(lookup_accuracy, fit_accuracy)",
    )
    leakage_checks = {
        "purity": f"purity >= {thresholds.purity}",
        "mutual_info": f"mutual_info > {thresholds.mutual_info}",
        "point_biserial": f"n_classes = 2 AND abs(r) > {thresholds.correlation}",
        "accuracy": f"accuracy >= {thresholds.accuracy}",
        "r2": f"n_classes = 0 AND r * r > {thresholds.r2}",
        leakage.NAME_CHECK: contains("lower(name)", "|".join(leakage.SUSPICIOUS_WORDS)),
    }
    flags_expr = ", ".join(
        f"IF({condition}, '{check}', NULL)"
        for check, condition in leakage_checks.items()
    )
    column_profile_expr = """struct(field_no, name, kind, conversion, n_missing, n_distinct, median, mode,
        levels, mean, deviation, leaks, purity, mutual_info, accuracy, r, support)"""
    column_profiles_df = aggregate(
        with_sql_columns(column_stats_df, leaks=f"array_compact(array({flags_expr}))"),
        UPLOAD_KEY,
        columns=f"sort_array(collect_list({column_profile_expr}))",
    )
    is_usable_feature = (
        f"c.kind IN ('{NUMERIC}', '{CATEGORICAL}') AND size(c.leaks) = 0"
    )
    profiles_df = with_sql_columns(
        schemas_df.join(
            aggregate(labelled_df, UPLOAD_KEY, n_labelled="count(*)"), UPLOAD_KEY
        ).join(column_profiles_df, UPLOAD_KEY, "left"),
        features=f"filter(coalesce(columns, array()), c -> {is_usable_feature})",
    )
    n_hashed_expr = f"aggregate({_HASHED_FEATURES}, 0L, (n, c) -> n + c.n_distinct + int(c.n_missing > 0))"
    hash_width_expr = encoding.hash_width_sql(
        n_hashed_expr, *_PREPROCESSING_CONFIG.hash_widths
    )
    encoded_width_expr = "coalesce(array_size(c.levels) - 1, int(c.median IS NOT NULL)) + int(c.n_missing > 0)"
    unhashed_sources_expr = f"flatten(transform({_NON_EMPTY_FEATURES}, c -> array_repeat(c.field_no, {encoded_width_expr})))"
    with_hash_width_df = with_sql_columns(
        profiles_df,
        hash_width=f"IF(size({_HASHED_FEATURES}) > 0, {hash_width_expr}, 0)",
    )
    return checkpoint(
        with_sql_columns(
            with_hash_width_df,
            sources=f"{unhashed_sources_expr} || array_repeat(-1, hash_width)",
        )
    )


def with_encoded_features(
    df: DataFrame, profiles_df: DataFrame, standardise: bool
) -> DataFrame:
    """Replace ``cells`` with ``FEATURES``, matching the default ``PreprocessingConfig`` applied to
    each upload individually."""
    cell_expr = "cells[c.field_no]"
    number_expr = f"coalesce({cell_expr}.number, c.median)"
    text_expr = f"coalesce({cell_expr}.text, c.mode)"
    if standardise:
        number_expr = f"coalesce({finite_or_null(f'try_divide({number_expr} - c.mean, c.deviation)')}, 0D)"
    is_missing = (
        f"IF(c.median IS NULL, {cell_expr}.text IS NULL, {cell_expr}.number IS NULL)"
    )
    level_expr = f"int(array_position(c.levels, {text_expr}))"
    encoded_expr = f"""CASE WHEN c.median IS NOT NULL THEN array({number_expr})
        WHEN c.levels IS NULL THEN array()
        WHEN {level_expr} > 1 THEN array_insert(array_repeat(0D, size(c.levels) - 2), {level_expr} - 1, 1D)
        ELSE array_repeat(0D, size(c.levels) - 1) END"""
    with_indicator_expr = f"IF(c.n_missing > 0, array_append({encoded_expr}, double({is_missing})), {encoded_expr})"
    required_fields = (
        "c.field_no, c.median, c.mode, c.levels, c.mean, c.deviation, c.n_missing"
    )
    encoding_params_df = select(
        profiles_df,
        [*UPLOAD_KEY, "hash_width"],
        present=f"transform({_NON_EMPTY_FEATURES}, c -> struct({required_fields}))",
        hashed=f"transform({_HASHED_FEATURES}, c -> struct(c.field_no, c.name, c.mode))",
    )
    buckets_expr = f"transform(hashed, c -> {encoding.signed_bucket_sql('c.name', text_expr, 'hash_width')})"
    hashed_vector_expr = f"""aggregate({buckets_expr}, array_repeat(0D, hash_width), (totals, b) -> concat(
        slice(totals, 1, abs(b) - 1),
        array(totals[abs(b) - 1] + sign(b)),
        slice(totals, abs(b) + 1, hash_width)))"""
    features_expr = f"flatten(array_append(transform(present, c -> {with_indicator_expr}), {hashed_vector_expr}))"
    encoded_df = with_sql_columns(
        join_upload_metadata(df, encoding_params_df), **{FEATURES: features_expr}
    )
    return encoded_df.drop("cells", "present", "hashed", "hash_width")
