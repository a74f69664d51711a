import random
import re
from itertools import combinations

import pytest

from tablewright.llm import decontamination, queries
from tablewright.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_words, make_text, make_words

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def find_contaminated_positions(
    doc: list[str], item: list[str], rule: OverlapRule
) -> set[int]:
    if len(item) < rule.min_words:
        return set()
    width = min(rule.window, len(item))
    max_substitutions = rule.substitutions if width == rule.window else 0
    return {
        doc_start + offset
        for doc_start in range(len(doc) - width + 1)
        for item_start in range(len(item) - width + 1)
        if sum(
            a != b
            for a, b in zip(doc[doc_start : doc_start + width], item[item_start:])
        )
        <= max_substitutions
        for offset in range(width)
    }


def test_matches_any_two_substitutions_but_not_three(docs, frame):
    item = make_words(13, seed=1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            doc_id,
            f"{make_text(doc_id % 4, 9)} {replace_words(item, positions, doc_id)} {make_text(doc_id % 3, 8)}",
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    overlaps = find_overlaps(
        docs(rows), frame(ITEMS_SCHEMA, [(7, " ".join(item))])
    ).collect()
    assert {row.doc_id for row in overlaps} == {
        i for i, positions in enumerate(substitutions) if len(positions) == 2
    }
    assert {(row.item_id, row.n_words) for row in overlaps} == {(7, 13)}


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    docs, frame, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng, rule = random.Random(3), OverlapRule()
    texts = [rng.choices(["ba", "do"], k=rng.randint(0, 50)) for _ in range(40)]
    items = [rng.choices(["ba", "do"], k=length) for length in (5, 8, 10, 13, 14, 25)]
    overlaps_df = find_overlaps(
        docs(enumerate(map(" ".join, texts))),
        frame(ITEMS_SCHEMA, enumerate(map(" ".join, items))),
    )
    expected = {
        (doc_id, item_id): positions
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (positions := find_contaminated_positions(text, item, rule))
    }
    assert len(expected) > 30 and expected == {
        (row.doc_id, row.item_id): {pos for span in row.spans for pos in range(*span)}
        for row in overlaps_df.collect()
    }


def test_handles_edge_case_documents_and_benchmark_items(docs, cluttered):
    item = make_words(20, seed=2, letters="abcdéñ")
    upper_text = ",\n“".join(item).upper()
    long_text = f"{make_text(120_000, 5)} {upper_text}"
    docs_df = docs(
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, upper_text),
            (20, upper_text),
            (None, upper_text),
            (21, long_text),
        ]
    )
    items = [
        (4, " ".join(item)),
        (3, " ".join(item)),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    overlaps_df = find_overlaps(docs_df, cluttered(ITEMS_SCHEMA, items))
    flags = flag_contaminated(docs_df, overlaps_df).collect()
    assert len(flags) == len(EDGE_CASE_TEXTS) + 4
    assert sorted(tuple(row) for row in flags if row.contaminated) == [
        (doc_id, True, [3], 20) for doc_id in (20, 20, 21)
    ]
    clean_df = drop_contaminated(docs_df, overlaps_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(
        EDGE_CASE_TEXTS
    )


def test_empty_tables(docs, frame):
    assert (
        find_overlaps(docs([]), frame(ITEMS_SCHEMA, [(1, make_text(20, 1))])).count()
        == 0
    )
    assert (
        find_overlaps(docs([(1, make_text(20, 1))]), frame(ITEMS_SCHEMA, [])).count()
        == 0
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus, corpus_dir
):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalise_text(text) for text in corpus("benchmark").text]
    texts = corpus("documents").set_index("doc_id").text.map(normalise_text)
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flags = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert len(flags) == len(texts) and expected_ids
    assert {row.doc_id for row in flags if row.contaminated} == expected_ids
