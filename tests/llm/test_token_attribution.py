import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tablewright.llm import queries
from tablewright.llm.token_attribution import (
    RULES,
    SENTENCES,
    OffsetEncoder,
    attribute_tokens,
    fields,
    sections,
)
from tablewright.llm.vocabularies import resolve_vocabulary_path
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text


@pytest.fixture(scope="module")
def encoder():
    return OffsetEncoder()


@pytest.fixture(scope="module")
def offsets():
    """Provide token character spans from an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(None, "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_attribution(
    spans: list[tuple], parts: list[str], rule: str
) -> list[tuple[int, int]]:
    intervals = list(pairwise(accumulate(map(len, parts), initial=0)))
    token_counts = [0] * len(parts)
    crossing_counts = [0] * len(parts)
    for start, end in spans:
        overlaps = [min(end, high) - max(start, low) for low, high in intervals]
        overlapping = [part for part, length in enumerate(overlaps) if length > 0]
        part_by_rule = {
            "first": overlapping[0],
            "last": overlapping[-1],
            "majority": overlaps.index(max(overlaps)),
        }
        token_counts[part_by_rule[rule]] += 1
        for part in overlapping:
            crossing_counts[part] += len(overlapping) > 1
    return list(zip(token_counts, crossing_counts))


@pytest.mark.parametrize("rule", RULES)
def test_random_splits_match_reference(cluttered, encoder, offsets, rule):
    rng = random.Random(1)
    text = "International 漢字 naïve 😀😀 <|endoftext|>  understanding.\n\nEnd"
    split_points = [
        [0, *sorted(rng.choices(range(len(text) + 1), k=k)), len(text)]
        for k in range(40)
    ]
    splits = [
        [text[start:end] for start, end in pairwise(bounds)] for bounds in split_points
    ]
    rows = [
        (n, [{"name": "p", "text": part} for part in parts])
        for n, parts in enumerate(splits)
    ]
    df = cluttered(
        "doc_id BIGINT, parts ARRAY<STRUCT<name: STRING, text: STRING>>", rows
    )
    actual = (
        attribute_tokens(df, col("parts"), encoder, rule)
        .orderBy("doc_id", "part_no")
        .collect()
    )
    expected = [
        counts
        for parts in splits
        for counts in reference_token_attribution(offsets(text), parts, rule)
    ]
    assert [(row.n_tokens, row.n_crossing) for row in actual] == expected
    assert {row.doc_tokens for row in actual} == {len(offsets(text))}


def test_null_middle_field_has_empty_span_and_no_tokens(cluttered, encoder):
    df = cluttered(
        "doc_id BIGINT, title STRING, lead STRING, body STRING",
        [(1, "Hello", None, "world")],
    )
    actual = attribute_tokens(
        df, fields(["title", "lead", "body"], " "), encoder
    ).collect()
    assert actual == [
        (1, 0, "title", 0, 6, 1, 1, 2),
        (1, 1, "lead", 6, 6, 0, 0, 2),
        (1, 2, "body", 6, 11, 1, 1, 2),
    ]


def test_handles_edge_case_rows(docs, encoder, offsets):
    rows = [(None, "a"), *enumerate([*EDGE_CASE_TEXTS, make_text(100_000, 1)])] + [
        (20, "One. Two!\nx")
    ] * 2
    actual = (
        attribute_tokens(docs(rows), sections(boundary=SENTENCES), encoder)
        .orderBy("doc_id")
        .collect()
    )
    doc_token_counts = [
        (row.doc_id, row.doc_tokens) for row in actual if row.part_no == 0
    ]
    assert doc_token_counts == [(doc_id, len(offsets(text))) for doc_id, text in rows]
    assert sorted(row.start for row in actual if row.doc_id == 20) == [
        0,
        0,
        5,
        5,
        10,
        10,
    ]
    assert attribute_tokens(docs([]), sections(), encoder).count() == 0


def test_job_paragraph_counts_sum_to_document_totals(
    spark, corpus, corpus_dir, offsets
):
    paragraphs_by_doc = (
        queries.paragraph_token_counts(spark, corpus_dir)
        .toArrow()
        .to_pandas()
        .groupby("doc_id")
    )
    texts = corpus("documents").set_index("doc_id").text
    assert (
        paragraphs_by_doc.n_tokens.sum().to_dict()
        == texts.map(offsets).map(len).to_dict()
    )
    assert paragraphs_by_doc.end.max().to_dict() == texts.map(len).to_dict()
