import random
import re

import pytest

from tablewright.llm import queries
from tablewright.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    deduplicate_sentences,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text, make_words

SENTENCE_PATTERN = re.compile(rb"""(?=\S).*?(?:[.!?]["')\]]?(?:\s+|\Z)|\n\s*|\Z)""")


def reference_sentence_dedup(texts: list[str], rule: SpanRule) -> list[str]:
    """Deduplicate texts in order, removing sentence spans and word windows already seen."""

    def is_valid_span(candidate: list[tuple]) -> bool:
        n_words = sum(map(len, candidate))
        return n_words >= rule.enough_words or (
            len(candidate) >= rule.sentences and n_words >= rule.min_words
        )

    seen_spans = set()
    seen_windows = set()
    results = []
    for data in map(str.encode, texts):
        sentences = SENTENCE_PATTERN.findall(data)
        tokenized = [tuple(sentence.lower().split()) for sentence in sentences]
        spans, duplicate_indices, n_sentences = set(), set(), len(sentences)
        for i in range(n_sentences + 1):
            forward_spans = ((i, end) for end in range(i + 1, n_sentences + 1))
            backward_spans = ((start, i) for start in reversed(range(i)))
            for candidates in (forward_spans, backward_spans):
                spans.add(
                    next(
                        (
                            span
                            for span in candidates
                            if is_valid_span(tokenized[slice(*span)])
                        ),
                        None,
                    )
                )
        for start, end in sorted(spans - {None}):
            if (span_key := tuple(tokenized[start:end])) in seen_spans:
                duplicate_indices.update(range(start, end))
            seen_spans.add(span_key)
        drop_mask = [
            i in duplicate_indices
            for i, sentence in enumerate(tokenized)
            for _ in sentence
        ]
        lowercase_words = data.lower().split()
        window_size = rule.passage_words
        for i in range(len(lowercase_words) - window_size + 1):
            if (
                window := b" ".join(lowercase_words[i : i + window_size])
            ) in seen_windows:
                drop_mask[i : i + window_size] = [True] * window_size
            seen_windows.add(window)
        raw_words = re.findall(rb"\S+\s*", data)
        retained = b"".join(
            word for word, drop in zip(raw_words, drop_mask, strict=True) if not drop
        )
        results.append((data[: len(data) - len(data.lstrip())] + retained).decode())
    return results


def make_passage(seed: int, sentences: int = 4, length: int = 8) -> str:
    return " ".join(
        make_text(length, 100 * seed + i).capitalize() + "." for i in range(sentences)
    )


def test_removes_only_later_occurrences_of_spans_meeting_min_length(docs):
    shared = make_passage(1)
    long_sentence = make_text(45, 2)
    short_sentences = "Yes. No. Maybe. Later."
    rows = [
        (
            5,
            f"{make_passage(3)} {shared.upper()}\n{make_passage(4)}\n{short_sentences}",
        ),
        (2, f"{short_sentences}\n{make_passage(5)} {shared}"),
        (6, f"Él. {long_sentence}\n{make_passage(6)} {long_sentence}"),
    ]
    actual = {
        row.doc_id: row for row in remove_repeated_sentences(docs(rows)).collect()
    }
    assert (actual[2].text, actual[2].n_removed) == (rows[1][1], 0)
    assert actual[5].text == f"{make_passage(3)} {make_passage(4)}\n{short_sentences}"
    assert actual[5].n_removed == len(shared) + 1 and len(actual[5].removed) == 1
    assert actual[6].text == f"Él. {long_sentence}\n{make_passage(6)} "


def test_random_texts_match_reference(docs, many_partitions):
    rng = random.Random(1)
    rule = SpanRule(sentences=3, min_words=5, enough_words=8)
    sentence_pool = [
        make_text(n % 5 + 1, n) + end
        for n, end in enumerate([". ", '!" ', "\n", "?\n\n ", " "] * 2)
    ]
    texts = [
        " " * (n % 2) + "".join(rng.choices(sentence_pool, k=n % 25))
        for n in range(150)
    ]
    actual = (
        remove_repeated_sentences(docs(enumerate(texts)), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.text for row in actual] == reference_sentence_dedup(texts, rule) != texts
    )


def test_removes_long_duplicate_passages_regardless_of_sentence_boundaries(docs):
    sentence_lengths = [
        (16, 9, 3, 6, 17),
        (14, 16, 17, 14),
        (25, 26),
        (51,),
        (300,),
        (25, 25),
    ]
    texts, expected = [], []
    for n, lengths in enumerate(sentence_lengths):
        shared = ". ".join(
            make_text(length, 100 * n + i) for i, length in enumerate(lengths)
        )
        texts += [f"One a{n} {shared} b{n} ends.", f"Één c{n} {shared} d{n} ends."]
        expected += [
            texts[-2],
            f"Één c{n} d{n} ends." if sum(lengths) > 50 else texts[-1],
        ]
    repeated_passage = make_text(51, 999)
    texts.append(f"First {repeated_passage} then {repeated_passage} again.")
    expected.append(f"First {repeated_passage} then again.")
    actual = (
        remove_repeated_sentences(docs(enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == expected


@pytest.mark.parametrize("length, vocabulary", [(1, 2000), (12, 2)])
def test_random_word_windows_match_reference(docs, many_partitions, length, vocabulary):
    rng = random.Random(2)
    rule = SpanRule(passage_words=length)
    word_pool = make_words(vocabulary, 3)
    texts = [" ".join(rng.choices(word_pool, k=n)) for n in range(70)] + ["la di " * 40]
    actual = (
        remove_repeated_sentences(docs(enumerate(texts)), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        [row.text for row in actual] == reference_sentence_dedup(texts, rule) != texts
    )


def test_handles_edge_case_rows(docs):
    shared = make_passage(1)
    long_text = make_passage(2, sentences=15_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, shared),
        (20, shared),
        (21, shared),
        (21, "Another text."),
    ]
    rows += [(22, f"{long_text} {shared}"), (None, f"Mine. {shared}")]
    deduplicated_df = deduplicate_sentences(docs(rows))
    assert deduplicated_df.columns == docs(rows).columns
    expected = [*rows[:-4], rows[-3], (22, f"{long_text} "), (None, "Mine. ")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert remove_repeated_sentences(docs([])).count() == 0


def test_job_matches_reference(spark, corpus, corpus_dir):
    texts = list(corpus("documents").sort_values("doc_id").text)
    actual = queries.sentence_span_dedup(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row.text for row in actual] == reference_sentence_dedup(texts, SpanRule())
