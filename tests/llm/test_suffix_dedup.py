import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.arrays import texts_to_bytes
from tablewright.llm.prefix_free import suffix_array
from tablewright.llm.suffix_dedup import remove_repeated_strings
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text

FRAGMENTS = st.sampled_from(
    [b"a", b"\0", b"\xff", b"ab" * 9, b"\0" * 20, b"the quick brown fox "]
)


def reference_substring_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and retained bytes by counting `length`-byte substrings."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(d[i : i + length]) for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        drop_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if hash_counts[hash(data[i : i + length])] > 1:
                drop_mask[i : i + length] = b"\1" * length
        retained = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", drop_mask)
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", drop_mask)], retained)
        )
    return results


def collect_dedup_results(result_df) -> list[tuple[list, bytes]]:
    return [
        (list(map(tuple, r.removed)), bytes(r.kept))
        for r in result_df.orderBy("doc_id").collect()
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(FRAGMENTS, max_size=20).map(b"".join), min_size=1),
    st.integers(16, 41),
)
def test_prefix_free_suffix_array_matches_sorted_suffixes(texts, length):
    data, offsets = texts_to_bytes(pa.array(texts))
    suffixes = {
        offset + i: text[i:]
        for offset, text in zip(offsets, texts)
        for i in range(len(text) - length + 1)
    }
    assert [suffixes[i] for i in suffix_array(data, offsets, length)] == sorted(
        suffixes.values()
    )


@pytest.mark.parametrize(
    "length, bucket_bytes", [(20, 1 << 20), (31, 1000), (200, 40_000)]
)
def test_shared_passage_fragments_match_reference(docs, length, bucket_bytes):
    rng = random.Random(length)
    source = make_text(length, 1, letters="abéè")

    def sample_fragment() -> str:
        start = rng.randrange(len(source))
        shared = source[start : start + rng.randint(length // 2, length)]
        return rng.choice(
            [shared, shared, make_text(length // 8, start), "ab" * (start % length)]
        )

    texts = [
        "".join(sample_fragment() for _ in range(doc_id % 5)) for doc_id in range(60)
    ]
    result_df = remove_repeated_strings(
        docs(enumerate(texts)), length, bucket_bytes=bucket_bytes
    )
    assert collect_dedup_results(result_df) == reference_substring_dedup(texts, length)


def test_min_length_is_exact_and_matches_do_not_cross_documents(docs):
    a, b, c = (make_text(99, seed)[:200] for seed in range(3))
    texts = [f"1{a}2", f"3{a}4", f"5{b[1:]}6", f"7{b[1:]}8", c, c[:100], c[100:]]
    actual = collect_dedup_results(remove_repeated_strings(docs(enumerate(texts))))
    assert actual[:2] == [([(1, 201)], b"12"), ([(1, 201)], b"34")]
    assert actual[2:] == [([], text.encode()) for text in texts[2:]]


def test_handles_edge_case_rows(docs):
    shared = make_text(60, 1)
    long_text = make_text(100_000, 2)
    rows = [
        (None, f"{shared}!"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text + shared),
    ] + [(21, make_text(60, 3))] * 2
    result_df = remove_repeated_strings(docs(rows))
    assert collect_dedup_results(result_df) == reference_substring_dedup(
        [text for _, text in rows], 200
    )
    assert remove_repeated_strings(docs([])).count() == 0


def test_job_matches_reference(spark, corpus, corpus_dir):
    documents = corpus("documents")
    sizes = [len(text.encode()) for text in documents.text]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, (spans, retained) in zip(
            documents.doc_id, sizes, reference_substring_dedup(documents.text, 200)
        )
    ]
    assert_same_rows(queries.repeated_string_dedup(spark, corpus_dir), expected)
