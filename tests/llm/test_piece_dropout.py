import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tablewright.llm import queries
from tablewright.llm.piece_dropout import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    is_merge_dropped,
    load_piece_model,
)
from tablewright.llm.vocabularies import resolve_vocabulary_path
from tests.llm.made_up import EDGE_CASE_TEXTS, make_text

EDGE_CASE_TOKENISER_TEXTS = [
    "  two  spaces ",
    " " * 70 + "x",
    "\ttab\r\nline",
    "1234 👩‍🔬 ǅ𐍈",
    "<s> <0x41>",
    "ab" * 200,
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def standard():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(None, DEFAULT_MODEL))
    )


def collect_piece_ids(encoded_df) -> list:
    return [row.piece_ids for row in encoded_df.orderBy("doc_id").collect()]


def reference_bpe_encode(tokeniser, text: str, key: int, dropout: float) -> list[int]:
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    dropped_merges = set()
    while candidates := [
        (
            -tokeniser.get_score(merged_id),
            index,
            offset,
            tokeniser.piece_to_id(left),
            merged_id,
        )
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
        if (merged_id := tokeniser.piece_to_id(left + right)) != tokeniser.unk_id()
        and (offset, tokeniser.piece_to_id(left), merged_id) not in dropped_merges
    ]:
        _, index, *merge = min(candidates)
        if is_merge_dropped(
            np.array([key]).view(np.uint64), *np.array([merge]).T, dropout
        )[0]:
            dropped_merges.add(tuple(merge))
        else:
            symbols[index : index + 2] = [(merge[0], tokeniser.id_to_piece(merge[2]))]
    return [tokeniser.piece_to_id(piece) for _, piece in symbols]


def test_zero_dropout_matches_sentencepiece(docs, corpus, model, standard):
    texts = [*corpus("documents").text[:200], *EDGE_CASE_TOKENISER_TEXTS, ""]
    assert collect_piece_ids(
        encode_pieces(docs(enumerate(texts)), model, dropout=0)
    ) == standard.encode(texts)


def test_dropout_matches_sequential_bpe_reference(docs, model, standard):
    texts = [
        "The quick brown fox, internationalisation.",
        make_text(20, 1),
        "ab" * 60 + " " * 60,
    ]
    docs_df = docs(enumerate(texts))
    keys = [
        key
        for (key,) in docs_df.orderBy("doc_id")
        .select(xxhash64(lit(7), "doc_id"))
        .collect()
    ]
    expected = [
        reference_bpe_encode(standard, text, key, 0.3) for text, key in zip(texts, keys)
    ]
    assert (
        collect_piece_ids(encode_pieces(docs_df, model, 0.3, seed=7))
        == expected
        != standard.encode(texts)
    )


def test_encoding_depends_on_seed_and_doc_id_but_not_partitioning(docs, model):
    text = "Segmentations should differ between training epochs. " * 5
    docs_df = docs((doc_id, text) for doc_id in range(20))
    baseline = collect_piece_ids(encode_pieces(docs_df, model, seed=1))
    assert len(set(map(tuple, baseline))) == 20
    assert (
        collect_piece_ids(encode_pieces(docs_df.repartition(7), model, seed=1))
        == baseline
    )
    assert collect_piece_ids(encode_pieces(docs_df, model, seed=2)) != baseline
    assert {
        len(ids) for ids in collect_piece_ids(encode_pieces(docs_df, model, dropout=1))
    } == {len(text) + 1}


def test_edge_case_rows_round_trip_losslessly(docs, model, standard):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TOKENISER_TEXTS, make_text(100_000, 1)]
    rows = [(None, "no id"), *enumerate(texts), (50, "twice over"), (50, "twice over")]
    decoded_df = decode_pieces(encode_pieces(docs(rows), model, dropout=0.4), model)
    actual = decoded_df.orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in actual] == rows and actual[-1] == actual[
        -2
    ]
    assert [row.piece_ids for row in actual[1:3]] == [None, []]
    assert all(standard.decode(row.piece_ids) == row.text for row in actual[3:])
    assert decode_pieces(encode_pieces(docs([]), model), model).count() == 0


def test_decode_handles_control_tokens_invalid_ids_and_invalid_utf8(
    cluttered, model, standard
):
    ids = [
        1,
        *standard.encode("ok"),
        None,
        -5,
        10**6,
        standard.piece_to_id("<0xFF>"),
        2,
    ]
    encoded_df = cluttered("text INT, piece_ids ARRAY<INT>", [(0, ids)])
    decoded_df = decode_pieces(encoded_df, model)
    assert (
        sorted(decoded_df.columns) == sorted(encoded_df.columns)
        and decoded_df.first().text == "ok�"
    )


def test_job_is_lossless(spark, corpus, corpus_dir, standard):
    actual = queries.piece_round_trip(spark, corpus_dir).orderBy("doc_id").collect()
    texts = list(corpus("documents").sort_values("doc_id").text)
    assert standard.decode([row.piece_ids for row in actual]) == texts
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in actual)
