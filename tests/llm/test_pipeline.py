import pytest

import corpus_pipeline
from tablewright.llm.frames import stored
from tablewright.llm.piece_dropout import decode_pieces, load_piece_model
from tests.llm.made_up import make_text

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def make_article(seed: int, n_sentences: int = 20) -> str:
    return " ".join(f"{make_text(10, 100_000 * seed + i)}." for i in range(n_sentences))


@pytest.fixture
def tables(cluttered, tmp_path):
    def write_tables(rows: list) -> str:
        cluttered(DOCUMENTS_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
        items = [(1, make_article(50, 3)), (None, None)]
        cluttered("item_id BIGINT, text STRING", items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, tables):
    passage = make_article(40, 6)
    texts = {
        1: make_article(1),
        2: make_article(1) + " More.",
        3: f"{make_article(3)} {passage}",
        4: f"{passage} {make_article(4)}",
        5: passage,
        6: f"{make_article(6)} {make_article(50, 3)}",
        7: make_article(7, 10_000),
        8: None,
        9: "",
        10: "1234 5678",
        None: make_article(11),
    }
    rows = [(doc_id, text, "aa", "web", 0) for doc_id, text in texts.items()]
    rows += [
        rows[0],
        (12, make_text(200, 1, "αβγδε"), None, None, None),
        (13, make_article(13), None, None, None),
    ]
    input_dir = tables(rows)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, input_dir), name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append([row.doc_id for row in docs_df.orderBy("doc_id").collect()])
    assert ids_by_stage == [
        [None, 1, 1, 2, 3, 4, 5, 6, 7, 13],
        [1, 3, 4, 5, 6, 7, 13],
        [1, 3, 4, 6, 7, 13],
        [1, 3, 4, 7, 13],
    ]
    assert docs_df.where("n_chars = length(text)").count() == 5
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    decoded = dict(
        decode_pieces(encoded_df, load_piece_model()).select("doc_id", "text").collect()
    )
    assert decoded == {
        1: texts[1],
        3: texts[3],
        4: make_article(4),
        7: texts[7],
        13: make_article(13),
    }


def test_empty_corpus(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0


def test_pipeline_deduplicates_and_retains_most_documents(spark, corpus, corpus_dir):
    result = corpus_pipeline.run(spark, corpus_dir).toArrow().to_pandas()
    assert result.piece_ids.map(tuple).is_unique and result.doc_id.is_unique
    assert 0.8 < len(result) / len(corpus("documents")) < 0.95
