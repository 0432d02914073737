"""End-to-end tests for the corpus pipeline, including the output of each stage."""

from hashlib import sha256

import pytest

import corpus_pipeline
from offermill.llm.queries import read_table
from offermill.workspace import stored
from tests.builders import collect_sorted
from tests.llm.corpora import LONG_TEXT, make_docs_df, generate_text

CORPUS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, n_chars BIGINT"
BOILERPLATE_LINE = "Home | About | Contact"


@pytest.fixture(scope="module")
def planted(spark, corpus_dir):
    """Return documents that exercise each stage, and the expected output texts by doc_id."""
    benchmark_text = read_table(spark, corpus_dir, "benchmark").first().text.rstrip(".")
    original = generate_text(1, 200)
    cases = [
        (None, None),
        ("12345 !!!", None),
        (f"{BOILERPLATE_LINE}\n{original}", f"{BOILERPLATE_LINE}\n{original}"),
        (
            f"{BOILERPLATE_LINE.upper()}\n{generate_text(2, 50, 'de')}",
            generate_text(2, 50, "de"),
        ),
        (BOILERPLATE_LINE, None),
        (f"{original} thely", None),
        (
            f"{generate_text(3, 99, 'de')} {benchmark_text} {generate_text(4, 9)}",
            f"{generate_text(3, 99, 'de')} \n {generate_text(4, 9)}",
        ),
        (LONG_TEXT, LONG_TEXT),
    ]
    languages = {3: "de", 5: None, 6: "de"}
    rows = [
        (n, text, languages.get(n, "en"), None) for n, (text, _) in enumerate(cases)
    ]
    docs_df = make_docs_df(spark, [*rows, rows[-1]], CORPUS_SCHEMA)
    return docs_df, {n: expected for n, (_, expected) in enumerate(cases) if expected}


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, planted):
    docs_df, expected_texts = planted
    docs_df = docs_df.selectExpr(
        "*", *(f"1 AS `{name}`" for name in ("score", "n_hit", "row", "a.b"))
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [2, 3, 4, 5, 6, 7, 7],
        [2, 3, 5, 6, 7, 7],
        [2, 3, 6, 7],
        [2, 3, 6, 7],
    ]
    expected = [
        (doc_id, text, len(text), 1, 1) for doc_id, text in expected_texts.items()
    ]
    assert (
        collect_sorted(docs_df, "doc_id", "text", "n_chars", "score", "n_hit")
        == expected
    )
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    digests = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]
    assert collect_sorted(tokens_df, "doc_id", "decoded_sha256") == digests


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_docs_df(spark, [], CORPUS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df = make_docs_df(spark, [], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
