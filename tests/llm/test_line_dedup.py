"""Tests for line deduplication against a first-occurrence reference, and run store maintenance."""

import random

from offermill.llm import queries, queries_sql
from offermill.llm.line_dedup import dedup_batch, dedup_lines
from offermill.llm.line_runs import LineRunStore
from tests.builders import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import LONG_TEXT, make_docs_df, make_edge_case_docs_df


def test_repeated_lines_match_reference_sql(spark, corpus_dir, rows_by_sql):
    expected = rows_by_sql(queries_sql.REPEATED_LINES)
    assert collect_sorted(queries.repeated_lines(spark, corpus_dir)) == expected


def test_line_normalisation_and_min_length_match_reference(spark):
    rng = random.Random(1)
    lines = ["ten chars.", " \tTEN Chars.\r\v\f", "\xa0ten chars.", "nine char"]
    lines += ["😀" * 9, "😀" * 10]
    lines += ["école du Soir", "école du soir", "École du soir", "ten  chars.", ""]
    texts = {n**3: "\n".join(rng.choices(lines, k=4)) for n in range(-20, 20)}
    texts |= {-(2**63): LONG_TEXT, 2**62: f"own line of text\n{LONG_TEXT}", 5: None}
    rows = dedup_lines(make_docs_df(spark, texts.items()), n_batches=2).collect()
    actual = {row.doc_id: (row.n_lines, row.n_dropped, row.text or "") for row in rows}
    assert actual == brute_force.remove_duplicate_lines(texts)


def test_dedup_state_survives_compaction_restart_and_replay(spark, tmp_path, capsys):
    def process_batch(batch_no):
        store = LineRunStore(spark, str(tmp_path), runs_per_level=2, n_buckets=2)
        text = "\n".join(f"line of batch {n}" for n in range(batch_no + 1))
        return collect_sorted(
            dedup_batch(make_docs_df(spark, [text]), store, batch_no), "text"
        )

    # Simulate an incomplete run left by a job that crashed mid-write.
    (tmp_path / "level0-batches0to0-buckets2-dead").mkdir()
    for batch_no in (0, 1, 2, 3, 4, 1):
        assert process_batch(batch_no) == [(f"line of batch {batch_no}",)]
    store = LineRunStore(spark, str(tmp_path))
    assert [run[:3] for run in store.live_runs()] == [(2, 0, 3), (0, 4, 4)]

    store.unseen(
        spark.range(9).selectExpr("binary(string(id)) line_hash", "id doc_id")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert "Exchange" not in plan[plan.index("Range") :] and "Python" not in plan


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_docs_df(spark, "n_lines", "_loss", "version", "col")
    null_id_duplicates = docs.filter("doc_id = 99").selectExpr(
        "NULL", "* EXCEPT (doc_id)"
    )
    result_df = dedup_lines(docs.union(null_id_duplicates), n_batches=1)
    unchanged = [
        (doc_id, text, 0, "theirs")
        for doc_id, text in collect_sorted(docs, "doc_id", "text")
    ]
    expected = [*unchanged[:-1], *[(None, "", 1, "theirs")] * 2, unchanged[-1]]
    assert collect_sorted(result_df, "doc_id", "text", "n_dropped", "_loss") == expected
    assert dedup_lines(make_docs_df(spark, [])).collect() == []
