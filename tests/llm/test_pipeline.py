"""Test that each pipeline stage drops exactly the bad rows injected for it."""

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows
from tillhouse.llm.documents import read_table
from tillhouse.llm.tasks import stage_and_clean_shuffle

CLEAN_ROWS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)] + [
    (None, generate_text("long", 30_000))
]
BAD_ROWS_BY_STAGE = {
    "language_id": [(30, None), (31, ""), (32, "12 34"), (33, "ψυχή και σώμα")],
    "exact_dedup": [
        CLEAN_ROWS[1],
        (40, CLEAN_ROWS[2][1]),
        (41, CLEAN_ROWS[3][1].replace(" ", "\n")),
    ],
    "near_dedup": [(50, f"{CLEAN_ROWS[4][1]} kakaka"), (51, CLEAN_ROWS[5][1].upper())],
    "decontamination": [(60, f"{generate_text(60, 100)} {generate_text('item', 20)}")],
}


def write_tables(spark, data_dir, rows):
    labelled_rows = [
        (doc_id, text, "north" if doc_id in range(20) else None)
        for doc_id, text in rows
    ]
    docs_df = make_documents_df(
        spark, labelled_rows, "doc_id long, text string, lang string"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_documents_df(
        spark, [(1, generate_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_bad_rows(spark, tmp_path):
    remaining_rows = CLEAN_ROWS + [
        row for rows in BAD_ROWS_BY_STAGE.values() for row in rows
    ]
    data_dir = write_tables(spark, tmp_path, remaining_rows)
    docs_df = input_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(BAD_ROWS_BY_STAGE)
    for name, apply_stage in filter_stages:
        docs_df = stage_and_clean_shuffle(apply_stage(spark, docs_df, data_dir))
        for row in BAD_ROWS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows(docs_df.select("doc_id", "text"), remaining_rows)
    encoded_df = encode(spark, docs_df, data_dir)
    assert_rows(
        encoded_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in CLEAN_ROWS],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
