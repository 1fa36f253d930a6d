from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from metricloom.session import materialize, get_shared_folder
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import make_arrow_table


def write_side_tables(output_dir, labels, items) -> str:
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int, toxic int", labels),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", items),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    # "blost" is a made-up word that serves as the toxic term in this test.
    texts = [random_text(n, 80) + " blost blost" * (n % 4 == 0) for n in range(100)]
    item = " ".join(random_words("item", 30, "lé"))
    texts += ["12 34", texts[1].upper(), f"{random_text('leak', 80)} {item}"]
    input_dir = write_side_tables(
        tmp_path, [(n, 1, int(n % 4 == 0)) for n in range(90)], [(0, item)]
    )
    edge_case_df = make_edge_case_documents(spark).selectExpr(
        "doc_id + 200 as doc_id", "text", "lang", "source"
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, texts).union(
            edge_case_df.filter("doc_id is null or doc_id < 205")
        ),
        "score",
        "n_hits",
    )
    remaining_ids = {row[0] for row in docs_df.select("doc_id").collect()}
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, input_dir), name)
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and filtered_df.filter("score <> 'extra' or n_hits <> 'extra'").isEmpty()
        )
        docs_df, previous_ids, remaining_ids = (
            filtered_df,
            remaining_ids,
            {row[0] for row in filtered_df.select("doc_id").collect()},
        )
        dropped_by_stage.append(previous_ids - remaining_ids)
    assert dropped_by_stage == [
        {100, 201, 202, 203},
        set(range(0, 100, 4)),
        {101},
        {102},
    ]
    encoded_df = corpus_pipeline.encode(spark, docs_df, input_dir)
    assert (
        encoded_df.filter("n_tokens > 0 and n_tokens = size(token_ids)").count()
        == len(remaining_ids)
        == 77
    )


def test_run_handles_edge_case_rows_and_cleans_up_intermediate_outputs(spark, tmp_path):
    input_dir = write_side_tables(tmp_path, [], [(0, random_text(6, 40, "ru"))])
    with_conflicting_columns(
        make_edge_case_documents(spark), "decoded", "n_tokens"
    ).write.parquet(f"{input_dir}/documents.parquet")
    materialized_dir = (
        Path(get_shared_folder(spark).removeprefix("file:")) / "metricloom"
    )
    existing_paths = set(materialized_dir.glob("*"))
    result_df = corpus_pipeline.run(spark, input_dir)
    assert [
        path.name.split("-")[0]
        for path in set(materialized_dir.glob("*")) - existing_paths
    ] == ["bpe_encoding"]
    rows = (
        result_df.filter(
            "decoded = 'extra' and n_tokens > 0 and doc_id is distinct from 6"
        )
        .select("doc_id")
        .collect()
    )
    assert sorted((row[0] for row in rows), key=str) == [4, 5, None]


def test_language_filter_does_not_drop_unlabeled_corpus(spark):
    docs_df = make_documents(spark, [random_text(1, 30), "12", None]).selectExpr(
        "doc_id", "text", "string(null) as lang"
    )
    assert [
        row["doc_id"]
        for row in corpus_pipeline.keep_identified_languages(
            spark, docs_df, ""
        ).collect()
    ] == [0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_side_tables(tmp_path, [], [])
    make_documents(spark, []).write.parquet(f"{input_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
