import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from holdfast.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)
from tests.tables import scratch_entries

BENCHMARK_ITEM = generate_text(500, 16)
CLEAN_DOCS = [(1000 + i, generate_text(1000 + i, 100 + i)) for i in range(60)]
# Synthetic test data: uppercase documents, a near duplicate, and a document containing a benchmark item.
UPPERCASE_DOCS = [
    (2000 + i, generate_text(2000 + i, 100 + i).upper()) for i in range(20)
]
NEAR_DUPLICATE_DOC = (3000, f"{CLEAN_DOCS[0][1]} Two more.")
CONTAMINATED_DOC = (
    3001,
    f"{generate_text(501)}\n{BENCHMARK_ITEM}\n{generate_text(502)}",
)


def write_corpus(spark, output_dir, rows):
    pq.write_table(
        with_clashing_columns(make_documents(spark, rows)).toArrow(),
        output_dir / "documents.parquet",
    )
    labelled_ids = [doc_id for doc_id, _ in (*CLEAN_DOCS[::2], *UPPERCASE_DOCS[::2])]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "quality": [int(doc_id < 2000) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, output_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCS,
            *UPPERCASE_DOCS,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
        ],
    )


@pytest.fixture(scope="module")
def after(spark, corpus_dir):
    """Return the pipeline input and each stage's materialized output, keyed by stage name."""
    results = {"input": spark.read.parquet(f"{corpus_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], corpus_dir))
    return results


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_expected_content(after):
    clean_ids = {doc_id for doc_id, _ in CLEAN_DOCS}
    assert ids(after["quality_classifier"]) >= clean_ids
    assert ids(after["quality_classifier"]).isdisjoint(
        doc_id for doc_id, _ in UPPERCASE_DOCS
    )
    assert ids(after["quality_rules"]) - {6} == {
        *clean_ids,
        11,
        100,
        -5,
        None,
        NEAR_DUPLICATE_DOC[0],
        CONTAMINATED_DOC[0],
    }
    assert ids(after["quality_rules"]) - ids(after["near_dedup"]) == {
        100,
        NEAR_DUPLICATE_DOC[0],
    }
    (changed_row,) = after["decontamination"].exceptAll(after["near_dedup"]).collect()
    assert changed_row[:2] == (
        CONTAMINATED_DOC[0],
        f"{generate_text(501)}\n\n.\n{generate_text(502)}",
    )
    assert ids(after["packing"]) == ids(after["near_dedup"])


def test_all_stages_except_last_preserve_schema(after):
    assert [df.dtypes == after["input"].dtypes for df in after.values()] == [
        True
    ] * 5 + [False]


def test_run_matches_sequential_stages_and_cleans_up_intermediate_outputs(
    spark, corpus_dir, after
):
    initial_entries = scratch_entries(spark)
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir).collect()
    ) == to_sorted_tuples(after["packing"].collect())
    assert len(scratch_entries(spark) - initial_entries) == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
