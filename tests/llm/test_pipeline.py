import corpus_pipeline
from areal.llm.stages import stored
from tests.llm import plain
from tests.support.compare import assert_same_rows, collect_rows


def run_stages(spark, docs, path):
    """Run the pipeline stages in order and return the collected output of each."""
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs, _ = stored(stage(spark, docs, path))
        results.append(collect_rows(docs))
    return results


def to_id_text_pairs(rows):
    return [(row["doc_id"], row["text"]) for row in rows]


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_each_stage_filters_expected_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus.path}/documents.parquet")
    non_toxic, exact_deduped, near_deduped, decontaminated, encoded = run_stages(
        spark, docs, corpus.path
    )
    assert (
        len(corpus.docs)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    labels = corpus.rows("labels", "doc_id", "toxic")
    assert sum(
        (doc_id in ids(non_toxic)) == toxic for doc_id, toxic in labels
    ) < 0.03 * len(labels)
    assert ids(exact_deduped) == ids(
        row
        for row in plain.duplicate_groups(to_id_text_pairs(non_toxic))
        if row["kept"]
    )
    assert ids(near_deduped) == {
        r["component_id"]
        for r in plain.near_duplicate_groups(to_id_text_pairs(exact_deduped))
    }
    contamination = plain.contamination(
        to_id_text_pairs(near_deduped), corpus.rows("benchmark", "item_id", "text")
    )
    assert (
        ids(decontaminated)
        == ids(encoded)
        == ids(row for row in contamination if not row["contaminated"])
    )
    assert_same_rows(
        decontaminated,
        [row for row in collect_rows(docs) if row["doc_id"] in ids(decontaminated)],
    )


def test_handles_edge_case_rows(spark, table, odd_docs, corpus):
    *_, decontaminated, encoded = run_stages(spark, table(odd_docs), corpus.path)
    expected = {(doc_id, text) for doc_id, text in odd_docs if text}
    assert sorted(to_id_text_pairs(decontaminated), key=str) == sorted(
        expected, key=str
    )
    assert {row["row"] for row in decontaminated} == {"clash"} and ids(encoded) == ids(
        decontaminated
    )


def test_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{corpus.path}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
