from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    sorted_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tickbars.crosscheck import expected_sql
from tickbars.llm import queries
from tickbars.llm.frames import stored
from tickbars.llm.mixing import assign_cyclic_weights, plan_mix


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_span_removal, "unrepeated_words"),
        (queries.benchmark_contamination, "benchmark_hits"),
        (queries.page_archive, "page_revisits"),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(expected_sql(statement))
    assert sorted_rows(
        query(spark, data_dir).select(*expected.columns).collect()
    ) == sorted_rows(expected.fetchall())


def stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stored(stage(spark, docs, data_dir))
    return results


def test_each_stage_produces_expected_output(spark, data_dir):
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    results = stage_results(spark, docs, data_dir)
    filtered, deduplicated, decontaminated, mixed, sharded = (
        df.collect() for df in results.values()
    )
    assert all(
        df.schema == docs.schema for name, df in results.items() if name != "sharding"
    )
    assert (
        set(docs.collect())
        > set(filtered)
        > set(deduplicated)
        > set(decontaminated)
        >= set(mixed)
    )
    assert len(decontaminated) > 0.6 * docs.count() and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert {row.doc_id for row in decontaminated} == {
        row.doc_id for row in deduplicated
    } - contaminated_ids
    assert max(Counter(mixed).values()) == 2
    assert sorted_rows(row[:-3] for row in sharded) == sorted_rows(mixed)
    assert {row.shard for row in sharded} == set(range(16))

    mix_input_df = results["decontamination"]
    plan = plan_mix(
        mix_input_df,
        assign_cyclic_weights(mix_input_df, queries.SOURCE_WEIGHTS),
        queries.MIX,
    ).collect()
    ids_in_mix_order = [
        doc_id
        for _, doc_id in sorted(
            (start, row.doc_id) for row in plan for start in row.starts
        )
    ]
    shard_by_doc_id = {row.doc_id: row.shard for row in sharded}
    ids_in_slot_order = [
        row.doc_id for row in sorted(sharded, key=lambda row: (row.shard, row.slot))
    ]
    assert ids_in_slot_order == sorted(ids_in_mix_order, key=shard_by_doc_id.get)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    make_documents_df(spark, []).selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents_df(spark, [(1, "two words")]).toDF(
        "item_id", "text", "source"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    results = stage_results(spark, docs, str(tmp_path))
    assert [df.count() for df in results.values()][:3] == [12, 9, 8]
    assert all(
        df.columns == docs.columns for name, df in results.items() if name != "sharding"
    )
    assert {row.doc_id for row in results["sharding"].collect()} == {
        903,
        904,
        905,
        906,
        None,
    }


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    for name, columns in {
        "documents": "doc_id text source",
        "labels": "doc_id quality x",
        "benchmark": "item_id text x",
    }.items():
        make_documents_df(spark, []).toDF(*columns.split()).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/shards"])
    assert (
        spark.read.schema("doc_id long").parquet(f"{tmp_path}/shards").collect() == []
    )
