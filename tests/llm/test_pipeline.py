import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from estate_audit.llm.byte_bpe import decode
from tests.llm.corpora import CLASHING_COLUMNS, edge_case_rows, generate_random_text
from tests.support import rows


def write_corpus(corpus_dir, docs, labels, benchmark_items):
    def write(name, records, **types):
        schema = pa.schema(types)
        table = pa.Table.from_pylist(
            [dict(zip(types, record)) for record in records], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")

    extra_columns = dict.fromkeys(
        ["lang", *CLASHING_COLUMNS, "leaks", "redacted"], pa.string()
    )
    doc_rows = [(doc_id, text, len(text) if text else None) for doc_id, text in docs]
    write(
        "documents",
        doc_rows,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
        **extra_columns,
    )
    write("labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    write("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())


def test_each_stage_removes_or_redacts_only_targeted_documents(
    spark, vocabulary, tmp_path
):
    # The toxic text and the credential are synthetic test data.
    toxic_docs = {
        doc_id: f"{generate_random_text(doc_id, 20)} fool" for doc_id in range(100, 130)
    }
    clean_docs = {
        doc_id: generate_random_text(doc_id, 100) for doc_id in range(200, 400)
    }
    injected_docs = {
        500: f"{generate_random_text(500, 500)} Fool!",
        501: clean_docs[200],
        502: f"{clean_docs[201]} more",
        503: f"{generate_random_text(503, 30)} {generate_random_text(900, 25)}",
        504: 'log in with password = "c0rrectH0rse9Battery" today',
    }
    docs = [*edge_case_rows(), *(toxic_docs | clean_docs | injected_docs).items()]
    write_corpus(
        tmp_path,
        docs,
        [(doc_id, int(doc_id in toxic_docs)) for doc_id in toxic_docs | clean_docs],
        [(0, generate_random_text(900, 25))],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    previous_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (stage_name, _), expected_removed_ids in zip(
        corpus_pipeline.STAGES, [{*toxic_docs, 500}, {501, 502}, {503}, set()]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert stage_df.schema == previous_df.schema
        assert {
            doc_id
            for (doc_id,) in set(rows(previous_df, "doc_id"))
            - set(rows(stage_df, "doc_id"))
        } == expected_removed_ids
        previous_df = stage_df
    redacted_text = 'log in with [SECRET]" today'
    assert rows(previous_df.filter("doc_id = 504"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    expected_rows = {
        (doc_id, text or "")
        for doc_id, text in [
            *edge_case_rows(),
            *clean_docs.items(),
            (504, redacted_text),
        ]
    }
    decoded_rows = rows(decode(result_df, vocabulary), "doc_id", "decoded_text")
    assert set(decoded_rows) == expected_rows and len(decoded_rows) == len(
        expected_rows
    )


def test_empty_input_tables_produce_empty_result(spark, tmp_path):
    write_corpus(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
