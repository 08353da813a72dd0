"""Tests for document sources, publishing, topics and Bronze maintenance."""

import json
import random
from dataclasses import replace
from datetime import datetime

import pytest

from listinglake.operators import bronze, ingest
from listinglake.plans.loading import drain_topic, publish_documents
from listinglake.queries import ingestion
from listinglake.queries.common import SETTINGS
from listinglake.queries.common_sql import NEW_DOCUMENTS
from listinglake.queries.ingestion_sql import (
    IDS_LOADED_WITHOUT_SERVICES,
    BRONZE_FROM_ALL_MESSAGES,
)
from listinglake.sources import services
from listinglake.sources.documents import mongodb_options, read_documents
from listinglake.sources.topics import FolderTopic, KafkaTopic, from_kafka
from listinglake.warehouse.schemas import DOCUMENTS, TOPIC
from tests.support import (
    NOW,
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_sql,
    create_isolated_session,
)

PARTITION_OFFSET_DDL = "kafka_partition int, kafka_offset bigint"


def documents(spark, *ids):
    return make_df(spark, DOCUMENTS.ddl, [(doc_id, "{}") for doc_id in ids])


def parse_json_object(body):
    try:
        value = json.loads(body)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


@pytest.mark.parametrize("export", ["sample_dir", "awkward_dir"])
def test_published_messages_match_documents_with_string_id(spark, request, export):
    data_dir = request.getfixturevalue(export)
    new_documents = run_sql(f"FROM {NEW_DOCUMENTS}", data_dir).to_pylist()
    expected = {
        row["doc_id"]: parse_json_object(row["body"]) | {"_id": row["doc_id"]}
        for row in new_documents
    }
    published = ingestion.publish_new_documents(spark, data_dir).collect()
    assert sorted(row.id for row in published) == sorted(expected)
    for row in published:
        document = expected[row.id]
        assert json.loads(row.message) == document
        assert row.member_count == len(document)
        assert row.null_count == list(document.values()).count(None)
        assert row.title == document.get("Tiêu đề")


def test_encoding_handles_special_characters_in_id_and_duplicate_keys(spark):
    source_df = make_df(spark, DOCUMENTS.ddl, [('a"}\\', '{"x": 1, "_id": 7, "x": 1}')])
    (message,) = ingest.encode_messages(source_df).first()
    assert json.loads(message) == {"_id": 'a"}\\', "x": 1}


def test_encoding_preserves_body_except_top_level_id(spark):
    other_fields = f'"n": [{"1234567890" * 130}, 10.0, 1e3], "o": {{"_id": 1}}, "s": "\\"_id\\": [}}"'
    expected = {
        f'{{"_id": {{"$oid": ["}}"]}}, {other_fields}}}': f'{{"_id":"a", {other_fields}}}',
        f' {{{other_fields}, "\\u005fid" : -1.5e3 }}': f' {{{other_fields}, "_id":"a" }}',
        f"{{{other_fields}}}": f'{{"_id":"a",{other_fields}}}',
        '{"_id":null}': '{"_id":"a"}',
        " { } ": '{"_id":"a"}',
        '[{"_id": 1}]': '{"_id":"a"}',
    }
    source_df = make_df(spark, DOCUMENTS.ddl, [("a", body) for body in expected])
    messages = [
        row.payload.decode() for row in ingest.encode_messages(source_df).collect()
    ]
    assert messages == list(expected.values())


def test_encoding_skips_body_scan_when_only_id_is_first_key(spark, monkeypatch):
    monkeypatch.setattr("listinglake.functions.payload._STRETCH", "(?!)")
    expected = {
        '{"_id":{"$oid":"}"},"n":1.50}': '{"_id":"a","n":1.50}',
        ' {\n"_id" : "x\\"" , "é": {"id": []}} ': ' {\n"_id":"a" , "é": {"id": []}} ',
        '{"\\u005fid":-1e3}': '{"_id":"a"}',
    }
    source_df = make_df(spark, DOCUMENTS.ddl, [("a", body) for body in expected])
    messages = [
        row.payload.decode() for row in ingest.encode_messages(source_df).collect()
    ]
    assert messages == list(expected.values())


def test_encoding_replaces_both_leading_and_duplicate_id(spark):
    source_df = make_df(
        spark, DOCUMENTS.ddl, [("a", '{"_id":1,"o":{"_id":2},"\\u005fid":3}')]
    )
    assert (
        ingest.encode_messages(source_df).first().payload
        == b'{"_id":"a","o":{"_id":2},"_id":"a"}'
    )


def test_encoding_does_not_truncate_large_body(spark):
    document = {"text": 'é"\\' * 100_000, "list": ["x", 1] * 50_000, "_id": 1}
    source_df = make_df(spark, DOCUMENTS.ddl, [("a", json.dumps(document))])
    assert json.loads(ingest.encode_messages(source_df).first().payload) == document | {
        "_id": "a"
    }


def test_backlog_is_published_in_batches_of_max_documents(spark, warehouse):
    topic = FolderTopic(warehouse.table(TOPIC))
    source_df = documents(spark, *"ecadb")
    settings = replace(SETTINGS, max_documents=3)
    for loaded_ids, skipped, remaining in [
        ("abc", 0, 2),
        ("abcde", 3, 0),
        ("abcde", 5, 0),
    ]:
        metrics = publish_documents(source_df, topic, warehouse, settings).figures
        drain_topic(topic, warehouse, settings)
        assert (metrics["skipped"], metrics["left_over"]) == (skipped, remaining)
        assert collect_sorted_rows(warehouse.bronze.read(), "id") == [
            (doc_id,) for doc_id in loaded_ids
        ]
    republish_result = publish_documents(
        source_df, topic, warehouse, replace(SETTINGS, skip_known=False)
    )
    assert republish_result.figures == {"produced": 5, "skipped": 0, "left_over": 0}


def test_new_offsets_continue_from_latest_topic_and_bronze_offsets(spark, warehouse):
    warehouse.bronze.append(make_df(spark, PARTITION_OFFSET_DDL, [(0, 2**40)]))
    topic = FolderTopic(warehouse.table(TOPIC), consumed=warehouse.bronze)
    messages_df = spark.range(6, numPartitions=2).selectExpr("binary('{}') AS payload")
    assert [topic.publish(messages_df, NOW) for _ in range(2)] == [6, 6]
    expected = [(0, 2**40 + 1 + n) for n in range(6)] + [(1, n) for n in range(6)]
    assert collect_sorted_rows(topic.read(), *ingest.LINEAGE_COLUMNS) == expected


def test_json_lines_and_parquet_yield_same_documents(spark, sample_dir, tmp_path):
    parquet_df = read_documents(spark, f"{sample_dir}/{DOCUMENTS.name}.parquet")
    parquet_df.select("body").write.text(str(tmp_path / "bare"))
    parquet_df.write.json(str(tmp_path / "wrapped"))
    assert collect_sorted_rows(
        read_documents(spark, str(tmp_path / "bare"), "jsonl")
    ) == collect_sorted_rows(parquet_df)
    assert collect_sorted_rows(
        read_documents(spark, str(tmp_path / "wrapped"), "json")
    ) == collect_sorted_rows(parquet_df)


def test_every_message_is_either_loaded_or_rejected(spark):
    # Synthetic payloads, most of them deliberately malformed.
    expected = {
        b'{"_id": " a "}': " a ",
        b'{"_id": 1.50}': "1.50",
        b'{"_id": null}': "unknown",
        b' {"x": {"_id": "inner"}}\n': "unknown",
        None: "null_payload",
        b'{"_id": "\xe9"}': "bad_utf8",
        "{}".encode("utf-16-le"): "bad_json",
        b"": "bad_json",
        b'{"_id": "a"} trailing': "bad_json",
        b" null ": "not_object",
    }
    messages_df = make_df(
        spark,
        TOPIC.ddl,
        [(offset, 0, payload, NOW) for offset, payload in enumerate(expected)],
    )
    loaded = collect_sorted_rows(
        ingest.decode_messages(messages_df), "kafka_offset", "id"
    )
    rejected = collect_sorted_rows(
        ingest.get_rejected_messages(messages_df), "kafka_offset", "reason"
    )
    assert sorted(loaded + rejected) == list(enumerate(expected.values()))


@pytest.mark.parametrize("block_bits", [0, 2, 5, 20])
def test_offset_gaps_are_independent_of_block_size(spark, block_bits):
    rng = random.Random(block_bits)
    ingested_offsets = sorted(rng.sample(range(-20, 200), 70))
    validity_by_offset = {
        offset: rng.random() < 0.7 for offset in rng.sample(range(-40, 240), 150)
    }
    messages = [
        (offset, 1, b"{}" if is_valid else b"", NOW)
        for offset, is_valid in validity_by_offset.items()
    ]
    expected = []
    for low, high in zip(ingested_offsets, ingested_offsets[1:]):
        gap_validity = [
            is_valid
            for offset, is_valid in validity_by_offset.items()
            if low < offset < high
        ]
        if high > low + 1:
            expected.append(
                (
                    1,
                    low + 1,
                    high - 1,
                    high - low - 1,
                    len(gap_validity),
                    sum(gap_validity),
                )
            )
    bronze_df = make_df(
        spark,
        PARTITION_OFFSET_DDL,
        [(1, offset) for offset in ingested_offsets * 2] + [(2, 50)],
    )
    gaps_df = bronze.find_offset_gaps(
        bronze_df, make_df(spark, TOPIC.ddl, messages), block_bits
    )
    assert sorted(collect_sorted_rows(gaps_df)) == expected


def test_drain_with_zero_timeout_still_loads_first_batch(spark, awkward_dir):
    full_df = ingestion.drain_until_timeout(spark, awkward_dir)
    assert_matches_sql(
        full_df.filter("caught_up").drop("caught_up"),
        BRONZE_FROM_ALL_MESSAGES,
        awkward_dir,
    )
    partial_df = ingestion.drain_until_timeout(spark, awkward_dir, seconds=0).filter(
        "NOT caught_up"
    )
    assert (
        set()
        < set(collect_sorted_rows(partial_df, *ingest.LINEAGE_COLUMNS))
        < set(collect_sorted_rows(full_df, *ingest.LINEAGE_COLUMNS))
    )


def test_falls_back_to_export_when_services_are_not_configured(spark, awkward_dir):
    loaded_df = ingestion.load_from_live_services(spark, awkward_dir)
    lineage_df = loaded_df.select("id", "document_source", "broker")
    assert_matches_sql(lineage_df, IDS_LOADED_WITHOUT_SERVICES, awkward_dir)


def test_kafka_uses_sasl_only_with_both_username_and_password(spark):
    # The broker address and credentials are dummy values.
    settings = {"servers": "broker.example:9092", "caFile": "c"}
    settings |= {"username": "me", "password": 'p"w'}
    session = create_isolated_session(
        spark, {f"{services.KAFKA}.{k}": v for k, v in settings.items()}
    )
    topic = services.get_kafka_topic(session)
    options = topic.read_options()
    assert options.pop("kafka.sasl.jaas.config").endswith(
        'username="me" password="p\\"w";'
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.location": "c",
        "subscribe": "data_ingestion",
        "startingOffsets": "earliest",
    }
    assert 'p"w' not in repr(topic)
    assert KafkaTopic(spark, "b", username="me").client_options() == {
        "kafka.bootstrap.servers": "b",
        "kafka.security.protocol": "PLAINTEXT",
    }


def test_kafka_records_map_to_topic_schema_with_utc_timestamps(spark):
    session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Asia/Ho_Chi_Minh"}
    )
    kafka_df = session.sql(
        """SELECT 5L AS offset, 1 AS partition, binary('{}') AS value,
        TIMESTAMP '2025-06-01 12:00:00Z' AS timestamp"""
    )
    assert from_kafka(kafka_df).dtypes == list(TOPIC.types.items())
    assert collect_sorted_rows(from_kafka(kafka_df)) == [
        (5, 1, b"{}", datetime(2025, 6, 1, 12))
    ]


def test_mongodb_pipeline_projects_document_schema_columns():
    options = mongodb_options("mongodb://store.example", "homes", "listings")
    (stage,) = json.loads(options["aggregation.pipeline"])
    assert list(stage["$project"]) == DOCUMENTS.columns
