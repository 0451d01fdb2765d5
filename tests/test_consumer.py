"""Tests for the event consumer and producer. The malformed lines are synthetic."""

import json
import os
import random
import re
import threading
import time
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from goalpost.functions.outsized_json import parse_json_object
from goalpost.sources.batch_log import BatchLog
from goalpost.sources.table import MissingTableError
from goalpost.sources.topic import Topic
from goalpost.streaming import consumer, health, producer, validation
from goalpost.streaming.consumer import Tally, consume
from goalpost.vocabulary import EVENT_FIELDS
from tests.awkward_exports import make_event_line
from tests.support import assert_same_rows, get_parquet_mtimes, create_df, collect_rows

VALID_EVENT = make_event_line()


@pytest.fixture
def topic(spark, tmp_path):
    return Topic(spark, str(tmp_path / "topic"))


def send(topic, *lines):
    """Add a file to the topic atomically, as producers are required to do."""
    Path(topic.path).mkdir(exist_ok=True)
    temp_file = Path(topic.path, ".draft")
    temp_file.write_text("\n".join(lines) + "\n", encoding="utf-8")
    temp_file.rename(temp_file.with_name(f"{uuid.uuid4()}.jsonl"))


def stored_rows(lake):
    sinks = consumer.landed_events(lake), consumer.quarantined_events(lake)
    return tuple(sink.read().count() for sink in sinks)


def test_validation_reports_first_matching_rejection_reason(spark):
    expected = {
        " \xa0\t": "blank",
        f"\t{VALID_EVENT} ": "accepted",
        make_event_line(
            id_municipio="6100001", taxa_alfabetizacao="1e2", evento_id='""'
        ): "accepted",
        make_event_line(
            origem=r'"\ud800"', ano='"next"', taxa_alfabetizacao="0"
        ): "accepted",
        make_event_line(tipo="null", ano=None, id_municipio='"1"'): "missing_tipo",
        make_event_line(ano=None, Ano="2028", old='{"ano": 1}'): "missing_ano",
        make_event_line(
            id_municipio="6100001.0", taxa_alfabetizacao="101"
        ): "bad_entity_id",
        make_event_line(id_municipio="6100001e0"): "bad_entity_id",
        make_event_line(id_municipio='" 610001"'): "bad_entity_id",
        make_event_line(taxa_alfabetizacao='"50"'): "bad_rate",
        make_event_line(taxa_alfabetizacao="true"): "bad_rate",
        make_event_line(taxa_alfabetizacao="1e999"): "bad_rate",
        make_event_line(media_portugues="NaN"): "invalid_json",
        make_event_line(extra='[{"a": 1, "a": 1}]'): "invalid_json",
        **dict.fromkeys(
            [
                VALID_EVENT[:-1],
                VALID_EVENT + VALID_EVENT,
                f"{VALID_EVENT},1]",
                f"[{VALID_EVENT}]",
                "5",
            ],
            "invalid_json",
        ),
    }
    lines_df = create_df(spark, "payload string", [(line,) for line in expected])
    assert (
        dict(collect_rows(validation.validate_lines(lines_df), "payload", "outcome"))
        == expected
    )


def test_events_exceeding_json_parser_limits_are_validated_normally(spark):
    deeply_nested = "[" * 30_000 + "]" * 30_000
    expected = {
        make_event_line(extra=deeply_nested): "accepted",
        make_event_line(extra="9" * 1100): "accepted",
        make_event_line(**{"n" * 60_000: "true"}): "accepted",
        make_event_line(origem=f'"{"x" * 21_000_000}"'): "accepted",
        make_event_line(extra=deeply_nested, tipo="null"): "missing_tipo",
        make_event_line(extra=deeply_nested, taxa_alfabetizacao='"50"'): "bad_rate",
        make_event_line(extra=deeply_nested[:-1]): "invalid_json",
    }
    lines_df = create_df(spark, "no int, payload string", enumerate(expected))
    validated_df = validation.validate_lines(lines_df).withColumns(
        validation.decoded_fields()
    )
    rows = sorted(
        collect_rows(validated_df.selectExpr("no", "outcome", "year", "length(origin)"))
    )
    assert [row[1] for row in rows] == list(expected.values()) and rows[3][2:] == (
        2028,
        21_000_000,
    )
    profile_df = health.profile_json_fields(
        lines_df.filter("no < 2").selectExpr("*", "now() AS appended_at")
    )
    undeclared_df = profile_df.filter("NOT declared").select("field_name", "json_type")
    assert_same_rows(undeclared_df, [("extra", "array"), ("extra", "number")])


def test_oversized_json_parser_is_as_strict_as_reference_parser():
    rng = random.Random(3)
    sample = '{"a": [1, -2.5e3, {"b": null, "c": []}, "x\\n"], "b": {}, "c": true}'
    for _ in range(20_000):
        chars = list(sample)
        for _ in range(rng.randint(0, 2)):
            chars[rng.randrange(len(chars))] = rng.choice([*'{}[],:"0.eb- ', ""])
        line = "".join(chars)
        assert (parse_json_object(line) is None) == (
            reference_event_status(line) == "invalid_json"
        ), line


def test_backdated_file_is_ingested_exactly_once_after_restart(topic, lake):
    send(topic, VALID_EVENT)
    consume(topic, lake, idle_seconds=None)
    backfill = Path(topic.path, "backfill.jsonl")
    backfill.write_text(f"{VALID_EVENT}\n" * 3)
    os.utime(backfill, (0, time.time() - 365 * 24 * 3600))
    assert [consume(topic, lake, idle_seconds=None).accepted for _ in range(2)] == [
        3,
        0,
    ]


def test_consume_raises_when_topic_path_is_a_file(topic, lake):
    Path(topic.path).write_text(VALID_EVENT)
    with pytest.raises(NotADirectoryError, match="whole files"):
        consume(topic, lake, idle_seconds=None)


def reference_event_status(line):
    def reject(value):
        raise ValueError(value)

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        event = json.loads(
            line, parse_constant=reject, object_pairs_hook=require_unique_keys
        )
    except ValueError:
        return "invalid_json"
    for name in validation.REQUIRED_FIELDS:
        if event.get(name) is None:
            return f"missing_{name}"
    if not re.fullmatch("[0-9]{7}", str(event["id_municipio"])):
        return "bad_entity_id"
    rate = event["taxa_alfabetizacao"]
    return "accepted" if type(rate) in (int, float) and 0 <= rate <= 100 else "bad_rate"


def test_validation_matches_strict_reference_on_fuzzed_lines(spark):
    rng = random.Random(11)
    fuzz_tokens = [
        *'{}[]",:\\ \t\n\x00\xa0-+.eE019/#',
        "",
        "",
        "null",
        "true",
        "NaN",
        '"a":1,',
        "\\u0031",
    ]
    lines = set()
    for _ in range(20_000):
        line = rng.choice(
            [VALID_EVENT, make_event_line(id_municipio="6100001", extra='[{"a": 1}]')]
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(fuzz_tokens)
                + line[pos + rng.choice([0, 0, 1, 4]) :]
            )
        lines.add(line)
    validated_df = validation.validate_lines(
        create_df(spark, "payload string", zip(lines))
    )
    expected = [(line, reference_event_status(line)) for line in lines]
    assert_same_rows(validated_df.select("payload", "outcome"), expected)


def test_restart_reads_only_new_lines_and_replay_reads_all(topic, lake):
    send(topic, *[VALID_EVENT] * 5, "", " { ")
    assert consume(topic, lake, batch_size=2, idle_seconds=None) == Tally(
        1, 7, 1, 5, 1, 7, 1
    )
    assert len(get_parquet_mtimes(consumer.landed_events(lake).path)) == 3
    (reject_file,) = Path(consumer.quarantined_events(lake).path).rglob("*.json")
    reject = json.loads(reject_file.read_text())
    assert (reject["reason"], reject["content"]) == ("invalid_json", "{") and reject[
        "received_at"
    ]

    send(topic, "5")
    assert consume(topic, lake, idle_seconds=None) == Tally(
        1, 1, rejected=1, last_offset=8
    )
    assert consume(topic, lake, idle_seconds=None) == Tally(1, last_offset=8)
    assert stored_rows(lake) == (5, 2)

    consume(topic, lake, idle_seconds=None, replay=True, files_per_batch=1)
    assert stored_rows(lake) == (10, 4)
    assert collect_rows(consumer.read_run_metrics(lake)) == [
        (run, 8, 1, 5, 2, 8, 1) for run in (1, 2)
    ]


def test_line_offsets_are_sequential_across_files_and_splits(topic, lake, configure):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    for start in (1, 101, 201):
        send(
            topic,
            *[make_event_line(evento_id=str(n)) for n in range(start, start + 100)],
        )
        time.sleep(0.02)
    consume(topic, lake, idle_seconds=None, files_per_batch=2)
    landed_df = consumer.landed_events(lake).read().select("line_offset", "event_id")
    assert_same_rows(landed_df, [(offset, str(offset)) for offset in range(1, 301)])


def test_batch_retry_after_crash_is_idempotent(topic, lake, monkeypatch):
    def crash_after_both_sinks(log, *args, **kwargs):
        original_append(log, *args, **kwargs)
        if log.file_format == "json":
            raise OSError("crash")

    original_append = BatchLog.append
    send(topic, VALID_EVENT, VALID_EVENT, "junk")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "append", crash_after_both_sinks)
        consume(topic, lake, idle_seconds=None)
    assert stored_rows(lake) == (2, 1)
    send(topic, VALID_EVENT)
    assert consume(topic, lake, idle_seconds=None) == Tally(1, 4, 0, 3, 1, 4, 2)
    assert stored_rows(lake) == (3, 1)


def test_consumer_waits_for_topic_reads_new_files_and_stops_when_idle(
    topic, lake, monkeypatch
):
    def append_and_schedule_send(log, *args, **kwargs):
        monkeypatch.undo()
        log.append(*args, **kwargs)
        threading.Timer(1, send, [topic, VALID_EVENT, VALID_EVENT]).start()

    assert consume(topic, lake, idle_seconds=0.1) == Tally(1)
    monkeypatch.setattr(BatchLog, "append", append_and_schedule_send)
    threading.Timer(0.5, send, [topic, VALID_EVENT]).start()
    assert consume(topic, lake, idle_seconds=3) == Tally(
        1, 3, accepted=3, last_offset=3, batches=2
    )


def test_consumer_drains_pending_events_before_stopping(topic, lake):
    stop_event = threading.Event()
    stop_event.set()
    assert consume(topic, lake, idle_seconds=0, stop=stop_event) == Tally(1)
    send(topic, VALID_EVENT)
    assert consume(topic, lake, idle_seconds=0, stop=stop_event).accepted == 1


def test_recovery_writes_repaired_events_without_modifying_quarantine(
    topic, lake, areas
):
    repairable = make_event_line(id_municipio="100001", taxa_alfabetizacao='" 61,5 "')
    send(
        topic, repairable, make_event_line(id_municipio='"990001"'), "junk", VALID_EVENT
    )
    consume(topic, lake, idle_seconds=None)
    quarantine_before = collect_rows(consumer.quarantined_events(lake).read())
    attempts_df = health.recover_quarantine(lake, areas).select(
        "entity_id", "rate", "recovered"
    )
    assert_same_rows(attempts_df, [("0100001", 61.5, True), (None, 61.5, False)])
    recovered_df = lake.silver(health.RECOVERED_TABLE).read()
    assert collect_rows(recovered_df, "event_id", "year", "rate") == [
        ("e-1", 2028, 61.5)
    ]
    assert collect_rows(consumer.quarantined_events(lake).read()) == quarantine_before

    updates_df = consumer.as_updates(consumer.landed_events(lake).read())
    assert collect_rows(updates_df, "published_at") == [(datetime(2028, 12, 1, 10),)]


def test_published_events_are_appended_and_accepted_by_consumer(published, topic, lake):
    with pytest.raises(MissingTableError):
        producer.publish_baseline(lake, topic.path)
    producer.publish_baseline(published, topic.path)
    initial_payloads = set(collect_rows(topic.read(), "payload"))
    producer.publish_baseline(published, topic.path)
    assert initial_payloads < set(collect_rows(topic.read(), "payload"))

    events = [json.loads(line) for (line,) in collect_rows(topic.read(), "payload")]
    assert len({uuid.UUID(event["evento_id"]) for event in events}) == 8
    assert list(events[0]) == list(EVENT_FIELDS)
    assert datetime.fromisoformat(events[0]["publicado_em"]).utcoffset() == timedelta(0)
    assert consume(topic, lake, idle_seconds=None).accepted == 8
