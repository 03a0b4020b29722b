"""Test that streaming output is unaffected by batching, arrival order, restarts or mid-batch failures."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendloom.sources.feeds import FEEDS
from spendloom.sources.tables import open_tables
from spendloom.storage.folders import Folder
from spendloom.streaming import ingest
from spendloom.streaming.arrivals import read_file_stream, replay
from spendloom.streaming.jobs import STREAM_JOBS
from spendloom.streaming.upserts import UpsertTable
from tests.odd_lines import validate_lines
from tests.support import (
    assert_same_rows,
    assert_same_table,
    day,
    run_reference_sql,
    create_df,
    create_raw_dfs,
    create_raw_table,
    read_raw_rows,
    stopping,
    to_tuples,
)


def write_input_file(input_dir: Path, table: str, rows: list[dict]) -> None:
    table_dir = input_dir / table
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_raw_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def catch_up(spark, job_name: str, base_dir: Path, static_tables):
    return (
        STREAM_JOBS[job_name]
        .follow(spark, str(base_dir), static_tables)
        .catch_up(str(base_dir / "output"))
    )


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash just before Spark records the last batch in the checkpoint commit log."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarts_and_batch_replays_are_idempotent(spark, odd, tmp_path, name):
    for run_index in range(2):
        for table in STREAM_JOBS[name].streamed:
            write_input_file(tmp_path, table, read_raw_rows(odd, table)[run_index::2])
        actual_df = catch_up(spark, name, tmp_path, open_tables(spark, odd))
        delete_last_commit(tmp_path / "output")
    assert_same_table(actual_df, run_reference_sql(odd, f"stream_{name}"))


def test_late_rows_update_and_retract_alerts_after_mid_batch_failure(spark, tmp_path):
    static_tables = create_raw_dfs(
        spark, campaign_metadata=[{"campaign_id": 1, "budget_usd": 100.0}]
    )

    def run_alerts_job():
        alerts_df = catch_up(spark, "budget_alerts", tmp_path, static_tables)
        return sorted(to_tuples(alerts_df.select("threshold_pct", "crossed_on")))

    base_row = {
        "campaign_id": 1,
        "report_date": day(5),
        "impressions": 1,
        "cost_micros": 90 * 10**6,
    }
    write_input_file(tmp_path, "google_ads_daily", [base_row])
    write_input_file(tmp_path, "meta_ads_daily", [])
    assert run_alerts_job() == [(50, day(5)), (80, day(5))]

    write_input_file(
        tmp_path,
        "google_ads_daily",
        [{**base_row, "impressions": 2, "cost_micros": 10**6}],
    )
    with stopping(UpsertTable, "upsert", at_call=2):
        run_alerts_job()
    assert run_alerts_job() == []

    write_input_file(
        tmp_path,
        "meta_ads_daily",
        [{"campaign_id": 1, "report_date": day(2), "spend_usd": 80.0}],
    )
    assert run_alerts_job() == [(50, day(2)), (80, day(5))]


def test_late_row_merges_two_delivery_runs(spark, tmp_path):
    def process_days(*offsets: int):
        base_row = {"campaign_id": 1, "ad_id": "a", "impressions": 10}
        write_input_file(
            tmp_path,
            "meta_ads_daily",
            [{**base_row, "report_date": day(n)} for n in offsets],
        )
        return catch_up(spark, "ad_delivery_runs", tmp_path, {}).drop(
            "campaign_id", "ad_id"
        )

    assert_same_rows(
        process_days(0, 1, 3), [(day(0), day(1), 20, 0), (day(3), day(3), 10, 0)]
    )
    assert_same_rows(process_days(2, 0), [(day(0), day(3), 50, 0)])


def test_compaction_preserves_upserts(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    expected = {}
    for batch_id in range(7):
        upsert_key = [None, 1, 2][batch_id % 3]
        delete_key = [2, None, 1, 3][batch_id % 4]
        expected.pop(delete_key, None)
        expected[upsert_key] = batch_id
        table = UpsertTable(folder, fold_at=2)
        updates_df = create_df(spark, "key INT, value INT", [(upsert_key, batch_id)])
        table.upsert(
            batch_id, updates_df, ["key"], create_df(spark, "key INT", [(delete_key,)])
        )
        assert_same_rows(table.read(), expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = UpsertTable(Folder(spark, str(tmp_path)), fold_at=2, bucket_by=["key"])
    for batch_id in range(3):
        updates_df = spark.range(200).selectExpr(
            "nullif(id, 0) AS key", f"{batch_id} AS value"
        )
        table.upsert(batch_id, updates_df, ["key"])
    actual_df = table.read(create_df(spark, "key BIGINT", [(7,), (None,)]))
    assert_same_rows(actual_df, [(7, 2), (None, 2)])
    assert len(actual_df.inputFiles()) <= len(table.read().inputFiles()) / 4
    assert table.read(create_df(spark, "key BIGINT", [])).isEmpty()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_once_across_micro_batches(spark, odd, tmp_path, files):
    rows = read_raw_rows(odd, "store_visits")
    for file_index in range(files):
        write_input_file(tmp_path, "store_visits", rows[file_index::files])
    batches = []
    writer = replay(spark, str(tmp_path / "store_visits"), "store_visits").writeStream
    writer.foreachBatch(lambda batch_df, _: batches.append(to_tuples(batch_df)))
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert len(batches) == 3
    assert_same_rows(sum(batches, []), create_raw_table("store_visits", rows))


def test_every_line_is_ingested_exactly_once(spark, odd, tmp_path):
    lines = read_raw_rows(odd, "landing_lines")
    output_dir = tmp_path / "output"
    for run_index in range(2):
        write_input_file(tmp_path, "landing_lines", lines[run_index::2])
        stream_df = read_file_stream(
            spark, str(tmp_path / "landing_lines"), "landing_lines"
        )
        ingest.start_ingest(stream_df, str(output_dir)).awaitTermination()
        delete_last_commit(output_dir)

    validation_results = validate_lines(lines)
    for feed in FEEDS:
        valid_lines = (
            line
            for line in validation_results
            if line["feed"] == feed.name and not line["reason"]
        )
        expected = [
            (line["file_id"], line["line_no"], *line["values"]) for line in valid_lines
        ]
        assert_same_rows(
            spark.read.parquet(str(output_dir / feed.table)).drop("batch"), expected
        )
    counts = Counter(
        (line["file_id"], line["feed"], not line["reason"])
        for line in validation_results
    )
    file_keys = {key[:2] for key in counts}
    expected = [
        (*file_key, counts[*file_key, True], counts[*file_key, False])
        for file_key in file_keys
    ]
    assert_same_rows(ingest.build_ingest_report(spark, str(output_dir)), expected)
