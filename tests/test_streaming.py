"""Test the streaming jobs, restarting them for each delivery and replaying the last micro-batch."""

from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import write_table
from tests.files import build_data_archive
from tests.support import assert_rows, count_shuffled_rows_in_plan, create_input_df
from wavebook.functions.questionnaire import fair_or_poor
from wavebook.streaming.interviews import IntakeCounts, LabelledInterviews
from wavebook.streaming.prevalence import MAX_FOLDERS_PER_YEAR, LivePrevalence
from wavebook.streaming.releases import ReleaseLoader
from wavebook.streaming.streams import deduplicate_stream, read_stream, start


@pytest.fixture
def deliver(spark, tmp_path):
    def ingest_and_replay(job, table, *rows):
        input_dir = str(tmp_path / "inbox")
        create_input_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job.start(read_stream(spark, input_dir, table)).awaitTermination()
        # Simulate a crash between the write and the checkpoint commit so the batch is replayed.
        commits_dir = Path(job.progress, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        job.start(read_stream(spark, input_dir, table)).awaitTermination()

    return ingest_and_replay


def make_interview_row(record_id, timestamp, **overrides):
    received_at = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    defaults = {
        "survey_year": 2020,
        "_state": 1.0,
        "seqno": float(record_id),
        "_llcpwt": 2.0,
    }
    return {"record_id": record_id, "received_at": received_at, **defaults, **overrides}


def test_records_are_deduplicated_and_labelled_by_survey_year(spark, tmp_path, deliver):
    entry = {"format_name": "GENHLTH", "code": "4"}
    labels = [
        entry | {"survey_year": year, "code_label": f"Fair {year}"}
        for year in (2020, 2024)
    ]
    job = LabelledInterviews(
        spark, str(tmp_path), create_input_df(spark, "code_labels", labels)
    )
    duplicate = make_interview_row(1, "2024-05-01", genhlth=4.0)
    deliver(job, "interviews", duplicate, duplicate)
    deliver(
        job, "interviews", duplicate, make_interview_row(2, "2020-01-01", genhlth=9.0)
    )
    assert_rows(
        job.read().select("record_id", "genhlth_lbl"), [(1, "Fair 2020"), (2, None)]
    )


def test_skewed_keys_are_deduplicated_before_shuffle(spark, tmp_path):
    key = "CASE WHEN id % 1000 = 0 THEN id WHEN id % 2 = 0 THEN -1 END"
    df = spark.range(0, 60_000, 1, 3).selectExpr(
        f"{key} AS record_id", f"string({key}) AS note"
    )
    df.write.parquet(f"{tmp_path}/inbox")
    stream = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
    writer = deduplicate_stream(stream, "record_id").writeStream.option(
        "path", f"{tmp_path}/out"
    )
    query = start(writer, f"{tmp_path}/progress", None)
    query.awaitTermination()

    expected = [(n, f"{n}") for n in [-1, *range(0, 60_000, 1000)]] + [(None, None)]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
    plan = query._jsq.streamingQuery().lastExecution().executedPlan()
    assert len(expected) <= count_shuffled_rows_in_plan(plan) < 100


def test_corrections_retract_earlier_answers_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    job = LivePrevalence(spark, str(tmp_path), fair_or_poor())
    high_weight = make_interview_row(1, "2020-02-01", genhlth=5.0, _llcpwt=1e18)
    other_state = make_interview_row(3, "2020-02-01", genhlth=4.0, _state=2.0)
    deliver(
        job,
        "interviews",
        high_weight,
        make_interview_row(2, "2020-02-01", genhlth=1.0),
        other_state,
    )
    assert job.read().count() == 2
    newer_update = make_interview_row(4, "2021-01-01", genhlth=2.0, seqno=1.0)
    stale_update = make_interview_row(5, "2020-01-01", genhlth=5.0, seqno=2.0)
    nonresponse_update = other_state | {"record_id": 6, "genhlth": 9.0}
    deliver(job, "interviews", newer_update, stale_update, nonresponse_update)
    assert_rows(job.read(), [(2020, 1.0, 2, 4.0, 0.0)])


def test_estimates_recover_from_failure_between_table_writes(spark, tmp_path, deliver):
    job = LivePrevalence(spark, str(tmp_path), fair_or_poor())
    deliver(
        job, "interviews", make_interview_row(1, "2020-02-01", genhlth=5.0, _llcpwt=0.1)
    )
    correction = make_interview_row(
        2, "2020-03-01", genhlth=1.0, seqno=1.0, _llcpwt=0.3
    )
    with patch.object(job.versions, "append", side_effect=OSError("on purpose")):
        with pytest.raises(StreamingQueryException, match="on purpose"):
            deliver(job, "interviews", correction)
    deliver(
        job, "interviews", make_interview_row(3, "2020-04-01", genhlth=4.0, _llcpwt=0.9)
    )
    assert_rows(job.read(), [(2020, 1.0, 2, 1.2, 0.75)])


def test_respondent_log_stays_bounded_across_many_batches(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    for i in range(30):
        day = f"2020-01-{i + 1:02}"
        health = 5.0 if i == 29 else 1.0
        (input_dir / f"{i}").mkdir(parents=True)
        correction = make_interview_row(i, day, genhlth=health, seqno=i % 2.0)
        write_table(input_dir / f"{i}", "interviews", [correction])
    job = LivePrevalence(spark, str(tmp_path), fair_or_poor())
    job.start(
        read_stream(spark, f"{input_dir}/*", "interviews", files_per_batch=1)
    ).awaitTermination()
    assert_rows(job.read(), [(2020, 1.0, 2, 4.0, 0.5)])
    assert (
        job.versions.has_batch(29) and len(job.versions.paths()) <= MAX_FOLDERS_PER_YEAR
    )
    assert job.versions.read().count() <= MAX_FOLDERS_PER_YEAR + 1


def test_stream_labelling_handles_dictionary_too_large_to_inline(
    spark, tmp_path, deliver
):
    entry = {"survey_year": 2020, "format_name": "KIDS"}
    labels = [
        entry | {"code": str(code), "code_label": f"Code {code}"}
        for code in range(2000)
    ]
    job = LabelledInterviews(
        spark, str(tmp_path), create_input_df(spark, "code_labels", labels)
    )
    deliver(job, "interviews", make_interview_row(1, "2020-05-01", kids=1500.0))
    assert_rows(job.read().select("record_id", "kids_lbl"), [(1, "Code 1500")])


def test_intake_is_counted_by_utc_month_in_any_session_time_zone(
    spark, tmp_path, deliver
):
    job = IntakeCounts(spark, str(tmp_path))
    on_time = make_interview_row(1, "2021-06-30T23:59:59", callend=2.0)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        deliver(job, "interviews", on_time, make_interview_row(2, "2021-07-01"))
        deliver(job, "interviews", on_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_rows(
        job.read(), [(date(2021, 6, 1), 1.0, 2, 2, 0), (date(2021, 7, 1), 1.0, 1, 0, 1)]
    )


def test_release_is_relabelled_when_higher_priority_source_arrives(
    spark, tmp_path, deliver
):
    paths = {
        "xpt_zip": "/a.zip",
        "format_sas": "/format.sas",
        "sasout_sas": "/reader.sas",
    }
    releases = [
        {"release_id": i, "survey_year": 2020, "base_url": "", **paths} for i in (1, 2)
    ]
    job = ReleaseLoader(
        spark, str(tmp_path), create_input_df(spark, "releases", releases)
    )

    def ingest(*files):
        columns = ("file_id", "release_id", "file_name", "file_bytes")
        deliver(job, "raw_files", *(dict(zip(columns, file)) for file in files))
        return job.waves.read().drop("YEAR", "ROW_NUMBER")

    data = build_data_archive([("SEX", "num", 8)], [[2]])
    comments = (3, 1, "reader.sas", b"LABEL SEX='s'; /* 2='WOMAN' */")
    stored = ingest(
        (1, 1, "a.zip", data), (2, 2, "a.zip", data), comments, (4, 9, "a.zip", data)
    )
    assert_rows(stored, [(1, 2, "WOMAN"), (2, 2, None)])
    stored = ingest((5, 1, "format.sas", b"VALUE SEX 2='Woman';"))
    assert_rows(stored, [(1, 2, "Woman"), (2, 2, None)])
    report_df = spark.read.parquet(f"{job.reports}/load_releases/*").distinct()
    assert_rows(report_df, [(9, "a.zip", "unlisted")])


def test_late_labels_do_not_rewrite_up_to_date_releases(spark, tmp_path):
    paths = {
        "xpt_zip": "/a.zip",
        "format_sas": "/format.sas",
        "sasout_sas": "/reader.sas",
    }
    releases = [
        {"release_id": i, "survey_year": 2020, "base_url": "", **paths}
        for i in (1, 2, 3)
    ]
    job = ReleaseLoader(
        spark, str(tmp_path), create_input_df(spark, "releases", releases)
    )

    def ingest(*files):
        columns = ("file_id", "release_id", "file_name", "file_bytes")
        rows = [
            dict(zip(columns, (file_id, *file))) for file_id, file in enumerate(files)
        ]
        job.apply_batch(create_input_df(spark, "raw_files", rows), 0)
        return dict(job.waves.releases().select("release_id", "write_batch").collect())

    data = (
        "a.zip",
        build_data_archive([("SEX", "num", 8), ("KIDS", "num", 8)], [[2, 1]]),
    )
    formats = ("format.sas", b"VALUE SEX 2='Woman';")
    comments = ("reader.sas", b"LABEL KIDS='k'; /* 1='ONE' */")
    batches_before = ingest(
        (1, *data), (2, *data), (3, *data), (1, *formats), (2, *comments)
    )
    batches_after = ingest((2, *formats))
    assert (
        batches_after[1] == batches_before[1] and batches_after[2] != batches_after[3]
    )
    stored = job.waves.read().drop("YEAR", "ROW_NUMBER")
    assert stored.columns == ["RELEASE_ID", "SEX", "SEX_lbl", "KIDS"]
    assert_rows(stored, [(1, 2, "Woman", 1), (2, 2, "Woman", 1), (3, 2, None, 1)])
