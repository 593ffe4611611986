"""Test that a Python worker holds only a few MB of synthetic input, regardless of file count."""

from unittest.mock import patch

import pytest

from tests.files import build_data_archive
from tests.test_loading import load
from tests.test_many_files import stage_year
from wavebook.session import limit_arrow_batches, local_frame
from wavebook.sources import release_waves, xport
from wavebook.sources.files import map_files
from wavebook.sources.release_waves import decode_wave
from wavebook.sources.transport_scan import TransportFiles
from wavebook.sources.wave_store import WaveStore

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark):
    """Yield a session with the default Arrow batch size whose tasks fail on batches over 6 MB."""
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_sizes(batches):
        for batch in batches:
            if batch.nbytes > 6 << 20:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: check_sizes(func(check_sizes(batches))), schema
        )

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    with patch.object(dataframe_cls, "mapInArrow", map_with_size_check):
        yield spark
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_map_files_limits_input_and_output_batch_size(session):
    files = session.range(0, 200, 1, 1).selectExpr(
        "binary(repeat('x', 100000)) AS content"
    )
    copies = map_files(files, lambda content: [(content,)], ["content"], "copy binary")
    assert copies.selectExpr("sum(length(copy))").first()[0] == 200 * 100000


def test_user_configured_batch_size_is_preserved(session):
    session.conf.set(MAX_BATCH_BYTES_KEY, "1048576b")
    limit_arrow_batches(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1048576b"


def generate_large_releases():
    """Return 40 releases for one year, each about 0.5 MB uncompressed."""
    archive = build_data_archive(
        [("A", "num", 8), ("NOTE", "char", 200)], [[1, "note"]] * 2500
    )
    return [(n, 2020, archive, b"VALUE A 1='Yes';") for n in range(40)]


def test_staged_blocks_are_decoded_in_small_batches(session, tmp_path):
    blocks, shape = stage_year(session, tmp_path, *generate_large_releases())
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    assert (
        decode_wave(blocks, shape).filter("A_lbl = 'Yes' AND NOTE = 'note'").count()
        == 100000
    )


def test_every_load_step_limits_batch_size(session, tmp_path):
    store = WaveStore(session, str(tmp_path / "waves"))
    load(store, *generate_large_releases())
    assert store.read().filter("A_lbl = 'Yes'").count() == 100000


def test_releases_with_disjoint_schemas_are_null_padded_in_small_batches(
    session, tmp_path
):
    def make_release(n):
        return n, 2020, build_data_archive([(f"V{n}", "num", 8)], [[n]] * 1000), b""

    store = WaveStore(session, str(tmp_path / "waves"))
    load(store, *generate_large_releases(), *map(make_release, range(100, 200)))
    counts = store.read().selectExpr(
        "count(*)", "count(A_lbl)", "count(V150)", "max(V150)"
    )
    assert counts.first() == (200000, 100000, 1000, 150)


@pytest.mark.parametrize("n_releases, n_rows", [(1, 60_000), (30, 2000)])
def test_long_labels_are_looked_up_in_small_batches(
    spark, tmp_path, monkeypatch, n_releases, n_rows
):
    def check_label_size(columns):
        if columns["A_lbl"].nbytes > 6 << 20:
            raise MemoryError(f"Labels of {columns['A_lbl'].nbytes} bytes")
        return columns

    def map_with_size_check(blocks, decode, schema):
        return xport.map_blocks(
            blocks, lambda chunk: map(check_label_size, decode(chunk)), schema
        )

    monkeypatch.setattr(release_waves, "map_blocks", map_with_size_check)
    rows = [[n % 2, n] for n in range(1, n_rows + 1)]
    archive = build_data_archive([("A", "num", 3), ("N", "num", 8)], rows)
    format_program = f"VALUE A 0='{'0' * 500}' 1='{'1' * 500}';".encode()
    store = WaveStore(spark, str(tmp_path / "waves"))
    load(store, *((n, 2020, archive, format_program) for n in range(n_releases)))
    valid_df = store.read().filter(
        "N = ROW_NUMBER AND A_lbl = repeat(string(ROW_NUMBER % 2), 500)"
    )
    counts = valid_df.selectExpr("count(*)", "count(DISTINCT RELEASE_ID, ROW_NUMBER)")
    assert counts.first() == (60_000, 60_000)


def test_transport_scan_limits_batch_size(session):
    archives = [
        (release_id, archive) for release_id, _, archive, _ in generate_large_releases()
    ]
    files = local_frame(
        session, archives, "file_id bigint, file_bytes binary"
    ).coalesce(1)
    assert (
        TransportFiles(files).read("utf-8").filter("A = 1 AND NOTE = 'note'").count()
        == 100000
    )


def test_wide_file_headers_count_towards_batch_size(session):
    variables = [(f"V{n}", "num", 3, "A question".ljust(40, "?")) for n in range(500)]
    archive = build_data_archive(variables, [[1] * 500])
    archives = [(n, archive) for n in range(300)]
    files = local_frame(
        session, archives, "file_id bigint, file_bytes binary"
    ).coalesce(1)
    assert (
        TransportFiles(files).read(columns=["V499"]).filter("V499 = 1").count() == 300
    )
