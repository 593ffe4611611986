"""Test concurrent reads and writes on a wave store or table, and recovery from writer failures."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event, Lock
from unittest.mock import DEFAULT, patch

import pytest

from tests.support import assert_rows, get_file_mtimes, collect_rows
from tests.test_loading import assert_store_matches_duckdb
from tests.test_stores import put
from wavebook import storage
from wavebook.plans.cataloging import register_year_views
from wavebook.sources import footers, lease, snapshots, staging, yearly_files
from wavebook.sources.lease import LeaseError
from wavebook.sources.stored_table import StoredTable
from wavebook.sources.wave_store import WaveFolder, WaveStore
from wavebook.sources.yearly_files import open_years


@pytest.fixture
def short_leases(monkeypatch):
    monkeypatch.setattr(lease, "LEASE_SECONDS", 1.0)


def version(store, version_id, years=(2001, 2002)):
    return [
        put(store, year, f"v{version_id}", [f"{version_id} AS version"], 3)
        for year in years
    ]


def test_commits_are_atomic_for_polling_reader(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "waves"))
    store.commit(version(store, 0))

    def replace_both_years():
        for version_id in range(1, 21):
            store.commit(version(store, version_id), replace_years=[2001, 2002])

    seen_versions = []
    with ThreadPoolExecutor(1) as pool:
        writer_future = pool.submit(replace_both_years)
        while not writer_future.done():
            reader = WaveStore(spark, store.root)
            assert reader.years() == [2002, 2001]
            versions = [version_id for _, version_id in collect_rows(reader.read())]
            assert versions == versions[:1] * 6
            seen_versions.append(versions[0])
        writer_future.result()
    assert seen_versions == sorted(seen_versions) and len(set(seen_versions)) > 2
    assert store.folders() == [(2002, "v20"), (2001, "v20")]
    assert_store_matches_duckdb(store)


@pytest.mark.parametrize("can_link", [True, False], ids=["linked", "copied"])
def test_open_scan_remains_readable_after_partition_overwrite(
    spark, tmp_path, monkeypatch, can_link
):
    monkeypatch.setattr(storage, "is_mounted", lambda path: can_link)
    store = WaveStore(spark, str(tmp_path / "waves"), keep_originals=True)
    store.commit(version(store, 1, [2001]))
    scans = [store.read(), open_years(spark, store.root)[2001]]
    store.commit(version(store, 2, [2001]), replace_years=[2001])
    for scan in scans:
        assert_rows(scan, [(2001, 1)] * 3)
    assert_store_matches_duckdb(store)


@pytest.mark.parametrize("keep_originals", [True, False], ids=["kept", "renamed"])
@pytest.mark.parametrize("n_renames", [0, 1, 2])
def test_only_writers_recover_interrupted_commits(
    spark, tmp_path, keep_originals, n_renames
):
    store = WaveStore(spark, str(tmp_path / "waves"), keep_originals)
    store.commit(version(store, 1, [2001]))
    staged = version(store, 2, [2001])
    with patch.object(
        staging, "hadoop_path", wraps=staging.hadoop_path
    ) as mock_hadoop_path:
        mock_hadoop_path.side_effect = [DEFAULT] * 2 * n_renames + [OSError]
        with pytest.raises(OSError):
            store.commit(staged, replace_years=[2001])

    reader = WaveStore(spark, store.root, keep_originals)
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(reader.read(), [(2001, 1)] * 3)
    assert reader.inventory().count() == 2 and reader.unused_paths() == []
    assert get_file_mtimes(tmp_path) == mtimes_before

    WaveStore(spark, store.root, keep_originals).commit([])
    assert_rows(reader.read(), [(2001, 2)] * 3)
    assert_store_matches_duckdb(reader)


def test_second_writer_fails_or_waits_while_lease_is_held(
    spark, tmp_path, short_leases
):
    first_writer, second_writer = (
        WaveStore(spark, str(tmp_path / "waves")) for _ in range(2)
    )
    staged = version(second_writer, 1, [2001])

    def wait_for_lease_and_commit():
        with second_writer.writing(patience=60):
            second_writer.commit(staged)

    with ThreadPoolExecutor(1) as pool:
        with first_writer.writing():
            with pytest.raises(LeaseError, match="Another writer"):
                second_writer.commit(staged)
            commit_future = pool.submit(wait_for_lease_and_commit)
            time.sleep(2 * lease.LEASE_SECONDS)
            assert first_writer.years() == []
        commit_future.result()
    assert first_writer.years() == [2001]


def test_crashed_writer_lease_expires(spark, tmp_path, short_leases):
    store = WaveStore(spark, str(tmp_path / "waves"))
    staged = version(store, 1, [2001])
    expiry = time.time() + lease.LEASE_SECONDS
    storage.write_json(f"{store.staging.root}/leases/killed.json", expiry)
    store.commit(staged)
    assert time.time() >= expiry and store.years() == [2001]


def test_commit_is_rejected_after_lease_renewal_fails(spark, tmp_path, short_leases):
    store = WaveStore(spark, str(tmp_path / "waves"))
    staged = version(store, 1, [2001])
    with store.writing():
        with patch.object(storage, "write_json", side_effect=OSError):
            time.sleep(1.2 * lease.LEASE_SECONDS)
        with pytest.raises(LeaseError, match="lapsed"):
            store.commit(staged)
    assert store.years() == []


def test_folder_cannot_be_replaced_twice(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "waves"))
    with pytest.raises(ValueError, match="already replaced"):
        store.commit(
            version(store, 2, [2001]), replace_folders=[WaveFolder(2001, "v1")]
        )


def test_store_copied_without_snapshots_is_readable_and_writable(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "waves"))
    store.commit(version(store, 1))
    shutil.copytree(
        tmp_path / "waves", tmp_path / "copy", ignore=shutil.ignore_patterns("_snap*")
    )
    copied_store = WaveStore(spark, str(tmp_path / "copy"))
    assert (
        copied_store.read().count() == 6 and not Path(f"{tmp_path}/copy.work").exists()
    )
    copied_store.commit(version(copied_store, 2, [2001]), replace_years=[2001])
    assert_rows(copied_store.read().distinct(), [(2001, 2), (2002, 1)])


def test_distributed_footer_reads_match_driver_reads(spark, tmp_path, monkeypatch):
    store = WaveStore(spark, str(tmp_path / "waves"))
    store.commit(
        [put(store, 2001 + n % 2, f"v{n}", [f"'x' AS c{n % 3}"], n) for n in range(5)]
    )
    expected = collect_rows(store.inventory())
    monkeypatch.setattr(footers, "MAX_DIRECT_READS", 4)
    with patch.object(footers, "map_files", wraps=footers.map_files) as map_files_spy:
        assert_rows(WaveStore(spark, store.root).inventory(), expected)
    assert map_files_spy.call_count == 1
    sizes_df = store.file_sizes().select("write_batch", "n_rows")
    assert_rows(sizes_df, [(f"v{n}", n) for n in range(5)])


def test_late_renewal_does_not_mask_lease_expiry(tmp_path, short_leases):
    slow_lease, other_lease = (lease.Lease(str(tmp_path)) for _ in range(2))
    original_write_json = storage.write_json
    stalled = Event()
    resumed = Event()

    def stall_once(path, value):
        if not stalled.is_set():
            stalled.set()
            resumed.wait(30)
        original_write_json(path, value)

    with slow_lease.held():
        with patch.object(storage, "write_json", side_effect=OSError):
            time.sleep(0.6 * lease.LEASE_SECONDS)
        with patch.object(storage, "write_json", stall_once):
            stalled.wait(lease.LEASE_SECONDS)
            stalled.set()
            with other_lease.held(patience=30):
                other_lease.confirm()
            resumed.set()
            time.sleep(0.1 * lease.LEASE_SECONDS)
        with pytest.raises(LeaseError, match="lapsed"):
            slow_lease.confirm()


def test_stale_writer_resuming_mid_commit_does_not_undo_newer_commit(
    spark, tmp_path, short_leases
):
    stale_writer, new_writer = (
        WaveStore(spark, str(tmp_path / "waves"), False) for _ in range(2)
    )
    staged_v1 = version(stale_writer, 1)
    staged_v2 = version(new_writer, 2)
    original_exists, moves = storage.exists, []

    def stall_after_first_rename(path):
        if (
            not moves
            and (pending := stale_writer.staging.pending())
            and path == pending[1][0]
        ):
            moves.extend(pending)
            with patch.object(storage, "write_json", side_effect=OSError):
                time.sleep(1.2 * lease.LEASE_SECONDS)
            new_writer.commit(staged_v2, replace_years=[2001, 2002])
        return original_exists(path)

    with patch.object(storage, "exists", stall_after_first_rename):
        with pytest.raises(LeaseError, match="lapsed"):
            stale_writer.commit(staged_v1)
    assert_rows(new_writer.read().distinct(), [(2001, 2), (2002, 2)])
    assert_store_matches_duckdb(new_writer)


def test_concurrent_table_appends_do_not_lose_rows(spark, tmp_path, short_leases):
    original_publish = snapshots.publish

    def publish_with_delay(root, record):
        time.sleep(0.2)
        original_publish(root, record)

    def append_row(row_id):
        StoredTable(spark, str(tmp_path)).append(spark.range(row_id, row_id + 1))

    with patch.object(snapshots, "publish", publish_with_delay), ThreadPoolExecutor(
        6
    ) as pool:
        list(pool.map(append_row, range(6)))
    assert_rows(
        StoredTable(spark, str(tmp_path)).read(), [(row_id,) for row_id in range(6)]
    )


def test_concurrent_read_modify_writes_are_serialized(spark, tmp_path, short_leases):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))

    def increment(table):
        with table.writing():
            table.replace(table.read().selectExpr("id + 1 AS id"))

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(increment, [StoredTable(spark, str(tmp_path)) for _ in range(3)]))
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [(3,)])


@pytest.mark.parametrize("as_views", [False, True], ids=["by_path", "as_views"])
def test_years_opened_together_use_same_snapshot(spark, tmp_path, as_views):
    store = WaveStore(spark, str(tmp_path / "waves"))
    store.commit(version(store, 1))
    pending_commits = [version(store, 2)]
    original_read_year = WaveStore.read_year
    lock = Lock()

    def commit_after_first_read(*args):
        with lock:
            wave_df = original_read_year(*args)
            if pending_commits:
                store.commit(pending_commits.pop(), replace_years=[2001, 2002])
            return wave_df

    with patch.object(WaveStore, "read_year", commit_after_first_read):
        with patch("wavebook.session.CONCURRENT_JOBS", 1):
            waves = (
                register_year_views(store)
                if as_views
                else open_years(spark, store.root)
            )
    assert not pending_commits
    assert_rows(waves[2001].union(waves[2002]).distinct(), [(2001, 1), (2002, 1)])


def test_open_years_skips_uncommitted_and_removed_years(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "waves"))
    store.commit(version(store, 1))
    staged = version(store, 2, [2003, 2004])
    with patch.object(
        staging, "hadoop_path", wraps=staging.hadoop_path
    ) as mock_hadoop_path:
        mock_hadoop_path.side_effect = [DEFAULT] * 2 + [OSError]
        with pytest.raises(OSError):
            store.commit(staged)
    assert open_years(spark, store.root, [2003]) == {}
    assert list(open_years(spark, store.root)) == [2002, 2001]

    store.commit([], replace_years=[2002])
    assert list(open_years(spark, f"{store.root}/YEAR=*")) == [2004, 2003, 2001]


def test_open_years_includes_year_committed_during_listing(spark, tmp_path):
    store = WaveStore(spark, str(tmp_path / "waves"))
    store.commit(version(store, 1, [2001]))
    pending_commits = [version(store, 2)]
    original_by_year = yearly_files._by_year

    def commit_after_listing(*args):
        listing = original_by_year(*args)
        if pending_commits:
            store.commit(pending_commits.pop(), replace_years=[2001])
        return listing

    with patch.object(yearly_files, "_by_year", commit_after_listing):
        waves = open_years(spark, store.root)
    assert {year: wave_df.first()[1] for year, wave_df in waves.items()} == {
        2002: 2,
        2001: 2,
    }


@pytest.mark.parametrize("keep_originals", [True, False], ids=["kept", "renamed"])
def test_pinned_store_ignores_later_commits_and_is_read_only(
    spark, tmp_path, keep_originals
):
    store = WaveStore(spark, str(tmp_path / "waves"), keep_originals)
    store.commit(version(store, 1))
    pinned = store.pinned()
    store.commit(version(store, 2, [2002, 2003]), replace_years=[2001, 2002])

    assert (pinned.years(), store.years()) == ([2002, 2001], [2003, 2002])
    assert_rows(pinned.pinned().read().distinct(), [(2001, 1), (2002, 1)])
    assert pinned.unused_paths() == store.unused_paths()
    with pytest.raises(ValueError, match="reading only"):
        pinned.commit([], replace_years=[2002])
