"""Test small-file compaction in a wave store, using synthetic releases."""

from pathlib import Path
from unittest.mock import DEFAULT, patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.files import build_data_archive
from tests.support import assert_rows, get_file_mtimes, collect_rows, create_input_df
from tests.test_loading import (
    assert_store_matches_duckdb,
    create_load_inputs,
    load,
    release,
)
from tests.test_stores import put
from wavebook import storage
from wavebook.cli import main
from wavebook.plans.compaction import (
    FILES_PER_FOLDER,
    FolderSize,
    compact_store,
    plan_merges,
)
from wavebook.plans.loading import load_archives
from wavebook.sources import staging
from wavebook.sources.manifest import DATA_KIND, list_artifacts
from wavebook.sources.wave_store import WaveFolder, WaveStore
from wavebook.streaming import releases


@pytest.fixture(params=[True, False], ids=["mounted", "remote"])
def store(spark, tmp_path, monkeypatch, request):
    """Create a store on mounted storage with hard links or simulated remote storage without them."""
    is_mounted = request.param
    monkeypatch.setattr(storage, "is_mounted", lambda path: is_mounted)
    return WaveStore(spark, str(tmp_path / "waves"))


def write_fragmented_partition(store, year, row_counts):
    columns = ["id AS row", "float(id) AS a"]
    staged = [
        put(store, year, f"v{n}", [*columns, f"{n} b{n}"], n_rows)
        for n, n_rows in enumerate(row_counts)
    ]
    store.commit(staged)


def list_data_files(store, year):
    return sorted(
        Path(storage.resolve_filesystem(store.year_path(year))[1]).rglob("*.parquet")
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 50), st.just(0) | st.integers(0, 400)), min_size=1
    )
)
def test_planned_merges_fully_compact_any_partition(folder_sizes):
    sizes = {WaveFolder(2020, f"{n}"): size for n, size in enumerate(folder_sizes)}

    def build_plan():
        return plan_merges(
            [FolderSize(folder, *size) for folder, size in sizes.items()], 10
        )

    for merge in build_plan():
        row_counts = [sizes.pop(source)[1] for source in merge.sources]
        assert sum(row_counts) - max(row_counts) < FILES_PER_FOLDER * 10
        sizes[merge.sources[0]] = (merge.n_files, sum(row_counts))
    n_files, n_rows = map(sum, zip(*sizes.values()))
    assert n_rows == sum(n for _, n in folder_sizes) and 1 <= n_files <= max(
        -(-n_rows // 10), 1
    )
    assert build_plan() == []


def test_compaction_is_transparent_to_readers(store, tmp_path):
    write_fragmented_partition(store, 2020, [40, 0, 70, 10])
    write_fragmented_partition(store, 2021, [5])
    original_df = store.read()
    mtimes_2021 = get_file_mtimes(tmp_path / "waves/YEAR=2021")
    expected = collect_rows(original_df)

    assert compact_store(store, rows_per_file=100) == [2020]
    compacted_df = store.read()
    assert compacted_df.dtypes == original_df.dtypes
    assert_rows(original_df, expected)
    assert_store_matches_duckdb(store)

    assert store.clear_superseded() == [2020]
    assert_rows(compacted_df, expected)
    assert_store_matches_duckdb(store)
    assert 1 <= len(list_data_files(store, 2020)) <= 2
    assert (
        pq.read_metadata(list_data_files(store, 2020)[0])
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
    assert get_file_mtimes(tmp_path / "waves/YEAR=2021") == mtimes_2021
    active_paths = [store.path(folder) for folder in store.folders()]
    assert len(store.unused_paths()) >= 4 and not set(active_paths) & set(
        store.unused_paths()
    )

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    assert compact_store(store, rows_per_file=100) == store.clear_superseded() == []
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(store):
    write_fragmented_partition(store, 2020, [3, 4])
    expected = collect_rows(store.read())
    with patch.object(store, "commit_same_rows", side_effect=OSError), pytest.raises(
        OSError
    ):
        compact_store(store)
    assert len(store.folders()) == 2
    for job, n_renames in [(compact_store, 0), (WaveStore.clear_superseded, 2)]:
        with patch.object(
            staging, "hadoop_path", wraps=staging.hadoop_path
        ) as mock_hadoop_path:
            mock_hadoop_path.side_effect = [DEFAULT] * 2 * n_renames + [OSError]
            with pytest.raises(OSError):
                job(store)
        assert_rows(store.read(), expected)

    assert compact_store(store) == [] and len(list_data_files(store, 2020)) == 1
    assert_rows(store.read(), expected)
    assert_store_matches_duckdb(store)


def test_compacted_releases_are_not_reloaded_and_can_be_replaced_individually(
    spark, store
):
    first = release(1, A=1)
    second = release(2, A=2, B="x")
    third = release(3, A=3)
    load(store, first)
    load(store, second)
    compact_store(store)
    report_df = load(store, first, second, third)
    assert_rows(report_df.filter("action = 'loaded'").select("release_id"), [(3,)])
    assert_store_matches_duckdb(store)

    manifest_df, raw_files, dictionaries = create_load_inputs(
        spark, release(2, b"VALUE A 5='Five';", A=5)
    )
    archives = raw_files.present(list_artifacts(manifest_df, kinds=[DATA_KIND]))
    load_archives(archives, raw_files, dictionaries, store)
    expected = [(1, 1, None), (2, 5, "Five"), (3, 3, None)]
    assert_rows(store.read().drop("YEAR", "ROW_NUMBER"), expected)
    assert_store_matches_duckdb(store)


def test_cli_compacts_selected_years(spark, tmp_path, capsys):
    store = WaveStore(spark, str(tmp_path / "waves"))
    for year in (2020, 2021):
        write_fragmented_partition(store, year, [1, 1])
    main(
        [
            "compact",
            "--output",
            str(tmp_path),
            "--years",
            "2021",
            "--rows-per-file",
            "10",
        ]
    )
    main(["clear", "--output", str(tmp_path)])
    assert [len(list_data_files(store, year)) for year in (2020, 2021)] == [2, 1]
    assert set(store.unused_paths()) < set(capsys.readouterr().out.splitlines())


def test_streaming_load_keeps_folder_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "MAX_SMALL_FOLDERS", 2)
    common_fields = {"survey_year": 2020, "base_url": "", "xpt_zip": "/a.zip"}
    manifest_df = create_input_df(
        spark, "releases", [{"release_id": n, **common_fields} for n in range(5)]
    )
    loader = releases.ReleaseLoader(spark, str(tmp_path), manifest_df)
    for n in range(5):
        content = build_data_archive([("A", "num", 8)], [[n]])
        file_row = {
            "file_id": n,
            "release_id": n,
            "file_name": "a.zip",
            "file_bytes": content,
        }
        loader.apply_batch(create_input_df(spark, "raw_files", [file_row]), n)
        assert (
            len(loader.waves.folders()) == 1
            and len(list_data_files(loader.waves, 2020)) <= 2
        )
    assert_rows(
        loader.waves.read().select("RELEASE_ID", "A"), [(n, n) for n in range(5)]
    )
    assert_store_matches_duckdb(loader.waves)
