"""Tests for batched decoding of many small synthetic files."""

import random
from unittest.mock import patch

import pyarrow as pa

from tests.files import build_data_archive
from tests.support import assert_rows
from tests.test_loading import create_load_inputs
from wavebook.sources import release_waves, xport, xport_records
from wavebook.sources.manifest import DATA_KIND
from wavebook.sources.release_waves import (
    decode_wave,
    file_headers,
    release_lookups,
    infer_wave_specs,
)
from wavebook.streaming.releases import ReleaseLoader


def stage_year(spark, staging_dir, *releases):
    manifest_df, raw, dictionaries_df = create_load_inputs(spark, *releases)
    files_df = raw.of_kind(manifest_df, DATA_KIND).select(
        "release_id", "survey_year", "file_bytes"
    )
    files_with_lookups_df = files_df.join(
        release_lookups(dictionaries_df), "release_id", "left"
    )
    blocks_df = xport.stage_blocks(files_with_lookups_df, str(staging_dir / "blocks"))
    return blocks_df, *infer_wave_specs(file_headers(blocks_df), {})


def run_task_and_count_decodes(blocks_df, read_fn):
    """Run ``read_fn``'s Arrow task on all blocks; return the row count and numeric decode count."""
    with patch.object(type(blocks_df), "mapInArrow") as mock_map_in_arrow:
        read_fn()
    batches = blocks_df.toArrow().combine_chunks().to_batches()
    with patch.object(
        xport_records.np, "ldexp", wraps=xport_records.np.ldexp
    ) as mock_ldexp:
        decoded_table = pa.Table.from_batches(
            mock_map_in_arrow.call_args.args[0](iter(batches))
        )
    return decoded_table.num_rows, mock_ldexp.call_count


def test_small_releases_are_decoded_in_one_batch_with_per_release_labels(
    spark, tmp_path
):
    def build_release(release_id):
        variables = [
            ("PAD", "char", release_id % 5 + 1),
            ("A", "num", release_id % 6 + 3),
        ]
        format_program = (
            f"VALUE A {release_id % 2 + 1}='Label {release_id}';"
            if release_id % 3
            else ""
        )
        return (
            release_id,
            2020,
            build_data_archive(variables, [["x", 1], ["y", 2]]),
            format_program.encode(),
        )

    def get_expected_label(release_id, code):
        return (
            f"Label {release_id}"
            if release_id % 3 and code == release_id % 2 + 1
            else None
        )

    blocks_df, wave_spec = stage_year(spark, tmp_path, *map(build_release, range(60)))
    assert_rows(
        decode_wave(blocks_df, wave_spec).select(
            "RELEASE_ID", "ROW_NUMBER", "PAD", "A", "A_lbl"
        ),
        [
            (n, code, " xy"[code], code, get_expected_label(n, code))
            for n in range(60)
            for code in (1, 2)
        ],
    )
    assert run_task_and_count_decodes(
        blocks_df, lambda: decode_wave(blocks_df, wave_spec)
    ) == (120, 1)


def test_micro_batch_of_small_releases_is_decoded_in_one_call(
    spark, tmp_path, monkeypatch
):
    n_decode_calls = spark.sparkContext.accumulator(0)

    def map_blocks_with_counter(blocks_df, decode, schema):
        return xport.map_blocks(
            blocks_df, lambda batch: n_decode_calls.add(1) or decode(batch), schema
        )

    monkeypatch.setattr(release_waves, "map_blocks", map_blocks_with_counter)
    archive = build_data_archive([("A", "num", 8)], [[1]])
    releases = (
        (n, 2020, archive, f"VALUE A 1='Label {n}';".encode()) for n in range(30)
    )
    manifest_df, raw, _ = create_load_inputs(spark, *releases)
    loader = ReleaseLoader(spark, str(tmp_path), manifest_df)
    loader.apply_batch(raw.files, 0)
    labels_df = loader.waves.read().select("RELEASE_ID", "A_lbl")
    assert_rows(labels_df, [(n, f"Label {n}") for n in range(30)])
    assert n_decode_calls.value == 1
