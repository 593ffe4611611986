"""Test quantile band lookups for batch and streaming DataFrames."""

import pytest

from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
    create_input_df,
)
from wavebook.operators.bands import attach_bands, build_band_lookup
from wavebook.operators.labeling import Labeler
from wavebook.queries import labels
from wavebook.session import local_frame
from wavebook.streaming.streams import start
from wavebook.workspace import checkpoint


def create_ages_df(spark, values, year=2024):
    return local_frame(
        spark, [(year, value) for value in values], "survey_year short, age double"
    )


@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "constant"])
def test_bands_handle_ties_gaps_and_missing_values(spark, limit):
    rules_df = create_input_df(
        spark, "variable_rules", [{"var_name": "AGE", "missing_codes": ["50", "50"]}]
    )
    excluded_values = [50.0, 50.5, None, float("nan"), float("inf"), -1e30]
    ages_df = create_ages_df(
        spark, [7.0, 10.0, 20.0, 20.1, 20.2, 20.9, 40.0, 77.0, *excluded_values]
    )
    lookup_df = checkpoint(
        build_band_lookup(
            ages_df.union(create_ages_df(spark, [1.0], None)), ["age"], rules_df, 4
        )
    )

    expected = {
        -5.0: "1 of 4",
        7.0: "1 of 4",
        19.9: "1 of 4",
        20.0: "2 of 4",
        39.0: "2 of 4",
    }
    expected |= {40.0: "4 of 4", 1e18: "4 of 4", 50.0: None, -1e30: None, None: None}
    input_df = create_ages_df(spark, expected).union(
        create_ages_df(spark, [21.0], 2023)
    )
    labeled_df = Labeler(lookup_df, limit).label(input_df, ["age"])
    assert_rows(labeled_df.drop("survey_year"), [*expected.items(), (21.0, None)])


def test_labels_stream_from_stored_lookup_with_1000_bands(spark, tmp_path):
    rules_df = create_input_df(
        spark, "variable_rules", [{"var_name": "AGE", "missing_codes": []}]
    )
    ages_df = create_ages_df(spark, map(float, range(5000)))
    ages_df.write.parquet(f"{tmp_path}/inbox")
    build_band_lookup(ages_df, ["age"], rules_df, 1000).write.parquet(
        f"{tmp_path}/bands"
    )

    stream_df = spark.readStream.schema(ages_df.schema).parquet(f"{tmp_path}/inbox")
    labeled_df = Labeler(spark.read.parquet(f"{tmp_path}/bands")).label(
        stream_df, ["age"]
    )
    writer = labeled_df.writeStream.option("path", f"{tmp_path}/out")
    start(writer, f"{tmp_path}/progress", None).awaitTermination()
    expected = [(2024, n, f"{n // 5 + 1} of 1000") for n in range(5000)]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_attach_percentiles_uses_broadcast_join_without_shuffle(spark, sample):
    labeled_df = labels.attach_percentiles(spark, sample)
    assert collect_rows(labeled_df) and "BroadcastHashJoin" in get_physical_plan(
        labeled_df
    )
    assert count_shuffled_rows(labeled_df) == 0


def test_rejects_zero_bands(spark):
    with pytest.raises(ValueError, match="at least one band"):
        attach_bands(
            create_ages_df(spark, [1.0]),
            ["age"],
            create_input_df(spark, "variable_rules", []),
            0,
        )
