"""Tests for binding formats to variables and applying their value labels."""

import random
from itertools import product

import pytest

from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
    create_input_df,
)
from wavebook.operators import binding, label_joins, labeling, scaling
from wavebook.session import local_frame
from wavebook.sources.tables import read_tables
from wavebook.workspace import checkpoint


def create_code_labels_df(spark, formats, year=2024):
    entries = [
        (name, *entry) for name, codes in formats.items() for entry in codes.items()
    ]
    columns = ["entry_id", "survey_year", "format_name", "code", "code_label"]
    rows = [
        dict(zip(columns, (index, year, *entry))) for index, entry in enumerate(entries)
    ]
    return create_input_df(spark, "code_labels", rows)


def create_answers_df(spark, variable, values):
    rows = [{"survey_year": 2024, variable: value} for value in values]
    return create_input_df(spark, "interviews", rows).select("survey_year", variable)


def test_binding_prefers_exact_name_over_s_prefix(spark):
    dictionary_df = create_code_labels_df(
        spark, dict.fromkeys(["_ZONE", "SZONE", "SAREA"], {"1": "x"})
    )
    bindings_df = binding.bind_formats(dictionary_df)
    expected = [
        (2024, "_ZONE", "_ZONE", "same_name"),
        (2024, "_AREA", "SAREA", "s_prefix"),
    ]
    assert_rows(
        bindings_df.filter(binding.var_name_in(["_zone", "_area", "area", "zone"])),
        expected,
    )


def test_mask_sentinels_nulls_labels_without_dropping_rows(spark):
    dictionary_df = create_code_labels_df(
        spark, {"A": dict.fromkeys(["7", "9999", "Blank", "1", "79"], "x")}
    )
    expected = [("7", None), ("9999", None), ("Blank", None), ("1", "x"), ("79", "x")]
    assert_rows(
        binding.mask_sentinels(dictionary_df).select("code", "code_label"), expected
    )


def test_attach_labels_matches_only_canonical_integer_codes(spark):
    codes = {
        "1": "One",
        "02": "Padded",
        "7": "Unsure",
        "101-199": "Range",
        "OTHER": "Other",
    }
    dictionary_df = create_code_labels_df(spark, {"KIDS": codes})
    dictionary_df = dictionary_df.union(
        create_code_labels_df(spark, {"KIDS": {"2": "Another year"}}, 2023)
    )
    df = create_answers_df(spark, "kids", [1.9, 2, 7, 150])
    labeled_df = labeling.attach_labels(df, dictionary_df, ["kids"])
    assert_rows(
        labeled_df.drop("survey_year"),
        [(1.9, "One"), (2, None), (7, None), (150, None)],
    )


def test_corrected_labels_use_most_specific_match(spark):
    codes = {
        "1": None,
        " 1": "Padded",
        "02": "Two",
        "1-9": "Wide",
        "3 - 5": "Early",
        "4-6": "Late",
    }
    dictionary_df = create_code_labels_df(
        spark, {"COUNT": codes | {"other": "Other"}, "KIDS": {"1": "No"}}
    )
    rule = {"var_name": "KIDS", "format_name": "COUNT", "missing_codes": ["8"]}
    rules_df = create_input_df(spark, "variable_rules", [rule])
    expected = {2: "Two", 3: "Early", 4: "Late", 7: "Wide", 99: "Other"}
    expected |= dict.fromkeys([1, 8, None])
    df = create_answers_df(spark, "kids", expected)
    labeled_df = labeling.attach_corrected_labels(df, dictionary_df, rules_df, ["kids"])
    assert_rows(labeled_df.drop("survey_year"), expected.items())


def test_range_bounds_support_any_number_of_digits(spark):
    large_bound = "9" * 60
    codes = {
        f"{'0' * 50}1-5": "Near",
        f"0-{large_bound}": "Up",
        f"-{large_bound}-{large_bound}": "Any",
        "OTHER": "Other",
    }
    expected = {3: "Near", 1000: "Up", -4: "Any"}
    df = create_answers_df(spark, "kids", expected)
    rules_df = create_input_df(spark, "variable_rules", [])
    dictionary_df = create_code_labels_df(spark, {"KIDS": codes})
    labeled_df = labeling.attach_corrected_labels(df, dictionary_df, rules_df, ["kids"])
    assert_rows(labeled_df.drop("survey_year"), expected.items())


def test_labeling_uses_single_projection(spark, sample):
    interviews_df, code_labels_df = read_tables(
        spark, sample, "interviews", "code_labels"
    )
    labeled_df = labeling.attach_labels(
        interviews_df, binding.get_latest_dictionary(code_labels_df), ["sex"]
    )
    assert labeled_df.columns[labeled_df.columns.index("sex") + 1] == "sex_lbl"
    plan = get_physical_plan(labeled_df.select("sex_lbl"))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
    assert "ReadSchema: struct<survey_year:smallint,sex:double>" in plan


@pytest.mark.parametrize("limit", [0, 200])
def test_lookup_over_entry_limit_uses_join_and_matches_inline_result(
    spark, awkward, limit
):
    interviews_df, code_labels_df, rules_df = read_tables(
        spark, awkward, "interviews", "code_labels", "variable_rules"
    )
    variables = ["_state", "district", "kids"]
    dictionary_df = binding.get_latest_dictionary(code_labels_df)
    lookup_df = binding.build_corrected_lookup(dictionary_df, variables, rules_df)
    df = interviews_df.select("record_id", "survey_year", *variables)
    joined_df = labeling.Labeler(lookup_df, max_constant_entries=limit).label(
        df, variables
    )
    assert "Join" in get_physical_plan(joined_df)
    inline_df = labeling.Labeler(lookup_df).label(df, variables)
    assert_rows(joined_df.drop(*variables), collect_rows(inline_df.drop(*variables)))


def test_lookup_with_many_ranges_uses_join(spark):
    dictionary_df = create_code_labels_df(
        spark, {"KIDS": {f"{n}0-{n}9": f"Band {n}" for n in range(1, 99)}}
    )
    df = create_answers_df(spark, "kids", [5, 123])
    rules_df = create_input_df(spark, "variable_rules", [])
    labeled_df = labeling.attach_corrected_labels(df, dictionary_df, rules_df, ["kids"])
    assert "Join" in get_physical_plan(labeled_df)
    assert_rows(labeled_df, [(2024, 5, None), (2024, 123, "Band 12")])


@pytest.mark.parametrize(
    "codes",
    [{str(code): f"Code {code}" for code in range(3000)}, {"1": "Long " * 20_000}],
)
def test_lookup_over_byte_limit_uses_join(spark, monkeypatch, codes):
    monkeypatch.setattr(labeling, "MAX_CONSTANT_BYTES", 50_000)
    dictionary_df = create_code_labels_df(spark, {"KIDS": codes})
    labeled_df = labeling.attach_labels(
        create_answers_df(spark, "kids", [1, 77]), dictionary_df, ["kids"]
    )
    assert "Join" in get_physical_plan(labeled_df)
    assert_rows(labeled_df, [(2024, 1, codes["1"]), (2024, 77, None)])


def test_long_label_within_byte_limit_is_inlined(spark):
    dictionary_df = create_code_labels_df(spark, {"KIDS": {"1": "Long " * 2000}})
    labeled_df = labeling.attach_labels(
        create_answers_df(spark, "kids", [1]), dictionary_df, ["kids"]
    )
    assert "Join" not in get_physical_plan(labeled_df)
    assert_rows(labeled_df, [(2024, 1, "Long " * 2000)])


@pytest.mark.parametrize("max_bytes", [0, 1 << 26], ids=["shuffled", "broadcast"])
def test_large_lookups_reuse_one_broadcast_within_size_limit(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", max_bytes)
    strides = {"a": 1, "b": 7, "c": 11, "d": 13}
    formats = {
        name.upper(): {f"{n}": f"{name}{n}" for n in range(3000)} for name in strides
    }
    code_exprs = (
        f"double(id * {stride} % 3001) AS {name}" for name, stride in strides.items()
    )
    df = spark.range(20_000).selectExpr("smallint(2024) AS survey_year", *code_exprs)
    labeled_df = labeling.attach_labels(
        checkpoint(df), create_code_labels_df(spark, formats), [*strides], ()
    )
    for row in labeled_df.collect():
        assert all(
            row[f"{name}_lbl"] == formats[name.upper()].get(f"{row[name]:.0f}")
            for name in strides
        )
    final_plan = get_physical_plan(labeled_df).partition("Initial Plan")[0]
    assert ("hashpartitioning" in final_plan) == (max_bytes == 0)
    assert final_plan.count("ReusedExchange") == (3 if max_bytes else 0)


def test_overlapping_range_labels_match_linear_search(spark, monkeypatch):
    monkeypatch.setattr(label_joins, "BUCKET_ROWS", 5)
    rng = random.Random(3)
    min_code = -(2**63)
    max_code = binding.MAX_CODE
    intervals = {tuple(sorted(rng.sample(range(-300, 300), 2))) for _ in range(150)}
    intervals |= {
        (min_code, max_code),
        (min_code, -250),
        (280, max_code - 1),
        (5, 5),
        (6, 6),
    }
    entries = [
        (year, "A", low, high, rank, None if rank % 4 == 0 else f"{year} {low} {high}")
        for rank, (low, high) in enumerate(
            sorted(intervals, key=lambda bounds: bounds[1] - bounds[0])
        )
        for year in (2023, 2024)
        if year == 2024 or rank % 9 == 0
    ]
    schema = "survey_year short, var_name string, low long, high long, precedence int, "
    labeler = labeling.Labeler(
        local_frame(spark, entries, schema + "code_label string")
    )

    def get_expected_label(year, value):
        code = value if min_code <= value <= max_code else max_code
        return next(
            (e[5] for e in entries if e[0] == year and e[2] <= code <= e[3]), None
        )

    rows = [
        *product(
            [2022, 2023, 2024], map(float, [*range(-310, 310), min_code, 2**62, 1e30])
        )
    ]
    df = local_frame(
        spark, [*rows, (2024, None), (None, 1.0)], "survey_year short, a double"
    )
    expected = [(*row, get_expected_label(*row)) for row in rows]
    assert_rows(
        labeler.label(df, ["a"]), [*expected, (2024, None, None), (None, 1.0, None)]
    )


def test_streaming_labels_match_batch_with_many_ranges(spark, tmp_path):
    codes = {f"{n}0-{n}9": f"Band {n}" for n in range(1, 101)} | {
        "15": "Own",
        "OTHER": "Rest",
    }
    dictionary_df = create_code_labels_df(spark, {"KIDS": codes})
    rules_df = create_input_df(spark, "variable_rules", [])
    expected = {
        5: "Rest",
        9: None,
        15: "Own",
        16: "Band 1",
        1009: "Band 100",
        None: None,
    }
    df = create_answers_df(spark, "kids", expected)
    df.write.parquet(f"{tmp_path}/inbox")
    labeler = labeling.Labeler(
        binding.build_corrected_lookup(dictionary_df, ["kids"], rules_df)
    )
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
    labeled_stream_df = labeler.label(stream_df, ["kids"])
    writer = labeled_stream_df.writeStream.option(
        "checkpointLocation", f"{tmp_path}/progress"
    )
    writer.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    for labeled_df in (
        spark.read.parquet(f"{tmp_path}/out"),
        labeler.label(df, ["kids"]),
    ):
        assert_rows(labeled_df.drop("survey_year"), expected.items())


@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "constant"])
def test_relabeling_overwrites_labels_and_preserves_variables(spark, limit):
    variables = ["_code", "_bucket", "_hit"]
    dictionary_df = create_code_labels_df(
        spark, {name.upper(): {"1": f"One {name}"} for name in variables}
    )
    schema = (
        "survey_year short, _hit_lbl string, _code double, _bucket double, _hit string"
    )
    df = local_frame(spark, [(2024, "Stale", 1.0, 2.0, "01")], schema)
    labeled_df = labeling.Labeler(
        binding.build_exact_lookup(dictionary_df, variables), limit
    ).label(df, variables)
    assert labeled_df.columns[1:] == [
        name + suffix for name in variables for suffix in ("", "_lbl")
    ]
    assert_rows(labeled_df, [(2024, 1, "One _code", 2, None, "01", "One _hit")])


def test_filtering_lookup_to_single_year_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 300_000)
    dictionary_df = spark.range(20_000).selectExpr(
        "smallint(2015 + id DIV 2000) AS survey_year",
        "'A' AS format_name",
        "string(id % 2000) AS code",
        "string(id) AS code_label",
    )
    labeler = labeling.Labeler(binding.build_exact_lookup(dictionary_df, ["a"], ()))
    df = checkpoint(
        spark.range(2001).selectExpr("smallint(2016) AS survey_year", "id AS a")
    )
    labeled_df = labeler.label(df, ["a"], year=2016)
    assert_rows(
        labeled_df,
        [(2016, n, f"{2000 + n}" if n < 2000 else None) for n in range(2001)],
    )
    assert count_shuffled_rows(labeled_df) == 0


@pytest.mark.parametrize("n_rare", [0, 400])
def test_lookup_over_broadcast_limit_shuffles_only_rows_with_rare_codes(
    spark, monkeypatch, n_rare
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 20_000)
    exact_labels = {f"{n}": f"Code {n}" for n in range(1100)}
    range_labels = {f"{n}0-{n}9": f"Band {n}" for n in range(1, 301)} | {
        "OTHER": "Rest"
    }
    dictionary_df = create_code_labels_df(spark, {"A": exact_labels, "B": range_labels})
    rules_df = create_input_df(
        spark, "variable_rules", [{"var_name": v, "missing_codes": []} for v in "AB"]
    )
    hot_key_rows = product(
        [2024, 2023, None], [1.0, 2.5, 5000.0, 1e30, None], ["12", "1e30", "x", None]
    )
    rows = [*hot_key_rows] * 300 + [
        (2024, float(100 + n), f"{100 + 7 * n}") for n in range(n_rare)
    ]

    def build_expected_row(year, a, b):
        if year != 2024:
            return year, a, None, b, None
        band = None if b in ("x", None) else int(float(b)) // 10
        b_label = band and range_labels.get(f"{band}0-{band}9", "Rest")
        return year, a, a and exact_labels.get(f"{int(a)}"), b, b_label

    df = checkpoint(local_frame(spark, rows, "survey_year short, a double, b string"))
    labeled_df = labeling.attach_corrected_labels(
        df, dictionary_df, rules_df, ["a", "b"]
    )
    assert_rows(labeled_df, [build_expected_row(*row) for row in rows])
    n_entries = len(exact_labels) + len(range_labels) + 2
    assert count_shuffled_rows(labeled_df) <= (n_entries + 2 * n_rare if n_rare else 0)
    assert ("Union" in get_physical_plan(labeled_df)) == bool(n_rare)


def test_lookup_over_broadcast_limit_handles_empty_and_streaming_input(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 200)
    dictionary_df = create_code_labels_df(
        spark, {"KIDS": {f"{n}": f"Code {n}" for n in range(6)}}
    )
    labeler = labeling.Labeler(
        binding.build_exact_lookup(dictionary_df, ["kids"]), max_constant_entries=0
    )
    assert_rows(labeler.label(create_answers_df(spark, "kids", []), ["kids"]), [])

    df = create_answers_df(spark, "kids", [1, 8, None])
    df.write.parquet(f"{tmp_path}/inbox")
    stream_df = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
    writer = labeler.label(stream_df, ["kids"]).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    expected = [(2024, 1, "Code 1"), (2024, 8, None), (2024, None, None)]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
