"""Test dictionary extraction from format definitions and comments in synthetic SAS programs."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import strict_comment_dictionary
from tests.support import assert_rows, get_physical_plan, collect_rows
from wavebook.operators.comment_programs import comment_dictionaries
from wavebook.operators.format_programs import format_dictionaries, parse_format_entries
from wavebook.session import local_frame


def create_programs_df(spark, *texts):
    return local_frame(spark, list(enumerate(texts)), "doc bigint, doc_text string")


def to_nested_dict(dictionaries_df):
    labels_by_format = {}
    for _, name, code, label in collect_rows(dictionaries_df):
        labels_by_format.setdefault(name, {})[code] = label
    return labels_by_format


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "value $zone '03'='North' 4=\" South \";",
            {"ZONE": {"03": "North", "4": "South"}},
        ),
        ("", {}),
        ("VALUE A; VALUE B 1='';", {"B": {"1": ""}}),
        ("VALUE A 1='x' 2='y'; VALUE a 3='z' 3='last'; VALUE A;", {"A": {"3": "last"}}),
        ("VALUE A 1='walk' 2='run daily' 3='swim';", {"A": {"1": "walk"}}),
        ("VALUE A 1.5='x' 2='Don''t';", {"A": {"5": "x", "2": "Don"}}),
        ("VALUE A 10-30='x';", {"A": dict.fromkeys(map(str, range(10, 31)), "x")}),
        (
            "VALUE A 10 - 31='x' 5-5='y' 9-1='z';",
            {"A": {"10 - 31": "x", "5-5": "y", "9-1": "z"}},
        ),
        (
            "VALUE A -3--1='x' 4, 06='x';",
            {"A": dict.fromkeys(["-3", "-2", "-1", "4", "06"], "x")},
        ),
        ("VALUE A Other='x'; RUN; 1='outside'", {"A": {"Other": "x"}}),
    ],
)
def test_format_dictionary(spark, text, expected):
    assert (
        to_nested_dict(format_dictionaries(create_programs_df(spark, text), ["doc"]))
        == expected
    )


def test_expands_short_ranges_with_arbitrarily_large_bounds(spark):
    starts = [
        sign * magnitude - 3
        for sign in (1, -1)
        for magnitude in (10**38, 10**60, 47 * 10**60)
    ]
    ranges = [(start, start + span) for start in starts for span in (-1, 0, 1, 20, 21)]
    ranges += [(-(10**60) - 2, 10**60), (10**60, -(10**60) - 2), (0, 10**60)]
    text = " ".join(
        f"VALUE F{n} {low}-{high}='x';" for n, (low, high) in enumerate(ranges)
    )
    text += f" VALUE PADDED {8:050}-{10:050}='x' 00{10**60}-0{10**60 + 1}='x';"
    actual = to_nested_dict(
        format_dictionaries(create_programs_df(spark, text), ["doc"])
    )
    for n, (low, high) in enumerate(ranges):
        codes = (
            map(str, range(low, high + 1))
            if 1 <= high - low <= 20
            else [f"{low}-{high}"]
        )
        assert set(actual[f"F{n}"]) == set(codes)
    assert set(actual["PADDED"]) == {"8", "9", "10", str(10**60), str(10**60 + 1)}


def test_strict_format_parser_handles_decimals_quotes_and_comments(spark):
    text = """/* VALUE NO 1='x'; */ VALUE A 18.5-24.9='Don''t run; walk' /* it's */ 2="a ""b"" c";
              VALUE UNFINISHED 1='x'"""
    actual = to_nested_dict(
        format_dictionaries(create_programs_df(spark, text), ["doc"], strict=True)
    )
    assert actual == {"A": {"18.5-24.9": "Don't run; walk", "2": 'a "b" c'}}


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text(st.sampled_from("'\";=/* \nVALUErun1é"), max_size=20), min_size=20)
)
def test_strict_format_parser_round_trips_arbitrary_labels(spark, labels):
    entries = (
        f"""{code}='{label.replace("'", "''")}'""" for code, label in enumerate(labels)
    )
    actual_df = parse_format_entries(
        create_programs_df(spark, f"VALUE A {' '.join(entries)};"), strict=True
    )
    expected = [(str(code), label.strip()) for code, label in enumerate(labels)]
    assert_rows(actual_df.select("spec", "code_label"), expected)


@pytest.mark.parametrize("strict", [False, True])
def test_parses_large_blocks_and_code_lists_without_truncation(spark, strict):
    entries = "".join(f"{code} = 'Label' /* note */\n" for code in range(50_000))
    codes_csv = ",".join(map(str, range(50_000, 70_000)))
    program_df = create_programs_df(spark, f"VALUE A {entries} {codes_csv}='x';")
    assert format_dictionaries(program_df, ["doc"], strict).count() == 70_000


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "label pet = 'Pet'; /* 01='Cat' 02=\"Dog\" */;",
            {"PET": {"1": "Cat", "2": "Dog"}},
        ),
        ("LABEL PET = KIND OF PET\n/* 00='None' */;", {"PET": {"0": "None"}}),
        ("LABEL A = 'a'; LABEL B = 'b'; /* as keyed */", {}),
        (
            "LABEL N='n'; /* 1-40='Count' 2='Two' 2='' */",
            {"N": {"-40": "Count", "2": "Two"}},
        ),
        ("LABEL PET='Pet';\n****\n* 03='Fish' *\n****;", {"PET": {"3": "Fish"}}),
        ("LABEL PET='Pet'; * 3='Same line' *;", {}),
        (
            "LABEL A='a';\n* 1='Star' *;\nLABEL A='a'; /* 2='Block' */",
            {"A": {"2": "Block"}},
        ),
        (
            "LABEL A=; /* none */ LABEL A=; /* 1='x' */ LABEL A=; /* 2='y' */",
            {"A": {"1": "x"}},
        ),
    ],
)
def test_comment_dictionary(spark, text, expected):
    assert (
        to_nested_dict(comment_dictionaries(create_programs_df(spark, text), ["doc"]))
        == expected
    )


STRICT_ENTRIES = {
    "01 - 52 = 'WEEKS' 77 = 'DON'T KNOW'": {"1-52": "WEEKS", "77": "DON'T KNOW"},
    "2, 03,5-6 = ' IT''S '  * note": dict.fromkeys("2356", "IT'S"),
    '-02--1 = "A ""B"" \'C\'"': dict.fromkeys(["-2", "-1"], "A \"B\" 'C'"),
    "018.50 - 24.09, 00.5 = 'A; B'": {"18.50-24.09": "A; B", "0.5": "A; B"},
    "1='First' 1='Last' 1=' ' 5-3='Back' 4-4='One'": {
        "1": "Last",
        "5-3": "Back",
        "4-4": "One",
    },
    "1='Unclosed 2='Closed'\n3='Two\nlines'\r\n4=\n'Late'": {"2": "Closed"},
    "1,\n2='Own line' 7-8-40='Longest'": {"2": "Own line", "-8-40": "Longest"},
}


@pytest.mark.parametrize(
    "frame", ["/* {} */;", ";\n***\n* {} *\n***; \r"], ids=["block", "star"]
)
def test_strict_comment_parser_preserves_ranges_lists_and_apostrophes(spark, frame):
    statements = (
        f"label v{n} = 'a' {frame.format(body)}"
        for n, body in enumerate(STRICT_ENTRIES)
    )
    text = "\n".join(statements)
    expected = {f"V{n}": codes for n, codes in enumerate(STRICT_ENTRIES.values())}
    assert (
        to_nested_dict(
            comment_dictionaries(create_programs_df(spark, text), ["doc"], strict=True)
        )
        == expected
    )
    assert strict_comment_dictionary(text) == expected


def test_strict_comment_parser_accepts_any_description_and_prefers_block_comments(
    spark,
):
    text = """LABEL A = EASE/UNEASE /* 1='a' */ LABEL B = 'ONE'S OWN'; * 1='b';
              LABEL C = 'NOT /* 1="c" */ A COMMENT'; LABEL D = 'X; Y' /* 1='d' */
              LABEL E = e; * 1='Star';
              LABEL E = e /* 1='' */ LABEL E = e /* 2='Block' */ LABEL E = e /* 3='Later' */"""
    actual = to_nested_dict(
        comment_dictionaries(
            create_programs_df(spark, text, "", None), ["doc"], strict=True
        )
    )
    assert actual == {
        "A": {"1": "a"},
        "B": {"1": "b"},
        "D": {"1": "d"},
        "E": {"2": "Block"},
    }


def test_strict_comment_parser_matches_brute_force_on_random_programs(spark):
    rng = random.Random(1)
    tokens = [
        *"'\";*=,-. \n\r\xa0x",
        "/*",
        "*/",
        ";\n",
        "0",
        "7",
        "12",
        "='",
        "3='y'",
        " LABEL B=",
    ]
    bodies = ("".join(rng.choices(tokens, k=40)) for _ in range(1500))
    texts = [f"LABEL A={rng.choice(['/*', ';*', ''])}{body}*/;" for body in bodies]
    expected = [
        (doc, name, *entry)
        for doc, text in enumerate(texts)
        for name, codes in strict_comment_dictionary(text).items()
        for entry in codes.items()
    ]
    assert len(expected) > 500
    assert_rows(
        comment_dictionaries(create_programs_df(spark, *texts), ["doc"], strict=True),
        expected,
    )


def test_strict_comment_parser_does_not_truncate_large_comments(spark):
    entries = "".join(f"* {code} = 'CAN'T' *\n" for code in range(30_000))
    codes_csv = ",".join(map(str, range(30_000, 40_000)))
    program_df = create_programs_df(
        spark, f"LABEL A = {'a/' * 50_000};\n{entries} {codes_csv}='x';"
    )
    assert comment_dictionaries(program_df, ["doc"], strict=True).count() == 40_000


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("extract", [format_dictionaries, comment_dictionaries])
def test_extraction_uses_one_shuffle_and_no_python_udfs(spark, extract, strict):
    plan = get_physical_plan(
        extract(create_programs_df(spark, "", ""), ["doc"], strict)
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
