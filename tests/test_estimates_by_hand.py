"""Test each estimator against hand-calculated results for a small synthetic sample."""

import pytest

from tests.awkward_tables import write_table
from tests.support import assert_rows
from wavebook.queries import estimates, quality

COLUMNS = "_state _psu genhlth _llcpwt diabete4 _ageg5yr school _bmi menthlth".split()
RESPONDENTS = [
    {"survey_year": 2020, "_ststr": 1, **dict(zip(COLUMNS, values))}
    for values in [
        (1, 1, 5, 1, 1, 1, 1, 20, 10),
        (1, 2, 1, 3, 3, 2, 1, 30, 88),
        (2, 1, 4, 2, 1, 1, 2, 25, 77),
        (2, 2, 4, 2, 3, 1, 2, 40, None),
        (2, 2, 1, 0, 1, 1, 2, 99, 5),
    ]
]
# One state with prevalence 0.1 and 0.2 under the old sampling frame, and 0.5 and 0.4 under the new.
SERIES = [
    {
        "survey_year": year,
        "_state": 1,
        "genhlth": health,
        "_finalwt": weight,
        "_llcpwt": weight,
    }
    for year, cases in [(2009, 1), (2010, 2), (2011, 5), (2012, 4)]
    for health, weight in [(5, cases), (1, 10 - cases)]
]
EXPECTED = {
    estimates.weighted_estimates: [
        (2020, 1, "fair_poor", 2, 4, 1, 1 / 4),
        (2020, 2, "fair_poor", 2, 4, 4, 1),
        (2020, 1, "mental_days", 2, 4, 10, 10 / 4),
    ],
    estimates.state_map: [(2020, 1, 2, 25, 2, 3), (2020, 2, 2, 50, 1, 1)],
    estimates.age_standardized_prevalence: [
        (2020, 1, 2, 1 / 4, 30 / 40),
        (2020, 2, 1, 0.5, 0.5),
    ],
    estimates.weighted_quantiles: [
        (2020, percentile, bmi, 4)
        for percentile, bmi in [(10, 20), (25, 25), (50, 30), (75, 30), (90, 40)]
    ],
    # The linearized scores of the two clusters are 9/64 and -9/64.
    estimates.design_standard_errors: [
        (2020, 1, 2, 5 / 8, 9 / 32, 5 / 8 - 1.96 * 9 / 32, 1)
    ],
    # Within the first state, the cluster scores are 3/16 and -3/16.
    estimates.state_standard_errors: [
        (2020, 1, 2, 1 / 4, 3 / 8, 1.5),
        (2020, 2, 2, 1, 0, None),
    ],
    estimates.weight_diagnostics: [
        (2020, 1, 2, 0, 4, 1, 3, 16 / 10, 1.25),
        (2020, 2, 2, 1, 4, 2, 2, 2, 1),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, interviews):
        base_target = {"survey_year": 2020, "state_code": 1, "margin": "age"}
        age_targets = [
            base_target | {"category": 1, "adults": 30},
            base_target | {"category": 2, "adults": 10},
        ]
        write_table(tmp_path, "population_targets", age_targets)
        write_table(tmp_path, "interviews", interviews)
        return query(spark, str(tmp_path))

    return run_query


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_single_year_estimates(run, query):
    assert_rows(run(query, RESPONDENTS), EXPECTED[query])


def test_crosstab(run):
    assert_rows(
        run(estimates.weighted_crosstab, RESPONDENTS)
        .filter("n_rows > 0")
        .drop("survey_year"),
        [
            (1, 5, 1, 1, 25, 100, 12.5),
            (1, 1, 1, 3, 75, 100, 37.5),
            (2, 4, 2, 4, 100, 100, 50),
        ],
    )


def test_cube_suppresses_prevalence_for_groups_under_fifty(run):
    cube_df = run(estimates.prevalence_cube, RESPONDENTS * 13).filter(
        "rolled_up IN (11, 15)"
    )
    expected = [(None, 52, 5 / 8), (1, 26, None), (2, 26, None)]
    assert_rows(cube_df.select("state_code", "n_answers", "prevalence"), expected)


def test_pooling_resets_at_sampling_frame_change(run):
    assert_rows(
        run(estimates.pooled_trend, SERIES).drop("state_code"),
        [(2009, 0.1, None, 0.1, 1), (2010, 0.2, 0.1, 0.15, 2)]
        + [(2011, 0.5, None, 0.5, 1), (2012, 0.4, 0.5, 0.45, 2)],
    )


def test_frame_break_is_measured_against_extrapolated_trend(run):
    assert_rows(run(estimates.era_break, SERIES), [(1, 2, 2, 0.1, -0.1, 0.5 - 0.3)])


def test_response_drift_tracks_renamed_variables_and_skips_empty_years(run, tmp_path):
    rules = [
        {"var_name": name, "concept": "sex"} for name in ("SEX", "SEXVAR", "DISTRICT")
    ]
    write_table(tmp_path, "variable_rules", [*rules, {"var_name": "KIDS"}])
    interviews = [
        {"survey_year": 2016, "_llcpwt": 1, "sex": 1.9, "kids": 1e30},
        {"survey_year": 2016, "_llcpwt": 3, "sex": 2, "district": "5"},
        {"survey_year": 2017, "_llcpwt": 0, "sex": 2},
        {"survey_year": 2019, "_llcpwt": 1, "sexvar": 1, "kids": 1e30},
        {"survey_year": 2019, "_llcpwt": 1, "sexvar": 9, "kids": float("inf")},
    ]
    expected = [("sex", 2019, 2016, 2, 1, 1, 0.75), ("KIDS", 2019, 2016, 1, 0, 0, 0)]
    assert_rows(run(quality.answer_shifts, interviews), expected)
