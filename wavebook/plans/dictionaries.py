"""Parse each release's dictionary directly from its label source, regardless of source kind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.operators.comment_programs import comment_dictionaries
from wavebook.operators.drift import dictionary_changes
from wavebook.operators.format_programs import (
    format_dictionaries,
    estimate_parsing_tasks,
)
from wavebook.operators.scaling import broadcast_if_small
from wavebook.sources.documents import read_programs
from wavebook.sources.manifest import COMMENT_KIND
from wavebook.sources.raw_files import RawFiles
from wavebook.workspace import checkpoint


def read_dictionaries(
    releases: DataFrame, raw: RawFiles, strict: bool = False
) -> DataFrame:
    """Read codes and labels from each release's preferred source without writing documents."""
    return parse_release_dictionaries(_read_preferred_programs(releases, raw), strict)


def diff_strict_dictionaries(releases: DataFrame, raw: RawFiles) -> DataFrame:
    """Compare default and strict parsing of each release's dictionary to preview a strict build.

    ``drift`` is 'added' for a code found only in strict mode, such as ``1-52``; 'dropped' for one
    produced only in default mode, such as ``-52``; and 'reworded' when the labels differ. Each
    source is fetched once. Missing or unreadable sources produce no rows.
    """
    programs = _read_preferred_programs(releases, raw)
    dictionaries = (
        parse_release_dictionaries(programs, strict) for strict in (False, True)
    )
    changes = dictionary_changes(*dictionaries, ["release_id"])
    release_years = broadcast_if_small(releases.select("release_id", "survey_year"))
    return changes.join(release_years, "release_id").selectExpr(
        "release_id",
        "format_name",
        "code",
        "survey_year",
        "drift",
        "old_label AS customary_label",
        "new_label AS strict_label",
    )


def _read_preferred_programs(releases: DataFrame, raw: RawFiles) -> DataFrame:
    return checkpoint(read_programs(raw.with_content(raw.label_sources(releases))))


def parse_release_dictionaries(programs: DataFrame, strict: bool = False) -> DataFrame:
    """Parse codes and labels from one program per release, given as ``kind`` and ``doc_text``."""

    def select_programs(condition: Column) -> DataFrame:
        return programs.filter(condition).select("release_id", "doc_text")

    is_comment = F.col("kind") == COMMENT_KIND
    # Co-partition both kinds so their codes can be grouped by release without a shuffle.
    options = (["release_id"], strict, estimate_parsing_tasks(programs))
    return format_dictionaries(select_programs(~is_comment), *options).unionByName(
        comment_dictionaries(select_programs(is_comment), *options)
    )
