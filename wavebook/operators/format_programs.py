"""Parse code lists from the VALUE blocks of SAS format programs.

Each input row holds a program in ``doc_text``; other columns are passed through. Blocks and entries
are extracted with Spark regexes, using possessive quantifiers to avoid stack overflow on long text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavebook.functions.text import (
    INTEGER_PATTERN,
    NAME_CHAR_PATTERN,
    QUOTED_PATTERN,
    SPACE_PATTERN,
    STRING_PATTERN,
    find_all,
    inside_quotes,
    string_content,
    strip_space,
)
from wavebook.operators.scaling import estimate_partition_count

# A range is expanded into individual codes only if its bounds are at most this far apart.
MAX_RANGE_SPAN = 20

# Kept small because each task sorts its parsed entries, which are many times larger than the text.
PROGRAM_BYTES_PER_TASK = 8 << 20

_OPTIONAL_SPACE = f"{SPACE_PATTERN}*+"
_BLOCK_START = rf"VALUE{SPACE_PATTERN}++\$?({NAME_CHAR_PATTERN}++)"

# Default mode: a block ends at the next keyword, wherever it appears, and an entry may start
# anywhere. A spec is a range, a list or single integer, a quoted string or OTHER.
_BLOCK_END = rf"(?<!{NAME_CHAR_PATTERN})(?:VALUE|RUN|QUIT)(?!{NAME_CHAR_PATTERN})"
_BLOCK = rf"(?i){_BLOCK_START}((?:[^VRQ]++|(?!{_BLOCK_END})[VRQ])*+)"
_SPEC = rf"{INTEGER_PATTERN}{_OPTIONAL_SPACE}-{_OPTIONAL_SPACE}{INTEGER_PATTERN}|{INTEGER_PATTERN}(?:{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}{INTEGER_PATTERN})*+|{QUOTED_PATTERN}|OTHER"
_ENTRY = rf"""(?i)(?=[-0-9'"O])({_SPEC}){_OPTIONAL_SPACE}={_OPTIONAL_SPACE}({QUOTED_PATTERN})"""

# Strict mode: each match starts where the previous one ended, so strings and comments are respected.
_UP_TO_COMMENT = rf"""(?s)\G((?:[^'"/]++|{STRING_PATTERN}|/(?!\*))*+)/\*.*?\*/"""
_STATEMENT = rf"""\G((?:[^'";/]++|{STRING_PATTERN}|/(?!\*))*+);"""
_STRICT_BLOCK = rf"(?is)\A{_OPTIONAL_SPACE}{_BLOCK_START}(.*)"
_STRICT_ENTRY = rf"""\G((?:[^'"=]++|{STRING_PATTERN}|=(?!{_OPTIONAL_SPACE}['"]))*+)={_OPTIONAL_SPACE}({STRING_PATTERN})"""


def _parse_blocks_strict(text_col: str) -> Column:
    without_comments = F.regexp_replace(text_col, _UP_TO_COMMENT, "$1 ")
    statements = F.regexp_extract_all(without_comments, F.lit(_STATEMENT))
    blocks = F.transform(
        statements, lambda stmt: find_all(stmt, _STRICT_BLOCK, "name", "body")
    )
    return F.flatten(blocks)


def parse_format_entries(programs: DataFrame, strict: bool = False) -> DataFrame:
    """Parse programs into one row per format entry.

    Replaces ``doc_text`` with ``block_pos``, ``entry_pos``, ``format_name``, ``spec`` and
    ``code_label``.

    For compatibility with existing extracts, by default an apostrophe ends a label, 1.5 parses as
    5, and the word "run" in a label ends its block. ``strict`` follows SAS quoting rules.
    """
    passthrough_cols = [name for name in programs.columns if name != "doc_text"]
    blocks = (
        _parse_blocks_strict("doc_text")
        if strict
        else find_all("doc_text", _BLOCK, "name", "body")
    )
    entries = find_all("body", _STRICT_ENTRY if strict else _ENTRY, "spec", "label")
    unquote = string_content if strict else inside_quotes
    return (
        programs.select(
            *passthrough_cols, F.posexplode(blocks).alias("block_index", "block")
        )
        .selectExpr(
            *passthrough_cols,
            "block_index",
            "upper(block.name) AS format_name",
            "block.body",
        )
        .select("*", F.posexplode(entries).alias("index", "entry"))
        .select(
            *passthrough_cols,
            F.expr("block_index + 1 AS block_pos"),
            F.expr("index + 1 AS entry_pos"),
            "format_name",
            strip_space("entry.spec").alias("spec"),
            strip_space(unquote(F.col("entry.label"))).alias("code_label"),
        )
    )


def expand_code_specs(entries: DataFrame, max_span: int = MAX_RANGE_SPAN) -> DataFrame:
    """Explode each short range or list in ``spec`` into one row per distinct ``code``.

    Any other spec becomes a single code, with surrounding quotes stripped.
    """
    range_pattern = rf"r'\A(-?\d++){_OPTIONAL_SPACE}-{_OPTIONAL_SPACE}(-?\d++)\z'"
    bounds = [f"regexp_extract(spec, {range_pattern}, {group})" for group in (1, 2)]
    low, high = (f"try_cast({bound} AS DECIMAL(38))" for bound in bounds)
    range_codes = F.expr(f"""CASE
        WHEN try_subtract({high}, {low}) BETWEEN 1 AND {max_span}
        THEN transform(sequence(0, int({high} - {low})), step -> string({low} + step))
        WHEN spec RLIKE '[0-9]{{39}}' THEN {_long_range_sql(*bounds, max_span)}
        ELSE array(spec) END""")
    list_codes = F.array_distinct(F.transform(F.split("spec", ","), strip_space))
    codes = (
        F.when(F.expr(f"spec RLIKE {range_pattern}"), range_codes)
        .when(F.col("spec").contains(",") & ~F.col("spec").startswith("'"), list_codes)
        .otherwise(F.array(F.btrim("spec", F.lit("'\""))))
    )
    return entries.withColumn("code", F.explode(codes)).drop("spec")


def _long_range_sql(low: str, high: str, max_span: int) -> str:
    """Build SQL to expand a range whose bounds overflow DECIMAL(38), using string arithmetic."""
    sign = "if(startswith(spec, '-'), '-', '')"
    abs_start = f"trim(LEADING '-0' FROM if(startswith(spec, '-'), {high}, {low}))"
    abs_end = f"trim(LEADING '-0' FROM if(startswith(spec, '-'), {low}, {high}))"
    # Incrementing changes only the rightmost digit below 9 and the trailing nines after it.
    previous = "concat('0', element_at(counted, -1))"
    carry_suffix = rf"regexp_extract({previous}, r'[0-8]9*+\z', 0)"
    incremented = f"""trim(LEADING '0' FROM left({previous}, length({previous}) - length({carry_suffix}))
        || translate({carry_suffix}, '0123456789', '1234567890'))"""
    n_codes = f"int(array_position(counted, {abs_end}))"
    return f"""aggregate(
        array_repeat(0, {max_span}),
        array({abs_start}),
        (counted, step) -> array_append(counted, {incremented}),
        counted -> if(
            {n_codes} > 1 AND startswith(spec, '-') = startswith({high}, '-'),
            transform(slice(counted, 1, {n_codes}), digits -> {sign} || digits),
            array(spec)))"""


def estimate_parsing_tasks(programs: DataFrame) -> int:
    """Estimate the task count that gives each task about ``PROGRAM_BYTES_PER_TASK`` of text."""
    return estimate_partition_count(
        programs, PROGRAM_BYTES_PER_TASK, F.octet_length("doc_text")
    )


def format_dictionaries(
    programs: DataFrame,
    by: Sequence[str],
    strict: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Build a deduplicated code dictionary for each program, identified by the ``by`` columns.

    Keeps only the last non-empty block per format name, and the last entry per code within it.
    Programs are repartitioned before parsing to avoid shuffling the far more numerous entries.
    ``n_tasks`` sets the partition count and defaults to :func:`estimate_parsing_tasks`.
    """
    repartitioned = programs.repartition(
        n_tasks or estimate_parsing_tasks(programs), *by
    )
    codes = expand_code_specs(parse_format_entries(repartitioned, strict))
    # Both filters share one sort: last block first, and within it each code's last entry first.
    latest_first = Window.partitionBy(*by, "format_name").orderBy(
        F.desc("block_pos"), "code", F.desc("entry_pos")
    )
    in_last_block = F.col("block_pos") == F.first("block_pos").over(latest_first)
    is_duplicate = F.col("code").eqNullSafe(F.lag("code").over(latest_first))
    deduplicated = codes.withColumn("wins", in_last_block & ~is_duplicate).filter(
        "wins"
    )
    return deduplicated.select(*by, "format_name", "code", "code_label")
