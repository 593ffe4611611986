"""Serialize dictionaries and layouts to JSON documents, and parse them back into flat rows.

A labels document is ``{format: {code: label}}``. A layout document is a list of
``{"var", "start", "length", "label", "section"}``. Partially valid documents are rejected.
"""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook import storage
from wavebook.sources.files import map_files

EMPTY_LABELS = "{}"
EMPTY_LAYOUT = "[]"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Spark silently coerces numbers and objects in a string field to text, so string fields are read
# as variants and their JSON type is validated.
_LABELS_TYPE = "map<string, map<string, variant>>"
_LAYOUT_TYPE = "array<struct<var: variant, start: int, length: int, label: variant, section: variant>>"


def _is_text(variant: str) -> str:
    return f"({variant} IS NULL OR schema_of_variant({variant}) IN ('STRING', 'VOID'))"


_LABELS_SHAPE_CHECK = (
    "forall(map_values(document), codes -> codes IS NOT NULL "
    f"AND forall(map_values(codes), label -> {_is_text('label')}))"
)
_LAYOUT_SHAPE_CHECK = (
    f"forall(document, entry -> entry IS NOT NULL AND {_is_text('entry.var')} "
    f"AND {_is_text('entry.label')} AND {_is_text('entry.section')})"
)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's JSON sidecar files, using the modification time as ``doc_id``."""
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return files.selectExpr(
        "unix_micros(modificationTime) AS doc_id",
        "substring_index(path, '/', -1) AS file_name",
        "string(content) AS json_text",
    )


def fetch_documents(df: DataFrame, *paths: Column) -> DataFrame:
    """Add ``json_text`` from each row's first existing path, dropping rows where none exists."""

    def read_first_existing(paths: list[str]) -> list[tuple]:
        for path in paths:
            with suppress(FileNotFoundError), storage.open_file(path) as stream:
                return [(stream.read(),)]
        return []

    with_paths = df.withColumn("paths", F.array(*paths))
    files = map_files(with_paths, read_first_existing, ["paths"], "file_bytes binary")
    return files.selectExpr(*df.columns, "string(file_bytes) AS json_text")


def yearly_documents(sidecar_files: DataFrame, kind: str) -> DataFrame:
    """Filter to ``<year>_<kind>.json`` files and replace ``file_name`` with ``survey_year``."""
    return (
        sidecar_files.filter(F.col("file_name").rlike(rf"\A[0-9]{{4}}_{kind}\.json\z"))
        .withColumn("survey_year", F.expr("try_cast(left(file_name, 4) AS SMALLINT)"))
        .drop("file_name")
    )


def _parse(documents: DataFrame, document_type: str, shape_check: str) -> DataFrame:
    # Spark stops parsing after the first JSON value. Wrapping the document exposes trailing
    # content, which either keeps the parser from reaching "complete" or becomes a second document.
    wrapped = F.concat(
        F.lit('{"documents":['), "json_text", F.lit('],"complete":true}')
    )
    schema = f"documents array<{document_type}>, complete boolean, rejected string"
    # The generator blocks predicate pushdown, so each document is parsed only once.
    parsed = F.explode(F.array(F.from_json(wrapped, schema, _STRICT_JSON))).alias(
        "parsed"
    )
    # Malformed input could close that wrapper itself, but not also one with a different bracket.
    escapes_wrapper = """json_object_keys('{"document":' || json_text || '}') IS NULL"""
    problem_expr = f"""CASE
        WHEN json_text IS NULL OR size(parsed.documents) = 0 THEN 'empty'
        WHEN parsed.complete IS NULL OR size(parsed.documents) > 1 OR {escapes_wrapper}
        THEN 'invalid_json'
        WHEN parsed.rejected IS NOT NULL OR document IS NULL OR NOT {shape_check}
        THEN 'wrong_shape' END"""
    return (
        documents.select("*", parsed)
        .withColumn("document", F.expr("get(parsed.documents, 0)"))
        .withColumn("problem", F.expr(problem_expr))
        .drop("json_text", "parsed")
    )


def parse_label_documents(documents: DataFrame) -> DataFrame:
    """Replace ``json_text`` with the parsed labels ``document`` and any error in ``problem``."""
    return _parse(documents, _LABELS_TYPE, _LABELS_SHAPE_CHECK)


def parse_layout_documents(documents: DataFrame) -> DataFrame:
    """Replace ``json_text`` with the parsed layout ``document`` and any error in ``problem``."""
    return _parse(documents, _LAYOUT_TYPE, _LAYOUT_SHAPE_CHECK)


def _deduplicate_map_entries(map_col: str) -> str:
    """Return a SQL expression for a map's entries, keeping the last entry for duplicate keys."""
    keys = f"map_keys({map_col})"
    return f"""if(
        size(array_distinct({keys})) = size({map_col}),
        map_entries({map_col}),
        filter(
            map_entries({map_col}),
            (entry, i) -> i = size({map_col}) - array_position(reverse({keys}), entry.key)))"""


def _passthrough_columns(parsed: DataFrame) -> list[str]:
    return [name for name in parsed.columns if name not in ("document", "problem")]


def label_rows(parsed: DataFrame) -> DataFrame:
    """Flatten valid labels documents into rows of ``format_name``, ``code`` and ``code_label``."""
    passthrough_cols = _passthrough_columns(parsed)
    return (
        parsed.filter("problem IS NULL")
        .selectExpr(
            *passthrough_cols,
            f"inline({_deduplicate_map_entries('document')}) AS (format_name, codes)",
        )
        .selectExpr(
            *passthrough_cols,
            "format_name",
            f"inline({_deduplicate_map_entries('codes')}) AS (code, label)",
        )
        .selectExpr(
            *passthrough_cols, "format_name", "code", "string(label) AS code_label"
        )
    )


def layout_rows(parsed: DataFrame) -> DataFrame:
    """Flatten valid layout documents into one row per entry that has a variable name."""
    passthrough_cols = _passthrough_columns(parsed)
    return (
        parsed.filter("problem IS NULL")
        .selectExpr(*passthrough_cols, "posexplode(document) AS (pos, entry)")
        .selectExpr(
            *passthrough_cols,
            "pos + 1 AS ord",
            "string(entry.var) AS var_name",
            "entry.start AS start_pos",
            "entry.length AS field_length",
            "string(entry.label) AS var_label",
            "string(entry.section) AS section_name",
        )
        .filter("var_name IS NOT NULL")
    )


def render_label_documents(dictionary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Render one labels document per group with keys sorted by code point. Codes must be unique."""
    formats = dictionary.groupBy(*by, "format_name").agg(
        F.expr("sort_array(collect_list(struct(code, code_label))) AS codes")
    )
    document_expr = """map_from_entries(transform(
        sort_array(collect_list(struct(format_name, codes))),
        entry -> struct(entry.format_name, map_from_entries(entry.codes))))"""
    return formats.groupBy(*by).agg(F.expr(f"to_json({document_expr}) AS json_text"))


def render_layout_documents(
    layouts: DataFrame, by: Sequence[str], order: str = "ord"
) -> DataFrame:
    """Render one layout document per group, sorted by ``order``, omitting null and empty fields."""
    entry_expr = """struct(
        var_name AS var, start_pos AS start, field_length AS length,
        nullif(var_label, '') AS label, nullif(section_name, '') AS section)"""
    document_expr = (
        f"sort_array(collect_list(struct({order}, {entry_expr} AS entry))).entry"
    )
    return layouts.groupBy(*by).agg(
        F.expr(
            f"to_json({document_expr}, map('ignoreNullFields', 'true')) AS json_text"
        )
    )
