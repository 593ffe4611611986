"""Queries that read and export dictionaries and layouts as JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavebook.operators.binding import get_latest_dictionary
from wavebook.sources import json_documents
from wavebook.sources.files import write_files
from wavebook.sources.reports import report_problems
from wavebook.sources.tables import read_table
from wavebook.workspace import new_folder


def load_parsed_label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the label documents in ``side_files``, selected by file name."""
    documents = json_documents.yearly_documents(
        read_table(spark, folder, "side_files"), "labels"
    )
    return json_documents.parse_label_documents(documents)


def load_parsed_layout_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the layout documents in ``side_files``, selected by file name."""
    documents = json_documents.yearly_documents(
        read_table(spark, folder, "side_files"), "layout"
    )
    return json_documents.parse_layout_documents(documents)


def read_label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the codes and labels of valid label documents, and report invalid documents."""
    parsed = load_parsed_label_documents(spark, folder)
    report_problems(parsed, "doc_id", "read_label_documents")
    labels = json_documents.label_rows(parsed)
    return labels.select("doc_id", "format_name", "code", "survey_year", "code_label")


def read_layout_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and ordinals of valid layout documents, and report invalid documents."""
    parsed = load_parsed_layout_documents(spark, folder)
    report_problems(parsed, "doc_id", "read_layout_documents")
    field_columns = [
        "var_name",
        "start_pos",
        "field_length",
        "var_label",
        "section_name",
    ]
    return json_documents.layout_rows(parsed).select(
        "doc_id", "ord", "survey_year", *field_columns
    )


def export_label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write each year's dictionary to a JSON file and return the file contents with counts."""
    dictionary = get_latest_dictionary(read_table(spark, folder, "code_labels"))
    file_name = F.expr("survey_year || '_labels.json'")
    path = F.concat_ws("/", F.lit(new_folder(spark, "labels")), file_name)
    documents = json_documents.render_label_documents(dictionary, ["survey_year"])
    write_files(documents, path, F.col("json_text"))
    counts = dictionary.groupBy("survey_year").agg(
        F.expr("count(DISTINCT format_name) AS n_formats"),
        F.expr("count(*) AS n_codes"),
    )
    return json_documents.fetch_documents(counts, path).select(
        "survey_year", file_name.alias("file_name"), "json_text", "n_formats", "n_codes"
    )


def export_layout_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write each layout to a JSON file.

    Returns the file contents with entry counts and the first and last variable names.
    """
    entries = read_table(spark, folder, "layout_entries")
    layout_keys = ["layout_id", "survey_year"]
    file_name = F.expr("survey_year || '_layout.json'")
    path = F.concat_ws("/", F.lit(new_folder(spark, "layouts")), "layout_id", file_name)
    documents = json_documents.render_layout_documents(
        entries, layout_keys, order="entry_id"
    )
    write_files(documents, path, F.col("json_text"))
    stats = entries.groupBy(*layout_keys).agg(
        F.expr("count(*) AS n_entries"),
        F.expr("count_if(var_label != '') AS n_labelled"),
        F.expr("min_by(var_name, entry_id) AS first_var"),
        F.expr("max_by(var_name, entry_id) AS last_var"),
    )
    return json_documents.fetch_documents(stats, path).select(
        *layout_keys,
        file_name.alias("file_name"),
        "json_text",
        *stats.columns[len(layout_keys) :]
    )
