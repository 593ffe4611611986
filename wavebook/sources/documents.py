"""Decode SAS programs and HTML pages from bytes to text, without failing on invalid bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavebook.functions.text import has_extension
from wavebook.sources.archives import unpack
from wavebook.sources.files import with_file_bytes

PROGRAM_EXTENSIONS = ("sas",)
PAGE_EXTENSIONS = ("htm", "html")

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def latin1_text(content_col: str = "file_bytes") -> Column:
    """Decode a binary column as Latin-1, mapping each byte to the code point of the same value."""
    return F.decode(content_col, "ISO-8859-1")


def utf8_text(content_col: str = "file_bytes") -> Column:
    """Decode a binary column as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(content_col).cast("string"))


def decode_programs(files: DataFrame) -> DataFrame:
    """Replace the content column of SAS programs with the decoded ``doc_text``."""
    return (
        with_file_bytes(files).withColumn("doc_text", latin1_text()).drop("file_bytes")
    )


def read_programs(sources: DataFrame) -> DataFrame:
    """Like :func:`decode_programs`, but unzip archives first and report errors in ``problem``."""
    return decode_programs(unpack(sources, "format"))


def decode_by_extension(files: DataFrame) -> DataFrame:
    """Filter to SAS and HTML files and add charset, text, length and replaced-character count."""
    is_program = has_extension("file_name", *PROGRAM_EXTENSIONS)
    documents = files.filter(
        has_extension("file_name", *PROGRAM_EXTENSIONS, *PAGE_EXTENSIONS)
    )
    n_chars = F.length("doc_text").cast("bigint")
    n_valid_chars = F.length(F.replace("doc_text", F.lit(REPLACEMENT_CHARACTER)))
    return (
        with_file_bytes(documents)
        .withColumns(
            {
                "charset": F.when(is_program, "latin-1").otherwise("utf-8"),
                "doc_text": F.when(is_program, latin1_text()).otherwise(utf8_text()),
            }
        )
        .withColumns({"n_chars": n_chars, "n_replaced": n_chars - n_valid_chars})
        .drop("file_bytes")
    )
