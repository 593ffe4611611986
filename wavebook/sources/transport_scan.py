"""Read zipped SAS Transport files into one wide DataFrame at full precision, without using a store."""

import codecs
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from wavebook.operators.scaling import repartition_across_cores
from wavebook.session import local_frame
from wavebook.sources.files import content_column
from wavebook.sources.reports import write_report
from wavebook.sources.xport import (
    BlockBatch,
    Columns,
    file_problems,
    header_variables,
    map_blocks,
    stage_blocks,
    staged_files,
)
from wavebook.sources.xport_records import LATIN_1, numbers_as_text
from wavebook.workspace import process_temp_folder, hadoop_path

# Variable names have at most eight characters, so they cannot collide with these column names.
SOURCE_FILE = "source_file"
ROW_NUMBER = "row_number"
_UNNAMED_VARIABLE = "_VARIABLE"


class TransportFiles:
    """Reader that decompresses archives into the shared folder once and reuses them across reads.

    The first column of ``archives`` identifies each file, and ``file_bytes`` or ``file_path`` provides
    its content. Large files are decoded across multiple tasks. Only one row per variable name is
    collected to the driver.
    """

    def __init__(self, archives: DataFrame):
        folder = process_temp_folder(archives.sparkSession, "transport-blocks")
        files = archives.select(
            archives[0].alias(SOURCE_FILE), content_column(archives)
        )
        self._blocks = stage_blocks(files, f"{folder}/blocks")
        self._files = staged_files(self._blocks)
        first_seen = F.min(F.struct(SOURCE_FILE, "ord")).alias("first_seen")
        variables_by_name = self.variables().groupBy("var_name")
        variable_stats = variables_by_name.agg(
            first_seen, F.expr("any(var_type = 'char')")
        )
        sorted_variables = sorted(
            variable_stats.collect(), key=lambda row: row.first_seen
        )
        self.is_text: dict[str, bool] = {
            name: is_text for name, _, is_text in sorted_variables
        }

    def variables(self) -> DataFrame:
        """Return one row per readable ``source_file`` and variable, with its type and label."""
        return header_variables(self._files.where("problem IS NULL"))

    def problems(self) -> DataFrame:
        """Return unreadable files with their failure reasons, and variables shadowed by later ones."""
        return file_problems(self._files, SOURCE_FILE)

    def read(
        self,
        encoding: str = LATIN_1,
        columns: Sequence[str] | None = None,
        as_text: Collection[str] = (),
    ) -> DataFrame:
        """Read ``source_file``, a 1-based ``row_number`` and the selected variables (all by default).

        Variable names are uppercased, and a variable missing from a file is null for its rows.
        Numbers are read as doubles unless the variable is text in any file or is listed in
        ``as_text``, in which case they become strings and integers keep their exact digits. Trailing
        blanks are trimmed from text, and bytes invalid in ``encoding`` become replacement characters.
        """
        encoding, text_overrides = codecs.lookup(encoding).name, {
            name.upper() for name in as_text
        }
        selected_columns = (
            self.is_text if columns is None else [name.upper() for name in columns]
        )
        is_text = {
            name: name in text_overrides or self.is_text.get(name, False)
            for name in selected_columns
        }
        schema = StructType([self._blocks.schema[SOURCE_FILE]]).add(
            ROW_NUMBER, LongType()
        )
        for name in is_text:
            schema.add(
                name or _UNNAMED_VARIABLE,
                StringType() if is_text[name] else DoubleType(),
            )

        def cast_values(values: np.ndarray | pa.StringArray, name: str) -> pa.Array:
            if isinstance(values, pa.Array):
                return values
            return (
                numbers_as_text(values)
                if is_text[name]
                else pa.array(values, from_pandas=True)
            )

        def decode_batch(block_batch: BlockBatch) -> Iterator[Columns]:
            decoded_columns = {
                SOURCE_FILE: block_batch.field(SOURCE_FILE),
                ROW_NUMBER: pa.array(block_batch.row_numbers),
            }
            for name in block_batch.variables.keys() & is_text:
                chunks = (
                    (rows, cast_values(values, name))
                    for rows, values in block_batch.decode(name, encoding)
                )
                decoded_columns[name or _UNNAMED_VARIABLE] = block_batch.column(chunks)
            yield decoded_columns

        return map_blocks(self._blocks.drop("replaced"), decode_batch, schema)


def scan_transport_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    encoding: str = LATIN_1,
    columns: Sequence[str] | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Read archives from the given paths or globs into one DataFrame; see :meth:`TransportFiles.read`.

    Matched paths are deduplicated. Unreadable files and unmatched patterns produce no rows and are
    recorded in a report.
    """
    patterns = [paths] if isinstance(paths, str) else paths
    matches = {pattern: _matching_files(spark, pattern) for pattern in patterns}
    path_rows = [(path, path) for path in sorted(set().union(*matches.values()))]
    paths_df = local_frame(spark, path_rows, "name string, file_path string")
    files = TransportFiles(repartition_across_cores(paths_df))

    unmatched_rows = [
        (pattern, "absent", None) for pattern in matches if not matches[pattern]
    ]
    unmatched_df = local_frame(
        spark, unmatched_rows, "pattern string, problem string, var_name string"
    )
    write_report(files.problems().union(unmatched_df), "scan_transport_files", reports)
    return files.read(encoding, columns)


def _matching_files(spark: SparkSession, pattern: str) -> list[str]:
    filesystem, glob = hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(glob) or ()
    return [status.getPath().toString() for status in statuses if status.isFile()]
