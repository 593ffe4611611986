"""Decode staged transport blocks into labelled waves, using a separate dictionary per release.

Dictionary data grows with the number of releases, so it cannot be embedded as constants. Each
dictionary is joined to its release's file and stored with the blocks, and labels are applied during
decoding. This avoids shuffling observations.
"""

from collections import defaultdict
from collections.abc import Collection, Container, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from wavebook.functions.codes import (
    NUMBER_PATTERN,
    SENTINEL_CODES,
    key_number,
    label_name,
)
from wavebook.functions.text import WHITE_SPACE
from wavebook.operators.binding import (
    MAX_CODE,
    build_format_intervals,
    mask_sentinels,
    match_formats_by_name,
)
from wavebook.operators.code_ranges import split_into_disjoint_intervals
from wavebook.operators.waves import (
    YEAR,
    common_type,
    disambiguate_column_name,
    max_write_tasks,
)
from wavebook.sources.xport import (
    ADDED_BYTES,
    BlockBatch,
    Columns,
    list_parent_indices,
    map_blocks,
    indices_by_name,
    staged_files,
)
from wavebook.sources.xport_records import numbers_as_text
from wavebook.workspace import checkpoint

RELEASE_ID = "RELEASE_ID"
ROW_NUMBER = "ROW_NUMBER"

# Provenance columns, placed before the survey variables.
ORIGIN_COLUMNS = {YEAR: ShortType(), RELEASE_ID: LongType(), ROW_NUMBER: LongType()}


def release_lookups(
    dictionaries: DataFrame,
    sentinels: Collection[str] = SENTINEL_CODES,
    ranges: bool = False,
) -> DataFrame:
    """Return one row per release with label ``lookups`` for each variable that could bind to a format.

    Lookups are sorted by preference, so the first for a variable takes precedence. Codes are stored
    as disjoint intervals in ascending order. Only plain integers are included, unless ``ranges``
    enables padded codes, wide ranges and OTHER. ``added_bytes`` is an upper bound on the size of one
    observation's labels.
    """
    group_keys = ["release_id", "format_name"]
    if ranges:
        code_labels = checkpoint(dictionaries.select(*group_keys, "code", "code_label"))
        intervals = split_into_disjoint_intervals(
            checkpoint(build_format_intervals(code_labels, group_keys, sentinels)),
            group_keys,
        )
        # Keep formats with no labelled codes so that they still bind to variables.
        entries = intervals.unionByName(
            code_labels.select(*group_keys).distinct(), allowMissingColumns=True
        )
    else:
        bounds = dict.fromkeys(
            ["low", "high"], F.nullif(key_number("code"), F.lit(MAX_CODE))
        )
        entries = mask_sentinels(dictionaries, sentinels).withColumns(bounds)
    valid_entry_expr = "if(low IS NOT NULL AND code_label IS NOT NULL, struct(low, high, code_label), NULL)"
    formats = entries.groupBy(*group_keys).agg(
        F.expr(f"sort_array(collect_list({valid_entry_expr})) AS entries"),
        F.expr("max(octet_length(code_label)) AS longest"),
    )
    lookup_expr = (
        "struct(preference, var_name, entries.low, entries.high, entries.code_label)"
    )
    candidates_by_release = match_formats_by_name(formats).groupBy("release_id")
    added_bytes = F.sum("longest").alias(ADDED_BYTES)
    return candidates_by_release.agg(
        F.expr(f"sort_array(collect_list({lookup_expr})) AS lookups"), added_bytes
    )


@dataclass(frozen=True)
class WaveSpec:
    """Output schema and cell count for a set of releases from one survey year."""

    year: int
    schema: StructType
    n_cells: int


def file_headers(blocks: DataFrame) -> DataFrame:
    """Return one metadata row per staged file, listing the variables ``bound`` to a format."""
    bound_variables = F.array_intersect("variables.var_name", "lookups.var_name")
    return (
        staged_files(blocks)
        .withColumn("bound", bound_variables)
        .drop("lookups", ADDED_BYTES)
    )


def infer_wave_specs(
    headers: DataFrame,
    existing_schemas: Mapping[int, StructType],
    keep_double: Collection[str] = (),
) -> list[WaveSpec]:
    """Infer one spec per year, largest first, collecting only one row per year and variable.

    A variable is typed as a string if it is text in any file or in that year's existing schema.
    """
    # A numeric key avoids the sort-based aggregation a struct needs. A header has under 10,000 variables.
    position_expr = "CAST(release_id AS DECIMAL(19)) * 10000 + nvl(pos, 0)"
    column_stats = (
        headers.selectExpr("*", "posexplode_outer(variables) AS (pos, variable)")
        .groupBy("survey_year", "variable.var_name")
        .agg(
            F.expr(f"min({position_expr}) AS first_seen"),
            F.expr("any(variable.is_text) AS is_text"),
            F.expr("any(array_contains(bound, variable.var_name)) AS is_bound"),
            F.expr("sum(n_rows) AS n_rows"),
        )
    )
    columns_by_year = defaultdict(list)
    double_columns = {name.upper() for name in keep_double}
    for column in sorted(column_stats.collect(), key=lambda column: column.first_seen):
        columns_by_year[column.survey_year].append(column)
    specs = [
        WaveSpec(
            year,
            _build_wave_schema(columns, existing_schemas.get(year, ()), double_columns),
            sum(c.n_rows for c in columns),
        )
        for year, columns in columns_by_year.items()
    ]
    return sorted(specs, key=lambda spec: -spec.n_cells)


def _build_wave_schema(
    columns: Sequence[Row], existing_schema: StructType, keep_double: Container[str]
) -> StructType:
    existing_types = {field.name: field.dataType for field in existing_schema}
    reserved_names = {
        *existing_types,
        *(label_name(column.var_name) for column in columns if column.is_bound),
    }
    schema = StructType()
    for name, data_type in ORIGIN_COLUMNS.items():
        schema.add(name, data_type)
    for column in columns:
        if column.var_name is not None:
            name = column_name(column.var_name, reserved_names)
            numeric_type = (
                DoubleType() if column.var_name in keep_double else FloatType()
            )
            data_type = StringType() if column.is_text else numeric_type
            schema.add(
                name, common_type([data_type, existing_types.get(name, data_type)])
            )
            if column.is_bound:
                schema.add(label_name(name), StringType())
    return schema


def column_name(variable: str, columns: Container[str]) -> str:
    """Return a variable's column name, changed only if it would be ambiguous in Spark."""
    return (
        f"{variable}_VARIABLE"
        if variable in ("", YEAR)
        else disambiguate_column_name(variable, columns)
    )


def decode_wave(blocks: DataFrame, spec: WaveSpec) -> DataFrame:
    """Decode the blocks for ``spec.year`` into labelled observations."""
    types = {field.name: field.dataType.typeName() for field in spec.schema}

    def decode_batch(block_batch: BlockBatch) -> Iterator[Columns]:
        columns: Columns = {
            YEAR: block_batch.field("survey_year"),
            RELEASE_ID: block_batch.field("release_id"),
            ROW_NUMBER: pa.array(block_batch.row_numbers),
        }
        lookups = _lookups_by_variable(
            block_batch.batch["lookups"], block_batch.variables
        )
        for variable in block_batch.variables:
            name = (
                f"{variable}_VARIABLE" if f"{variable}_VARIABLE" in types else variable
            )
            chunks = block_batch.decode(variable)
            if lookup := lookups.get(variable):
                labels = (
                    (rows, lookup.labels_of(values, block_batch.owners[rows]))
                    for rows, values in chunks
                )
                columns[label_name(name)] = block_batch.column(labels)
            columns[name] = block_batch.column(
                (rows, _cast_to_storage_type(values, types[name]))
                for rows, values in chunks
            )
        yield columns

    year_blocks = blocks.where(f"survey_year = {spec.year}").drop("replaced")
    return map_blocks(
        year_blocks.coalesce(max_write_tasks(spec.n_cells)), decode_batch, spec.schema
    )


def _cast_to_storage_type(values: np.ndarray | pa.StringArray, kind: str) -> pa.Array:
    """Cast decoded values to 'double', 'float' or 'string'. Numbers are cast to strings via float32."""
    if isinstance(values, pa.Array):
        return values
    if kind != "double":
        with np.errstate(over="ignore"):
            values = values.astype(np.float32)
    return (
        numbers_as_text(values)
        if kind == "string"
        else pa.array(values, from_pandas=True)
    )


class _CodeRangeLookup:
    """Label lookup for one variable across multiple blocks, each with its own code intervals."""

    def __init__(self, block_indices: np.ndarray, lookups: pa.StructArray):
        *_, lows, highs, labels = lookups.flatten()
        interval_blocks = block_indices[list_parent_indices(lows)]
        lows = lows.flatten().to_numpy()
        self._bounds = np.unique(lows)
        self._labels = labels.flatten()
        self._starts = self._ranks(interval_blocks, lows)
        # A code below all intervals resolves to this trailing sentinel, which matches no block.
        self._holders = np.append(interval_blocks, -1)
        self._highs = np.append(highs.flatten().to_numpy(), 0)

    def _ranks(self, block_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Build composite (block, code) sort keys so that one binary search covers all blocks."""
        return block_indices * (len(self._bounds) + 1) + np.searchsorted(
            self._bounds, codes, "right"
        )

    def labels_of(
        self, values: np.ndarray | pa.StringArray, block_indices: np.ndarray
    ) -> pa.Array:
        """Look up each value's label in its block's intervals, returning null if none matches."""
        codes, is_numeric = _code_numbers(values)
        indices = (
            np.searchsorted(self._starts, self._ranks(block_indices, codes), "right")
            - 1
        )
        is_match = (
            is_numeric
            & (self._holders[indices] == block_indices)
            & (codes <= self._highs[indices])
        )
        return self._labels.take(pa.array(indices, mask=~is_match))


def _lookups_by_variable(
    lookups: pa.ListArray, variables: Container[str]
) -> dict[str, _CodeRangeLookup]:
    """Build a lookup for each variable from its first candidate in each block that has one."""
    candidates = lookups.flatten()
    parent_indices = list_parent_indices(lookups)
    result = {}
    for name, indices in indices_by_name(candidates.field("var_name")).items():
        if name in variables:
            block_indices, first_indices = np.unique(
                parent_indices[indices], return_index=True
            )
            result[name] = _CodeRangeLookup(
                block_indices, candidates.take(indices[first_indices])
            )
    return result


def _code_numbers(values: np.ndarray | pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's :func:`wavebook.functions.codes.code_number` and a mask of finite numbers."""
    if isinstance(values, pa.Array):
        text = pc.utf8_trim(values, WHITE_SPACE)
        is_numeric = pc.match_substring_regex(text, rf"\A{NUMBER_PATTERN}\z")
        values = (
            pc.if_else(is_numeric, text, None)
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
    fits_int64 = (values >= -(2.0**63)) & (values < 2.0**63)
    codes = np.where(fits_int64, values, 0).astype(np.int64)
    return np.where(fits_int64, codes, MAX_CODE), np.isfinite(values)
