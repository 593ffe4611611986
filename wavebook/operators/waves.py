"""Normalize wave schemas and union waves despite schema drift. A wave is one year's data."""

from collections import defaultdict
from collections.abc import Collection, Container, Iterable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from wavebook.functions.codes import LABEL_SUFFIX, label_name
from wavebook.functions.constants import literal_column
from wavebook.functions.numbers import number_as_text, sum_sql
from wavebook.functions.text import quote_name

YEAR = "YEAR"

_FLOAT_TYPES = (FloatType(), DoubleType())
_MIN_CELLS_PER_TASK = 2_000_000


def max_write_tasks(n_cells: int) -> int:
    """Return the maximum number of write tasks for ``n_cells`` cells, to avoid small files."""
    return n_cells // _MIN_CELLS_PER_TASK + 1


def normalize_column_name(name: str) -> str:
    """Uppercase a column name, leaving any label suffix unchanged."""
    if name.endswith(LABEL_SUFFIX):
        return label_name(name.removesuffix(LABEL_SUFFIX).upper())
    return name.upper()


def disambiguate_column_name(name: str, columns: Container[str]) -> str:
    """Add a suffix if the name collides with a label column, as Spark is case-insensitive."""
    stem = name.removesuffix(LABEL_SUFFIX.upper())
    return f"{name}_VARIABLE" if stem != name and label_name(stem) in columns else name


def normalize_wave(df: DataFrame, year: int | str = "survey_year") -> DataFrame:
    """Prepend a smallint YEAR from a literal or a column, and normalize the other column names."""
    year_sql = quote_name(year) if isinstance(year, str) else year
    return df.selectExpr(
        f"smallint({year_sql}) AS {YEAR}",
        *(
            f"{quote_name(name)} AS {quote_name(normalize_column_name(name))}"
            for name in df.columns
            if name != year
        ),
    )


def downcast_doubles(df: DataFrame, keep_double: Collection[str] = ()) -> DataFrame:
    """Downcast doubles to 32-bit floats and replace NaN with null.

    Floats have about seven significant digits. That is enough for codes, but it rounds weights and
    can make serial numbers collide, so list such columns in ``keep_double``.
    """
    excluded_columns = {name.upper() for name in keep_double}

    def build_cast_expr(name: str, dtype: str) -> str:
        quoted_name = quote_name(name)
        if dtype not in ("double", "float"):
            return quoted_name
        target_type = dtype if name.upper() in excluded_columns else "float"
        return f"{target_type}(if(isnan({quoted_name}), NULL, {quoted_name})) AS {quoted_name}"

    return df.selectExpr(*(build_cast_expr(name, dtype) for name, dtype in df.dtypes))


def cast_to_string(name: str, dtype: DataType) -> Column:
    """Cast a column to string, formatting whole numbers without a decimal point or exponent."""
    return (
        number_as_text(name)
        if dtype in _FLOAT_TYPES
        else F.col(quote_name(name)).cast("string")
    )


def common_type(dtypes: Collection[DataType]) -> DataType:
    """Resolve a column's type across waves: mixed types widen to double, or string if any is."""
    if len(set(dtypes)) == 1:
        return next(iter(dtypes))
    return StringType() if StringType() in dtypes else DoubleType()


def merge_schemas(schemas: Iterable[Iterable[StructField]]) -> dict[str, DataType]:
    """Map every column in the schemas to its :func:`common_type`, in first-seen order."""
    fields = list(chain.from_iterable(schemas))
    dtypes_by_name = defaultdict(list)
    names = {field.name for field in fields}
    for field in fields:
        dtypes_by_name[disambiguate_column_name(field.name, names)].append(
            field.dataType
        )
    return {name: common_type(dtypes) for name, dtypes in dtypes_by_name.items()}


def union_by_name(
    waves: Sequence[DataFrame], column_order: Iterable[str] | None = None
) -> DataFrame:
    """Union waves by name, with nulls for missing columns. Columns default to first-seen order."""
    column_types = merge_schemas(wave.schema for wave in waves)
    merged_schema = StructType(
        [StructField(name, column_types[name]) for name in column_order or column_types]
    )
    return reduce(
        DataFrame.union, (conform_to_schema(wave, merged_schema) for wave in waves)
    )


def conform_to_schema(wave: DataFrame, schema: StructType) -> DataFrame:
    """Project a wave onto ``schema``, with nulls for missing columns and string casts as needed."""
    target_types = {field.name: field.dataType for field in schema}
    names = [disambiguate_column_name(name, target_types) for name in wave.columns]
    if names != wave.columns:
        wave = wave.toDF(*names)
    string_casts = {
        field.name: cast_to_string(field.name, field.dataType)
        for field in wave.schema
        if target_types.get(field.name) == StringType() != field.dataType
    }
    return (wave.withColumns(string_casts) if string_casts else wave).to(schema)


def column_or_null(wave: DataFrame, name: str, dtype: str) -> Column:
    """Return the column if it exists with the given type, otherwise a typed null."""
    has_column = dict(wave.dtypes).get(normalize_column_name(name)) == dtype
    return F.expr(quote_name(name) if has_column else f"CAST(NULL AS {dtype})")


def count_labels(wave: DataFrame) -> Column:
    """Count the non-null label columns in each row."""
    label_columns = (name for name in wave.columns if name.endswith(LABEL_SUFFIX))
    return F.expr(
        sum_sql([f"int({quote_name(name)} IS NOT NULL)" for name in label_columns])
    )


def count_non_null(waves: DataFrame) -> DataFrame:
    """Count total and non-null rows per YEAR and column in one pass.

    ``ord`` is the column's 1-based position.
    """
    counts_sql = ", ".join(f"count({quote_name(name)})" for name in waves.columns)
    counts_by_year = waves.groupBy(YEAR).agg(
        F.expr("count(*) AS n_rows"), F.expr(f"array({counts_sql}) AS filled")
    )
    return counts_by_year.selectExpr(
        YEAR, "n_rows", "posexplode(filled) AS (pos, n_filled)"
    ).select(
        YEAR,
        F.expr("pos + 1 AS ord"),
        literal_column(waves.columns, "array<string>")[F.col("pos")].alias(
            "column_name"
        ),
        "n_rows",
        "n_filled",
    )
