"""Generate Spark SQL DDL for a catalog's views, for sessions without Python or a metastore."""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import DataType, StringType, StructType

from wavebook.functions.numbers import number_as_text_sql
from wavebook.functions.text import quote_name
from wavebook.operators.waves import YEAR, disambiguate_column_name, merge_schemas
from wavebook.sources.wave_store import WaveStore

STATEMENT_TERMINATOR = ";\n\n"


def file_view_sql(name: str, schema: StructType, file_format: str, path: str) -> str:
    """Return the DDL for a temporary view that reads all files under ``path`` in place."""
    columns = (
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    return (
        f"CREATE OR REPLACE TEMPORARY VIEW {quote_name(name)} ({', '.join(columns)})\n"
        f"USING {file_format} OPTIONS (path '{escaped_path}', recursiveFileLookup 'true')"
    )


def query_view(name: str, query: str) -> str:
    """Return the DDL for a temporary view over ``query``."""
    return f"CREATE OR REPLACE TEMPORARY VIEW {quote_name(name)} AS\n{query}"


def wave_views(store: WaveStore, years: Sequence[int], prefix: str) -> list[str]:
    """Return the DDL for each ``<prefix>_<year>`` view, then ``<prefix>``, their union by name."""
    schemas = store.columns(years)
    merged_types = merge_schemas(schemas.values())
    year_views = [
        file_view_sql(f"{prefix}_{year}", schema, "parquet", store.year_path(year))
        for year, schema in schemas.items()
    ]
    year_queries = (
        f"SELECT {_aligned_year_query(year, schema, merged_types)} FROM {quote_name(f'{prefix}_{year}')}"
        for year, schema in schemas.items()
    )
    return [*year_views, query_view(prefix, "\nUNION ALL\n".join(year_queries))]


def _aligned_year_query(
    year: int, schema: StructType, merged_types: Mapping[str, DataType]
) -> str:
    """Build a year's SELECT list for the merged schema. A literal YEAR lets filters prune years."""
    fields_by_name = {
        disambiguate_column_name(field.name, merged_types): field for field in schema
    }

    def build_cast_sql(name: str, data_type: DataType) -> str:
        field = fields_by_name.get(name)
        if (
            field
            and data_type == StringType()
            and field.dataType.typeName() in ("float", "double")
        ):
            return number_as_text_sql(field.name)
        source = year if name == YEAR else quote_name(field.name) if field else "NULL"
        return f"CAST({source} AS {data_type.simpleString()})"

    return ", ".join(
        f"{build_cast_sql(name, data_type)} AS {quote_name(name)}"
        for name, data_type in merged_types.items()
    )
