"""Make a wave store queryable through yearly and unified views, label tables and build metadata."""

import io
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavebook import storage
from wavebook.functions.text import quote_name
from wavebook.operators import catalog as tables
from wavebook.operators.keyed import upsert
from wavebook.operators.waves import YEAR, merge_schemas
from wavebook.operators.years import Years, in_years, years_in
from wavebook.plans import view_script
from wavebook.session import empty_frame, run_concurrently
from wavebook.sources.stored_table import StoredTable
from wavebook.sources.wave_store import WaveStore
from wavebook.workspace import checkpoint, qualify_path

VIEW_PREFIX = "waves"

_BUILD_INFO_SCHEMA = (
    "years_loaded array<smallint>, data_location string, built_at timestamp"
)
# Maps label table columns to their aliases in the views.
_VIEW_NAMES = {
    "var_name": "var",
    "format_name": "var",
    "survey_year": "year",
    "code": "value",
    "var_label": "label",
    "code_label": "label",
    "section_name": "section",
}
_SUMMARY_SCHEMA = (
    "survey_year smallint, n_rows bigint, n_columns int, n_label_columns int, "
    "n_variable_labels bigint, n_described bigint, n_value_labels bigint, n_unified_columns int"
)


def register_year_views(
    store: WaveStore, years: Years = None, prefix: str = VIEW_PREFIX
) -> dict[int, DataFrame]:
    """Register a ``<prefix>_<year>`` view with its own schema for the given stored years, or all."""
    store = store.pinned()

    def register_view(year: int) -> DataFrame:
        wave = store.read_year(year)
        wave.createOrReplaceTempView(quote_name(f"{prefix}_{year}"))
        return wave

    stored_years = store.years(years)
    return dict(
        zip(
            stored_years,
            run_concurrently(
                store.spark, (partial(register_view, y) for y in stored_years)
            ),
        )
    )


def register_unified_view(
    store: WaveStore, years: Years = None, name: str = VIEW_PREFIX
) -> DataFrame:
    """Register one view with the merged schema of the given stored years (default: all)."""
    unified_df = store.read(years)
    unified_df.createOrReplaceTempView(name)
    return unified_df


def materialize(unified_df: DataFrame, location: str) -> StoredTable:
    """Write the unified view to a table at ``location``, overwriting any existing copy."""
    has_variables = unified_df.columns != [YEAR]
    table = StoredTable(
        unified_df.sparkSession, location, YEAR if has_variables else None
    )
    table.replace(unified_df)
    return table


class Catalog:
    """A wave store's metadata tables at ``location``, plus a SQL ``script`` defining its views."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.variable_labels = StoredTable(spark, f"{location}/variable_labels")
        self.value_labels = StoredTable(spark, f"{location}/value_labels")
        self.build_info = qualify_path(spark, f"{location}/build_info.json")
        self.script = qualify_path(spark, f"{location}/views.sql")

    def build(
        self,
        store: WaveStore,
        releases: DataFrame,
        variable_labels: DataFrame,
        value_labels: DataFrame,
        force: bool = False,
        label_years: Years = None,
        versions: Mapping[int, str] | None = None,
    ) -> list[int]:
        """Catalog the years in both the store and the manifest, and return them newest first.

        The labels must have unique keys and are upserted into the stored tables. With ``force``,
        they overwrite all stored labels for ``label_years``. The views are also registered.
        Nothing is built if no year qualifies. ``versions`` records each year's source version.
        """
        manifest_years = years_in(releases)
        store = store.pinned()
        years = store.years(manifest_years)
        if not years:
            return []
        overwrite_years = years if label_years is None else label_years
        retained_years = [
            year for year in years if not (force and year in overwrite_years)
        ]

        def upsert_labels(
            table: StoredTable, labels: DataFrame, key_columns: Sequence[str]
        ) -> None:
            with table.writing():
                if table.exists():
                    existing_labels = in_years(table.read(), retained_years)
                    labels = upsert(
                        existing_labels.to(labels.schema.toNullable()),
                        labels,
                        key_columns,
                    )
                table.replace(
                    in_years(labels, years).sortWithinPartitions(*key_columns)
                )

        run_concurrently(
            self.spark,
            [
                partial(
                    upsert_labels,
                    self.variable_labels,
                    variable_labels,
                    tables.VARIABLE_KEY,
                ),
                partial(
                    upsert_labels, self.value_labels, value_labels, tables.VALUE_KEY
                ),
                partial(register_unified_view, store, years),
                partial(register_year_views, store, years),
            ],
        )
        self._write_script(store, years)
        info = {
            "years_loaded": years,
            "data_location": store.root,
            "built_at": datetime.now(UTC).isoformat(),
            "versions": {
                year: versions[year]
                for year in manifest_years
                if year in (versions or {})
            },
        }
        storage.write_json(self.build_info, info)
        self._register_tables()
        return years

    def _label_tables(self) -> dict[str, StoredTable]:
        return {
            "variable_labels": self.variable_labels,
            "value_labels": self.value_labels,
        }

    def _write_script(self, store: WaveStore, years: Sequence[int]) -> None:
        statements = view_script.wave_views(store, years, VIEW_PREFIX)
        for name, table in self._label_tables().items():
            labels = table.read()
            select_sql = f"SELECT {', '.join(_view_columns(labels))} FROM stored_{name}"
            statements += [
                view_script.file_view_sql(
                    f"stored_{name}", labels.schema, "parquet", *table.paths()
                ),
                view_script.query_view(name, select_sql),
            ]
        schema = StructType.fromDDL(_BUILD_INFO_SCHEMA)
        statements.append(
            view_script.file_view_sql("build_info", schema, "json", self.build_info)
        )
        script_sql = "".join(
            statement + view_script.STATEMENT_TERMINATOR for statement in statements
        )
        storage.write_file(self.script, io.BytesIO(script_sql.encode()))

    def merge_value_labels(self, incoming_labels: DataFrame) -> DataFrame:
        """Upsert rows from incoming label documents and return the merge action for each key."""
        with self.value_labels.writing():
            merged_df = checkpoint(
                tables.merge_value_labels(self.value_labels.read(), incoming_labels)
            )
            self.value_labels.replace(merged_df.drop("action", "doc_id"))
            if self.years():
                self._write_script(*self._cataloged())
        return merged_df

    def register_views(self, prefix: str = VIEW_PREFIX) -> None:
        """Register the catalog's temporary views in this session.

        The views are ``<prefix>``, ``<prefix>_<year>``, ``variable_labels (var, year, label,
        section)``, ``value_labels (var, year, value, label)`` and ``build_info``. All data views
        are pinned to the same store commit.
        """
        store, years = self._cataloged()
        register_unified_view(store, years, prefix)
        register_year_views(store, years, prefix)
        self._register_tables()

    def _register_tables(self) -> None:
        info_df = self.spark.read.json(self.build_info, _BUILD_INFO_SCHEMA)
        info_df.createOrReplaceTempView("build_info")
        for name, table in self._label_tables().items():
            labels = table.read()
            labels.selectExpr(*_view_columns(labels)).createOrReplaceTempView(name)

    def years(self) -> list[int]:
        """Return the cataloged years, newest first."""
        return (storage.read_json(self.build_info) or {}).get("years_loaded", [])

    def versions(self) -> dict[int, str]:
        """Return each year's source version as recorded by the last build."""
        stored_versions = (storage.read_json(self.build_info) or {}).get("versions", {})
        return {int(year): version for year, version in stored_versions.items()}

    def _cataloged(self) -> tuple[WaveStore, list[int]]:
        info = storage.read_json(self.build_info)
        if info is None:
            raise FileNotFoundError(
                f"No catalog has been built: {self.build_info} is missing"
            )
        return (
            WaveStore(self.spark, info["data_location"]).pinned(),
            info["years_loaded"],
        )

    def summary(self) -> DataFrame:
        """Return row, column and label counts for each cataloged year."""
        if not self.years():
            return empty_frame(self.spark, _SUMMARY_SCHEMA)

        def aggregate_by_year(df: DataFrame, *agg_exprs: str) -> DataFrame:
            return df.groupBy("survey_year").agg(*map(F.expr, agg_exprs))

        store, years = self._cataloged()
        n_unified_columns = len(merge_schemas(store.columns(years).values()))
        inventory = in_years(store.inventory(), years)
        summary = aggregate_by_year(
            inventory, "max(ord) n_columns", "int(count_if(is_label)) n_label_columns"
        )
        variables = self.variable_labels.read()
        for counts in (
            store.row_counts(years),
            aggregate_by_year(
                variables, "count(*) n_variable_labels", "count(var_label) n_described"
            ),
            aggregate_by_year(self.value_labels.read(), "count(*) n_value_labels"),
        ):
            summary = summary.join(counts, "survey_year", "left")
        summary = summary.fillna(0).withColumn(
            "n_unified_columns", F.lit(n_unified_columns)
        )
        return summary.to(StructType.fromDDL(_SUMMARY_SCHEMA))


def _view_columns(df: DataFrame) -> list[str]:
    return [f"{name} AS {_VIEW_NAMES.get(name, name)}" for name in df.columns]
