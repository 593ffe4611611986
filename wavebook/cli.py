"""The command line: the whole build, each of its stages, and SQL on the result."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavebook.operators.load_status import reconcile_row_counts
from wavebook.operators.years import in_years
from wavebook.plans import metadata
from wavebook.plans.cataloging import VIEW_PREFIX, materialize
from wavebook.plans.compaction import TARGET_ROWS_PER_FILE, compact_store
from wavebook.plans.dataset import Dataset
from wavebook.plans.dictionaries import diff_strict_dictionaries
from wavebook.plans.landing import land_raw_files
from wavebook.plans.publishing import land_build_and_publish
from wavebook.session import build_session, local_frame
from wavebook.sources.manifest import read_manifest
from wavebook.sources.raw_files import RawFiles, RawFolder, RawTable, SiteMirror
from wavebook.sources.tables import SCHEMAS
from wavebook.sources.transport_scan import scan_transport_files

_OPTIONS = {
    "--manifest": {
        "required": True,
        "help": "the releases, as a Parquet table or a JSON document",
    },
    "--raw": {"required": True, "help": "the raw folders"},
    "--output": {"required": True, "help": "where the dataset is built"},
    "--source": {"help": "a *.parquet table of fetched files, or a site mirror"},
    "--years": {
        "type": int,
        "nargs": "+",
        "help": "the survey years to take (default: all)",
    },
    "--force": {"action": "store_true", "help": "redo work that is already finished"},
    "--skip-codebook": {
        "action": "store_true",
        "help": "leave out the documentation archives",
    },
    "--skip-landing": {
        "action": "store_true",
        "help": "use the files already in the raw folders",
    },
    "--describe-all": {
        "action": "store_true",
        "help": "describe variables that no page lists",
    },
    "--strict": {
        "action": "store_true",
        "help": "keep the ranges and apostrophes of code lists",
    },
    "--ranges": {
        "action": "store_true",
        "help": "label data from wide ranges and OTHER as well",
    },
    "--keep-double": {
        "nargs": "+",
        "default": (),
        "help": "variables to keep in double precision",
    },
    "--rows-per-file": {
        "type": int,
        "default": TARGET_ROWS_PER_FILE,
        "help": "the size to aim for",
    },
    "--files": {
        "required": True,
        "nargs": "+",
        "help": "paths or globs of zipped transport files",
    },
    "--encoding": {
        "default": "latin-1",
        "help": "the encoding of their text (default: latin-1)",
    },
    "--columns": {"nargs": "+", "help": "the variables to decode (default: all)"},
    "--reports": {
        "help": "where unreadable files are reported (default: the shared folder)"
    },
    "--to": {"required": True, "help": "where the copy is written"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "statement": {"help": "a query in Spark SQL"},
}
_STAGE_OPTIONS = ("--manifest", "--raw", "--output", "--years", "--force")
_LANDING_OPTIONS = ("--source", "--skip-codebook")
_BUILD_OPTIONS = (
    *_STAGE_OPTIONS,
    "--keep-double",
    "--strict",
    "--describe-all",
    "--ranges",
)


class Commands:
    """CLI subcommand handlers. Each method's docstring is used as its help text."""

    OPTIONS = {
        "land": ("--manifest", "--raw", "--years", "--force", *_LANDING_OPTIONS),
        "build": _BUILD_OPTIONS,
        "publish": (*_BUILD_OPTIONS, *_LANDING_OPTIONS, "--skip-landing", "--to"),
        "layouts": _STAGE_OPTIONS,
        "formats": (*_STAGE_OPTIONS, "--strict"),
        "comments": (*_STAGE_OPTIONS, "--strict"),
        "repairs": ("--manifest", "--raw", "--years", "--save"),
        "load": (*_STAGE_OPTIONS, "--keep-double", "--ranges"),
        "catalog": ("--manifest", "--output", "--force", "--describe-all"),
        "validate": ("--manifest", "--output", "--save"),
        "materialize": ("--output", "--to"),
        "compact": ("--output", "--years", "--rows-per-file"),
        "clear": ("--output", "--years"),
        "sql": ("--output", "statement", "--save"),
        "scan": (
            "statement",
            "--files",
            "--encoding",
            "--columns",
            "--reports",
            "--save",
        ),
    }

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.dataset = Dataset(spark, options.output) if "output" in options else None
        self.raw = RawFolder(spark, options.raw) if "raw" in options else None
        self.releases = (
            read_manifest(spark, options.manifest) if "manifest" in options else None
        )

    def _stage_arguments(self) -> tuple:
        args = (self.options.years, self.options.force)
        return (
            self.releases,
            self.raw,
            self.dataset.metadata,
            *args,
            self.dataset.reports,
        )

    def _source(self) -> RawFiles:
        path = self.options.source
        if path is None:
            raise SystemExit("Landing needs --source")
        if path.rstrip("/").endswith(".parquet"):
            return RawTable(self.spark.read.schema(SCHEMAS["raw_files"]).parquet(path))
        return SiteMirror(self.spark, path)

    def land(self) -> DataFrame:
        """Copy the files that the manifest lists into the raw folders."""
        options = self.options
        args = (
            options.years,
            options.skip_codebook,
            options.force,
            f"{self.raw.root}/reports",
        )
        report_df = land_raw_files(self.releases, self._source(), self.raw, *args)
        return report_df.groupBy("status").count()

    def build(self) -> DataFrame:
        """Run all stages, from the raw folders to the catalog."""
        options = self.options
        args = (options.years, options.force, options.keep_double, options.strict)
        self.dataset.build(
            self.releases, self.raw, *args, options.describe_all, options.ranges
        )
        return self.dataset.summary(self.releases).orderBy("survey_year")

    def publish(self) -> DataFrame:
        """Land, build and publish one folder of Parquet per year."""
        options = self.options
        source = None if options.skip_landing else self._source()
        args = (
            options.years,
            options.force,
            options.skip_codebook,
            options.keep_double,
        )
        args += (options.strict, options.describe_all, options.ranges)
        land_build_and_publish(
            self.releases, source, self.raw, self.dataset, options.to, *args
        )
        return self.dataset.summary(self.releases).orderBy("survey_year")

    def layouts(self) -> DataFrame:
        """Turn layout pages into layout documents."""
        return (
            metadata.parse_layouts(*self._stage_arguments()).groupBy("status").count()
        )

    def formats(self) -> DataFrame:
        """Turn format programs into labels documents."""
        report_df = metadata.parse_format_labels(
            *self._stage_arguments(), self.options.strict
        )
        return report_df.groupBy("status").count()

    def comments(self) -> DataFrame:
        """Recover labels documents from the comments of reader programs."""
        report_df = metadata.parse_comment_labels(
            *self._stage_arguments(), self.options.strict
        )
        return report_df.groupBy("status").count()

    def repairs(self) -> DataFrame:
        """List the codes and labels that --strict would change. Nothing is built."""
        return diff_strict_dictionaries(
            in_years(self.releases, self.options.years), self.raw
        )

    def load(self) -> DataFrame:
        """Convert transport data to labelled yearly Parquet."""
        options = self.options
        args = (options.years, options.force, options.keep_double, options.ranges)
        return (
            self.dataset.load(self.releases, self.raw, *args).groupBy("action").count()
        )

    def catalog(self) -> DataFrame:
        """Catalog the stored years."""
        self.dataset.refresh_catalog(
            self.releases, self.options.force, self.options.describe_all
        )
        return self.dataset.catalog.summary().orderBy("survey_year")

    def validate(self) -> DataFrame:
        """List the releases that are not loaded or whose rows differ from the announced count."""
        counts_df = reconcile_row_counts(self.releases, self.dataset.waves.releases())
        return counts_df.filter("status IN ('not_loaded', 'mismatch')")

    def materialize(self) -> DataFrame:
        """Copy the unified view into a table that does not depend on the dataset's files."""
        self.dataset.catalog.register_views()
        table = materialize(self.spark.table(VIEW_PREFIX), self.options.to)
        return table.read().selectExpr("count(*) AS n_rows")

    def compact(self) -> DataFrame:
        """Merge the small files of a built or streamed dataset. Follow it with clear."""
        years = compact_store(
            self.dataset.waves, self.options.years, self.options.rows_per_file
        )
        return local_frame(self.spark, [*zip(years)], "compacted_year int")

    def clear(self) -> DataFrame:
        """Take superseded files out of the store, and list all that may now be deleted."""
        store = self.dataset.waves
        with store.writing():
            store.clear_superseded(self.options.years)
            return local_frame(
                self.spark, [*zip(store.unused_paths())], "unused_path string"
            )

    def sql(self) -> DataFrame:
        """Query a built dataset: waves, waves_<year>, variable_labels and value_labels."""
        self.dataset.catalog.register_views()
        return self.spark.sql(self.options.statement)

    def scan(self) -> DataFrame:
        """Query zipped transport files directly, as the view transport."""
        options = self.options
        args = (options.files, options.encoding, options.columns, options.reports)
        scan_transport_files(self.spark, *args).createOrReplaceTempView("transport")
        return self.spark.sql(options.statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result or write it to Parquet."""
    parser = argparse.ArgumentParser(prog="wavebook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, flags in Commands.OPTIONS.items():
        subparser = subparsers.add_parser(name, help=getattr(Commands, name).__doc__)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    result_df = getattr(Commands(build_session(), options), options.command)()
    if getattr(options, "save", None):
        result_df.write.parquet(options.save)
    else:
        print(*result_df.columns, sep="\t")
        for row in result_df.toLocalIterator():
            print(*row, sep="\t")
