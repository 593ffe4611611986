"""Load zipped SAS Transport data into the wave store, with a label column per coded variable."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavebook.operators.scaling import (
    broadcast_if_small,
    estimate_partition_count,
    hint_shuffle_join,
)
from wavebook.operators.waves import (
    column_or_null,
    conform_to_schema,
    count_labels,
    disambiguate_column_name,
)
from wavebook.operators.years import Years, in_years
from wavebook.session import run_concurrently
from wavebook.sources.files import content_column
from wavebook.sources.manifest import DATA_KIND, list_artifacts
from wavebook.sources.raw_files import RawFiles
from wavebook.sources.release_waves import (
    RELEASE_ID,
    WaveSpec,
    decode_wave,
    file_headers,
    release_lookups,
    infer_wave_specs,
)
from wavebook.sources.reports import write_report
from wavebook.sources.staging import Move
from wavebook.sources.wave_store import LEDGER_COLUMNS, WaveFolder, WaveStore
from wavebook.sources.xport import ADDED_BYTES, stage_blocks
from wavebook.workspace import checkpoint, scratch_folder, unique_name

# Maps the years written by a load to additional folder moves that must be in the same commit.
CompanionMovesFn = Callable[[Collection[int]], Iterable[Move]]

# Limits sort size: each task sorts the blocks of all its archives by year before staging them.
ARCHIVES_PER_TASK = 2000


def load_waves(
    releases: DataFrame,
    raw: RawFiles,
    dictionaries: DataFrame,
    store: WaveStore,
    years: Years = None,
    force: bool = False,
    reports: str | None = None,
    keep_double: Collection[str] = (),
    get_companion_moves: CompanionMovesFn | None = None,
    ranges: bool = False,
) -> DataFrame:
    """Load new releases incrementally, or overwrite the releases' entire years with ``force``.

    ``dictionaries`` holds the codes for each release; releases without codes load unlabelled. With
    ``ranges``, a value with no exact match falls back to the label of its padded form, the
    narrowest range containing it, or OTHER. Returns a report that marks each release as 'loaded',
    'skipped', 'failed' or 'no_input'.
    """
    selected_releases = in_years(releases, years)
    with store.writing():
        already_loaded = (
            store.releases()
            .filter(F.lit(not force))
            .selectExpr("release_id", "true AS done")
        )
        pending = selected_releases.join(already_loaded, "release_id", "left_anti")
        archives = checkpoint(raw.present(list_artifacts(pending, kinds=[DATA_KIND])))
        options = (force, keep_double, get_companion_moves, ranges)
        attempts = load_archives(archives, raw, dictionaries, store, *options)
    outcomes = (
        selected_releases.join(already_loaded, "release_id", "left")
        .join(attempts.selectExpr("*", "true AS attempted"), "release_id", "left")
        .selectExpr(
            "release_id",
            "survey_year",
            """CASE WHEN done THEN 'skipped' WHEN attempted IS NULL THEN 'no_input'
                    WHEN problem IS NULL THEN 'loaded' ELSE 'failed' END AS action""",
            "n_rows",
            "replaced_variables",
            "if(done IS NULL AND attempted IS NULL, 'absent', problem) AS problem",
        )
    )
    return write_report(outcomes, "load_waves", reports)


def load_archives(
    archives: DataFrame,
    raw: RawFiles,
    dictionaries: DataFrame,
    store: WaveStore,
    replace_years: bool = False,
    keep_double: Collection[str] = (),
    get_companion_moves: CompanionMovesFn | None = None,
    ranges: bool = False,
    best_sources: DataFrame | None = None,
) -> DataFrame:
    """Load the readable data archives into the store in a single commit.

    Archives are upserted by release; with ``replace_years``, their entire years are overwritten.
    The ``label_kind`` column, if present, is recorded in the store's ledger. Returns
    ``release_id`` with ``n_rows`` or a ``problem``.

    ``best_sources`` gives each release's preferred label source ``kind``. Releases still awaiting
    that source are written to separate folders, so relabelling them does not rewrite the others.
    """
    spark = store.spark
    if "label_kind" not in archives.columns:
        archives = archives.withColumn("label_kind", F.expr("string(NULL)"))
    release_ids = broadcast_if_small(archives.select("release_id"))
    flagged_archives = _flag_awaiting_labels(archives, best_sources)
    lookups = release_lookups(
        dictionaries.join(release_ids, "release_id", "left_semi"), ranges=ranges
    )
    files = raw.with_content(
        flagged_archives.join(hint_shuffle_join(lookups), "release_id", "left")
    )
    passthrough_columns = [
        "release_id",
        "survey_year",
        "label_kind",
        "is_waiting",
        "lookups",
        ADDED_BYTES,
    ]
    files = files.select(*passthrough_columns, content_column(files))
    if "file_path" in files.columns:
        # Paths are cheap to range-partition, and fewer years per task means fewer staged files.
        num_partitions = estimate_partition_count(archives, ARCHIVES_PER_TASK)
        files = checkpoint(files).repartitionByRange(
            num_partitions, "survey_year", "release_id"
        )

    with store.writing(), scratch_folder(spark, "transport-blocks") as scratch:
        blocks = stage_blocks(files, f"{scratch}/blocks", ["survey_year", "is_waiting"])
        headers = checkpoint(file_headers(blocks))
        ledger_entries = headers.filter("problem IS NULL").select(
            *LEDGER_COLUMNS, "is_waiting"
        )
        options = (replace_years, keep_double, best_sources)
        new_folders, stale_folders = _write_years(
            blocks, ledger_entries, store, *options
        )
        years = {folder.year for folder in new_folders}
        companion_moves = get_companion_moves(years) if get_companion_moves else ()
        store.commit(
            new_folders, years if replace_years else (), stale_folders, companion_moves
        )

    replaced_expr = "replaced.var_name AS replaced_variables"
    return headers.selectExpr("release_id", "n_rows", replaced_expr, "problem")


def _flag_awaiting_labels(
    releases: DataFrame, best_sources: DataFrame | None
) -> DataFrame:
    """Add ``is_waiting``, true if a release has a preferred source other than ``label_kind``."""
    if best_sources is None:
        return releases.withColumn("is_waiting", F.lit(False))
    preferred_kinds = best_sources.selectExpr("release_id", "kind AS best")
    is_waiting = F.expr("best IS NOT NULL AND NOT best <=> label_kind")
    joined = releases.join(preferred_kinds, "release_id", "left")
    return joined.withColumn("is_waiting", is_waiting).drop("best")


def _write_years(
    blocks: DataFrame,
    ledger_entries: DataFrame,
    store: WaveStore,
    replace_years: bool,
    keep_double: Collection[str],
    best_sources: DataFrame | None,
) -> tuple[list[WaveFolder], list[WaveFolder]]:
    """Write one folder per year, plus a separate one for any of its releases awaiting labels.

    Returns the new folders and the stale folders they replace. Releases in a stale folder that are
    not being reloaded are copied into the new folders.
    """
    stored_schemas = {} if replace_years else store.columns()
    specs = infer_wave_specs(ledger_entries, stored_schemas, keep_double)
    if not specs:
        return [], []
    stale_folders = (
        _find_stale_folders(store, ledger_entries, specs) if stored_schemas else []
    )
    source_folders = defaultdict(list)
    if stale_folders:
        retained_entries = store.ledger(stale_folders).join(
            ledger_entries, "release_id", "left_anti"
        )
        retained_entries = checkpoint(
            _flag_awaiting_labels(retained_entries, best_sources)
        )
        retained_ids = broadcast_if_small(
            retained_entries.selectExpr(f"release_id AS {RELEASE_ID}", "is_waiting")
        )
        source_batches = retained_entries.select(
            "is_waiting", "survey_year", "write_batch"
        ).distinct()
        for is_waiting, year, batch in sorted(source_batches.collect()):
            source_folders[is_waiting, year].append(WaveFolder(year, batch))
        ledger_entries = ledger_entries.union(
            retained_entries.select(*ledger_entries.columns)
        )

    def write_wave(is_waiting: bool, batch: str, spec: WaveSpec) -> WaveFolder:
        batch_filter = F.col("is_waiting") == is_waiting
        wave = decode_wave(blocks.filter(batch_filter), spec)
        for scan in store.scans(source_folders.get((is_waiting, spec.year), [])):
            retained_rows = scan.join(
                retained_ids.filter(batch_filter), RELEASE_ID, "left_semi"
            )
            wave = wave.union(conform_to_schema(retained_rows, spec.schema))
        return store.write_folder(WaveFolder(spec.year, batch), wave)

    resolved_schemas = {
        s.year: StructType([*stored_schemas.get(s.year, ()), *s.schema]) for s in specs
    }
    split_waiting, ledger_jobs, folder_args = best_sources is not None, [], []
    for is_waiting in (False, True) if split_waiting else (False,):
        batch_entries, batch = (
            ledger_entries.filter(F.col("is_waiting") == is_waiting),
            unique_name(),
        )
        if batch_specs := (
            infer_wave_specs(batch_entries, resolved_schemas)
            if stale_folders or split_waiting
            else specs
        ):
            ledger_jobs.append(partial(store.write_ledger, batch, batch_entries))
            folder_args += [(is_waiting, batch, spec) for spec in batch_specs]
    folder_args.sort(key=lambda args: -args[-1].n_cells)
    jobs = [*ledger_jobs, *(partial(write_wave, *args) for args in folder_args)]
    return run_concurrently(store.spark, jobs)[len(ledger_jobs) :], stale_folders


def _find_stale_folders(
    store: WaveStore, ledger_entries: DataFrame, specs: Sequence[WaveSpec]
) -> list[WaveFolder]:
    """Return the folders containing a reloaded release or a column whose type or name changes."""
    reloaded = store.releases().join(ledger_entries, "release_id", "left_semi")
    reloaded_batches = (
        reloaded.select("survey_year", "write_batch").distinct().collect()
    )
    stale_folders = {WaveFolder(*row) for row in reloaded_batches}
    types_by_year = {
        spec.year: {field.name: field.dataType for field in spec.schema}
        for spec in specs
    }
    folders = store.folders(types_by_year)
    for folder, schema in zip(folders, store.schemas(folders)):
        target_types = types_by_year[folder.year]
        for field in schema:
            type_changed = (
                target_types.get(field.name, field.dataType) != field.dataType
            )
            if (
                type_changed
                or disambiguate_column_name(field.name, target_types) != field.name
            ):
                stale_folders.add(folder)
    return sorted(stale_folders)


def read_as_numeric(store: WaveStore, variables: Sequence[str]) -> DataFrame:
    """Read all stored rows with ``variables`` as numbers, or null where a release supplied text."""
    folders = store.folders()
    waves = store.read_folders(folders)
    string_columns = [
        name
        for name, data_type in waves.dtypes
        if name in variables and data_type == "string"
    ]
    if not string_columns:
        return waves
    source_numeric_names = F.expr(
        "filter(variables, variable -> NOT variable.is_text).var_name"
    )
    names_to_cast = F.array_intersect(source_numeric_names, F.lit(string_columns))
    ledger = store.ledger(folders)
    releases = ledger.select("release_id", names_to_cast).toDF(
        RELEASE_ID, "numeric_variables"
    )
    numeric_casts = {
        name: F.when(
            F.array_contains("numeric_variables", name), F.col(name).try_cast("float")
        )
        for name in string_columns
    }
    joined = waves.join(broadcast_if_small(releases), RELEASE_ID)
    return joined.withColumns(numeric_casts).drop("numeric_variables")


def count_stored_totals(store: WaveStore) -> DataFrame:
    """Count the rows and labels in the stored files for each non-empty release."""
    folders = store.folders()
    waves = store.read_folders(folders)
    release_id = column_or_null(waves, RELEASE_ID, "bigint")
    totals = (
        waves.select(
            release_id.alias("release_id"), count_labels(waves).alias("n_labels")
        )
        .groupBy("release_id")
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(n_labels) AS n_labels"))
    )
    ledger = store.ledger(folders).select("release_id", "survey_year", "label_kind")
    return ledger.join(totals, "release_id")
