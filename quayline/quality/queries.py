"""Query entry points that run data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from quayline.quality import durations, files, profiles, validation
from quayline.schemas import CALLS, CARGO, DURATIONS, names
from quayline.sources.tables import Tables
from quayline.sources.text_files import FileTable
from quayline.storage import output_folder

# Tables whose first column is expected to be a unique id.
_UNIQUE_ID_LAYOUTS = {"atracacao": CALLS, "tempos_atracacao": DURATIONS, "carga": CARGO}

# Maps each child table to its parent table and join key.
_FOREIGN_KEYS = {
    "tempos_atracacao": ("atracacao", "id_atracacao"),
    "paralisacao": ("atracacao", "id_atracacao"),
    "carga": ("atracacao", "id_atracacao"),
    "carga_conteinerizada": ("carga", "id_carga"),
}


def subject_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file coverage and row counts per year for each of the twelve subjects.

    The transform stage silently skips missing files. To expose these gaps, every subject is marked
    `missing`, `empty` or `present` for each year from a root's first to its last.
    """
    return files.coverage(FileTable(Tables(spark, data_dir).landing_files))


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types, flagging numeric columns that would lose leading zeros.

    Shows what automatic schema inference over all of a file's values would produce: a code such as
    `0201` becomes 201, while decimal-comma numbers and day-first timestamps remain strings.
    """
    return files.infer_column_types(FileTable(Tables(spark, data_dir).landing_files))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the years in which a subject's columns were added, removed or reordered.

    Each header is compared case-insensitively with the nearest earlier year's for the same root and
    subject. A positional union would misalign the columns in these years.
    """
    return files.detect_header_changes(FileTable(Tables(spark, data_dir).landing_files))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each string column of the four main subjects.

    Nulls, outlier markers and missing-value tokens, all null after cleaning, are counted
    separately. The distinct count and maximum length of the rest help size warehouse columns.
    """
    tables = Tables(spark, data_dir)
    subjects = ("atracacao", "tempos_atracacao", "carga", "carga_conteinerizada")
    return profiles.union_with_labels(
        "table_name",
        {name: profiles.profile_text_columns(tables.read(name)) for name in subjects},
    )


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable event timestamps per year.

    The fact tables silently convert malformed timestamps to null, so format changes are only
    visible here. The minimum and maximum timestamps reveal mistyped years.
    """
    return profiles.profile_event_times(Tables(spark, data_dir).calls)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the unmatched rows, orphans and fan-out of each join between the subjects.

    Returns one row per child table with the left join's output row count and the number of child
    rows it would drop, without running the join.
    """
    tables = Tables(spark, data_dir)
    join_profiles = {
        child: profiles.profile_join(tables.read(parent), tables.read(child), key)
        for child, (parent, key) in _FOREIGN_KEYS.items()
    }
    return profiles.union_with_labels("child_table", join_profiles)


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List call and movement ids referenced by child rows but missing from the parent table.

    Joins silently drop orphan rows. The result can be sent to the publisher: it lists each missing
    id with its child table, orphan row count and earliest received time.
    """
    tables = Tables(spark, data_dir)
    orphans = {
        child: profiles.find_missing_parents(
            tables.read(parent), tables.read(child), key
        )
        for child, (parent, key) in _FOREIGN_KEYS.items()
    }
    return profiles.union_with_labels("child_table", orphans)


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids, distinguishing exact duplicates from conflicting versions.

    Duplicates cause join fan-out in the fact tables. An id with one version was only resent; an id
    with several was revised and needs conflict resolution.
    """
    tables = Tables(spark, data_dir)
    duplicates = {
        name: profiles.find_duplicate_ids(
            tables.read(name), layout[0].name, names(layout)
        )
        for name, layout in _UNIQUE_ID_LAYOUTS.items()
    }
    return profiles.union_with_labels("table_name", duplicates)


def column_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the ids whose value differs between their first and latest record.

    Shows which columns are stable on arrival, which get corrected, and how many days later
    corrections can arrive. Columns with no revisions are omitted.
    """
    tables = Tables(spark, data_dir)
    revisions = {
        name: profiles.count_column_revisions(
            tables.read(name), layout[0].name, names(layout[1:])
        )
        for name, layout in _UNIQUE_ID_LAYOUTS.items()
    }
    return profiles.union_with_labels("table_name", revisions)


def port_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days each port takes to report a call after unberthing.

    The yearly median, 95th percentile and maximum indicate how long to wait before treating a
    month's figures as complete.
    """
    return profiles.compute_reporting_lag(Tables(spark, data_dir).calls)


def port_call_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store valid and invalid calls separately and return the invalid ones with failure reasons.

    The checks are `no_id` (null id), `bad_time` (unparseable timestamp), `time_order` (events out
    of order) and `too_long` (value exceeds the warehouse column length). Quarantining an invalid
    record prevents it from failing the entire load.
    """
    output_path = output_folder(spark, output_dir, "screened-calls")
    return validation.validate_and_store_calls(
        Tables(spark, data_dir).calls, output_path
    ).quarantined


def duration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported durations with event timestamps, per port and duration type.

    A pair of call and duration records is `mismatched` if they differ by more than a minute, and
    `recoverable` if the duration is missing but both timestamps are present and in order.
    """
    tables = Tables(spark, data_dir)
    return durations.reconcile_durations(tables.calls, tables.durations)


def restored_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric durations per call, imputing suppressed values from event timestamps.

    Publishers suppress the longest durations as outliers, which biases means downwards. The
    `restored` column lists the imputed durations.
    """
    tables = Tables(spark, data_dir)
    return durations.impute_durations(tables.calls, tables.durations)


def container_weight_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each containerised movement's declared content weight against its gross weight.

    The verdict is `no_contents`, `unknown` if a weight is missing, `overweight` if the contents
    exceed the gross weight, or `ok`. Net weight is only reliable for `ok` rows.
    """
    tables = Tables(spark, data_dir)
    return validation.reconcile_container_weights(tables.cargo, tables.contents)


def stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stay duration outliers that the publisher did not flag.

    A stay is an outlier if it is more than 1.5 interquartile ranges outside its port's quartiles.
    The quartiles are included in the result.
    """
    tables = Tables(spark, data_dir)
    return validation.find_stay_outliers(tables.calls, tables.durations)
