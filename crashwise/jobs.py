"""Entry points: each job takes a SparkSession and the folder holding the
parquet tables (`collisions`, `collision_export_lines`, `collision_revisions`)
and returns its report as a DataFrame.

Most jobs are lazy.  Jobs whose steps include storing data (load steps,
quarantine, report runs and files, the correction store, the incremental
loader, model training) do that work before returning, in the folder given as
`store_dir`, or else in a new one under the shared folder
(`spark.checkpoint.dir`), whose name is logged.  Jobs only wire sources to
plans; the work lives in `crashwise.plans` and `crashwise.streaming`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashwise import schema as S
from crashwise.io import ensure_checkpoint_dir, new_shared_dir, write_table
from crashwise.operators.cleaning import clean_collisions as _clean
from crashwise.operators.cleaning import clean_records
from crashwise.operators.factors import accident_factor_pairs as _pairs
from crashwise.operators.factors import factor_mentions as _mentions
from crashwise.plans import associations as A
from crashwise.plans import clusters as K
from crashwise.plans import exploration as E
from crashwise.plans import exports as X
from crashwise.plans import history as H
from crashwise.plans import matching as N
from crashwise.plans import models as M
from crashwise.plans import places as L
from crashwise.plans import profiles as P
from crashwise.plans import quality as Q
from crashwise.plans import reports as R
from crashwise.plans import revisions as V
from crashwise.plans import steps as T
from crashwise.plans import trends as Y
from crashwise.sources.csv_files import read_collision_csv
from crashwise.sources.export_lines import scan_inferred, scan_typed
from crashwise.sources.tables import read_collisions, read_export_lines, read_revisions
from crashwise.streaming import revisions as C

log = logging.getLogger("crashwise")


def _collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_collisions(spark, tables_dir)


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(read_collisions(spark, tables_dir))


def _store(spark: SparkSession, store_dir: str | None, purpose: str) -> str:
    """The caller's folder, or a new one under the shared folder."""
    store_dir = store_dir or new_shared_dir(spark, purpose)
    log.info("%s: stored in %s", purpose, store_dir)
    return store_dir


# The three published reports and the load step.

def _stored_load(spark: SparkSession, clean: DataFrame, purpose: str, store_dir: str | None) -> DataFrame:
    """The load step as run: write the cleaned table, count it, continue from the stored copy."""
    stored = write_table(clean, _store(spark, store_dir, purpose))
    log.info("%s: %d cleaned rows", purpose, stored.count())
    return stored


def clean_collisions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load step: dated records, borough defaulted, ten report columns; stored and counted."""
    return _stored_load(spark, _cleaned(spark, tables_dir), "clean_collisions", store_dir)


def borough_weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, lethal accidents, casualty sums and lethal share per borough, year and ISO week."""
    return R.borough_weekly_stats(_cleaned(spark, tables_dir))


def weekly_lethal_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lethal accidents per calendar year and ISO week."""
    return R.weekly_lethal_accidents(_cleaned(spark, tables_dir))


def factor_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contributing factor: distinct accidents, lethal ones, death and lethal percentages."""
    return R.factor_severity(_cleaned(spark, tables_dir))


def report_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the borough-weekly report by year, week and borough."""
    return (R.borough_weekly_stats(_cleaned(spark, tables_dir))
            .orderBy(S.YEAR, S.WEEK, S.BOROUGH).limit(rows))


# Steps of the factor report.

def factor_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per named factor per dated record, with the slot it was named in."""
    return (_mentions(_cleaned(spark, tables_dir))
            .select(S.UNIQUE_KEY, S.SLOT, S.FACTOR, S.NUMBER_INJURED, S.NUMBER_KILLED))


def accident_factor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (collision key, factor) pairs with the casualties of one of their records."""
    return (_pairs(_mentions(_cleaned(spark, tables_dir)))
            .select(S.UNIQUE_KEY, S.FACTOR, S.NUMBER_INJURED, S.NUMBER_KILLED))


def clean_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the load step keeps and records it drops for a missing date."""
    return P.clean_row_count(_collisions(spark, tables_dir))


def factor_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each factor is named in each vehicle slot, and how often lethally."""
    return P.factor_slot_counts(_cleaned(spark, tables_dir))


# Report variants.

def weekly_lethal_accidents_iso_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lethal accidents per ISO week keyed by the ISO week-numbering year."""
    return R.weekly_lethal_accidents_iso_year(_cleaned(spark, tables_dir))


def factor_severity_plain_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor report with the lethal percentage taken over accidents only."""
    return R.factor_severity_plain_percentage(_cleaned(spark, tables_dir))


def factor_severity_deterministic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor report with a fixed survivor among disagreeing repeated records."""
    return R.factor_severity_deterministic(_cleaned(spark, tables_dir))


def factor_severity_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor report over case- and white-space-folded factor names."""
    return P.factor_severity_normalized(_cleaned(spark, tables_dir))


def yearly_lethal_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, lethal accidents and deaths per calendar year."""
    return P.yearly_lethal_accidents(_collisions(spark, tables_dir))


def borough_yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borough report per calendar year instead of per week."""
    return P.borough_yearly_stats(_cleaned(spark, tables_dir))


def borough_factor_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accidents and lethal accidents per borough and factor."""
    return P.borough_factor_severity(_cleaned(spark, tables_dir))


def factor_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records naming each factor, and lethal ones, per year and ISO week."""
    return P.factor_weekly_counts(_collisions(spark, tables_dir))


def vehicle_type_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, lethal records and deaths per vehicle type code."""
    return P.vehicle_type_severity(_collisions(spark, tables_dir))


def road_user_casualties_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pedestrian, cyclist and motorist casualties per borough and week."""
    return P.road_user_casualties_weekly(_collisions(spark, tables_dir))


def hourly_collision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and lethal share per borough and hour of the day."""
    return P.hourly_collision_profile(_collisions(spark, tables_dir))


def weekday_lethality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, lethal accidents and lethal share per ISO day of week."""
    return P.weekday_lethality(_collisions(spark, tables_dir))


def factor_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different factors named in one record, with how often such records were lethal."""
    return P.factor_cooccurrence(_collisions(spark, tables_dir))


def factor_pair_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lethal share of each pair of factors beside that of either factor alone."""
    return P.factor_pair_severity(_collisions(spark, tables_dir))


def street_lethal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lethal accidents per street and year, with the change from the year before."""
    return L.street_lethal_trend(_collisions(spark, tables_dir))


def fill_borough_from_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table with missing boroughs inferred from other collisions at the same place."""
    return L.fill_borough_from_location(_collisions(spark, tables_dir))


def collision_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions that follow one another within an hour at the same place."""
    return L.collision_chains(_collisions(spark, tables_dir))


def top_lethal_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty streets with the most lethal accidents."""
    return P.top_lethal_streets(_collisions(spark, tables_dir))


def zip_code_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, lethal accidents and injured per postal code, unknown codes together."""
    return P.zip_code_stats(_collisions(spark, tables_dir))


def grid_cell_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and lethal accidents per 0.01-degree grid cell."""
    return P.grid_cell_hotspots(_collisions(spark, tables_dir))


def borough_week_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's share of its week's accidents."""
    return P.borough_week_share(_cleaned(spark, tables_dir))


def weekly_lethal_trailing_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly lethal report with a four-row trailing total."""
    return P.weekly_lethal_trailing_sum(_cleaned(spark, tables_dir))


def weekly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough-weeks more than three standard deviations from the borough's weekly mean."""
    return P.weekly_anomalies(_cleaned(spark, tables_dir))


def vehicle_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, lethal accidents and mean injured per borough and number of vehicles."""
    return P.vehicle_count_profile(_collisions(spark, tables_dir))


def factor_top3_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three factors with the most lethal accidents in each borough."""
    return P.factor_top3_by_borough(_cleaned(spark, tables_dir))


def weekly_lethal_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's lethal accidents beside the same week of the year before."""
    return P.weekly_lethal_year_over_year(_cleaned(spark, tables_dir))


def factor_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw factor spellings that fold to the same name."""
    return P.factor_spelling_variants(_collisions(spark, tables_dir))


# Data quality.

def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision keys whose repeated records disagree in some column."""
    return Q.duplicate_key_conflicts(_collisions(spark, tables_dir))


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, distinct and exactly repeated record counts."""
    return Q.exact_duplicate_records(_collisions(spark, tables_dir))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and non-null counts of every column."""
    return Q.column_null_profile(_collisions(spark, tables_dir))


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per borough, dated records with missing, zero, out-of-range or valid coordinates."""
    return Q.invalid_coordinates(_collisions(spark, tables_dir))


def casualty_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, records whose persons totals differ from the per-road-user counts."""
    return Q.casualty_total_mismatch(_collisions(spark, tables_dir))


# Raw CSV export lines.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export_lines(spark, tables_dir)


def load_export_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load step over raw export lines: parsed, typed, dated and cleaned; stored and counted."""
    return _stored_load(spark, X.load_export_files(_lines(spark, tables_dir)), "load_export_files", store_dir)


def weekly_lethal_accidents_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly lethal report straight from raw export lines."""
    return R.weekly_lethal_accidents(X.load_export_files(_lines(spark, tables_dir)))


def factor_severity_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor report straight from raw export lines."""
    return R.factor_severity(X.load_export_files(_lines(spark, tables_dir)))


def borough_weekly_stats_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borough report straight from raw export lines."""
    return R.borough_weekly_stats(X.load_export_files(_lines(spark, tables_dir)))


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export data line as a typed 29-column record, bad fields null."""
    return scan_typed(_lines(spark, tables_dir))


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export data line with column types inferred from the values."""
    return scan_inferred(_lines(spark, tables_dir))


def csv_scan_location(spark: SparkSession, tables_dir: str, folder: str = "exports/") -> DataFrame:
    """Typed records of the export files under one folder."""
    return X.csv_scan_location(_lines(spark, tables_dir), folder)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date text of every export data line and the date it parses to."""
    return X.parse_dates(_lines(spark, tables_dir))


def parse_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time text of every export data line and the time it parses to."""
    return X.parse_times(_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write bad lines to a quarantine table, load the rest; return the quarantine table."""
    quarantine, cleaned = X.load_with_quarantine(_lines(spark, tables_dir), _store(spark, store_dir, "quarantine"))
    log.info("quarantine: %d cleaned rows loaded", cleaned.count())
    return quarantine


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: line counts, header check, byte-order mark and bad lines."""
    return X.export_file_audit(_lines(spark, tables_dir))


def export_field_error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file and typed field: values filled in and unusable ones."""
    return X.export_field_error_profile(_lines(spark, tables_dir))


def resent_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files whose body repeats an earlier file line for line."""
    return X.resent_export_files(_lines(spark, tables_dir))


def late_records_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: dated lines, late lines and the oldest date."""
    return X.late_records_by_export(_lines(spark, tables_dir))


def collision_report_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the exports once and store the cleaned table and the three reports."""
    return X.collision_report_run(_lines(spark, tables_dir), _store(spark, store_dir, "report_run"))


def write_report_files(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the three reports as sorted single CSV files."""
    return X.write_report_files(_cleaned(spark, tables_dir), _store(spark, store_dir, "report_files"))


def reports_from_csv(spark: SparkSession, csv_path: str, store_dir: str | None = None) -> DataFrame:
    """Read CSV export files (a file, folder or URI) once; store the cleaned table and write the three reports."""
    out = _store(spark, store_dir, "csv_reports")
    cleaned = write_table(clean_records(read_collision_csv(spark, csv_path)), f"{out}/cleaned")
    return X.write_report_files(cleaned, out)


def incremental_export_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Append the export files that `store_dir` doesn't have yet; return all rows loaded so far.

    Call it again with the same folder to load what has arrived since, or to
    go on after a stop.
    """
    target = _store(spark, store_dir, "export_load")
    log.info("export_load: %d new files", X.load_new_export_files(_lines(spark, tables_dir), target))
    return X.read_loaded_rows(spark, target)


def current_collision_records(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the export lines into the stored table of current records, the latest export of each collision."""
    return X.merge_current_records(_lines(spark, tables_dir), _store(spark, store_dir, "current_records"))


# Corrections.

def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_revisions(spark, tables_dir)


def apply_collision_revisions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert all corrections into the stored collision table and return its current records.

    A new store starts from the `collisions` table; an existing one goes on
    from its own records and the corrections it has.
    """
    store = _store(spark, store_dir, "collision_store")
    C.open_collision_store(_collisions(spark, tables_dir), store)
    C.upsert_corrections(_revisions(spark, tables_dir), store)
    return C.read_collision_store(spark, store)


def revised_weekly_lethal_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly lethal report after corrections are merged."""
    return V.revised_weekly_lethal_accidents(_collisions(spark, tables_dir), _revisions(spark, tables_dir))


def revised_factor_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed-survivor factor report after corrections are merged."""
    return V.revised_factor_severity(_collisions(spark, tables_dir), _revisions(spark, tables_dir))


def lethal_after_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision keys whose lethality changed through corrections."""
    return V.lethal_after_revision(_collisions(spark, tables_dir), _revisions(spark, tables_dir))


def borough_weekly_errata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough-weeks that corrections change, with old and new figures."""
    return V.borough_weekly_errata(_collisions(spark, tables_dir), _revisions(spark, tables_dir))


def revision_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corrected key: corrections, their period, withdrawal and last killed count."""
    return V.revision_key_history(_revisions(spark, tables_dir))


# Quick-look estimates, samples and networks.

def approx_distinct_keys_by_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct collision keys per factor (exact for small factors)."""
    return E.approx_distinct_keys_by_factor(_collisions(spark, tables_dir))


def approx_distinct_streets_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct streets per borough (exact for small boroughs)."""
    return E.approx_distinct_streets_by_borough(_collisions(spark, tables_dir))


def approx_weekly_accident_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of each borough's weekly accident counts."""
    return E.approx_weekly_accident_percentiles(_cleaned(spark, tables_dir))


def approx_top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty streets with the most records."""
    return E.approx_top_streets(_collisions(spark, tables_dir))


def sample_collisions_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of dated records."""
    return E.sample_collisions_by_borough(_collisions(spark, tables_dir))


def street_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets grouped into networks linked by recorded crossings."""
    ensure_checkpoint_dir(spark)
    return E.street_network_components(_collisions(spark, tables_dir))


# Models.

def lethal_risk_model(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Train on records not held out, save the model, score held-out records."""
    return M.lethal_risk_model(_collisions(spark, tables_dir), _store(spark, store_dir, "risk_model"))


def location_kmeans_hotspots(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """`k` k-means hotspots of collision positions with their lethal share."""
    return M.location_kmeans_hotspots(_collisions(spark, tables_dir), k)


def weekly_accident_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next weeks' accidents and lethal accidents per borough from a linear trend."""
    return M.weekly_accident_forecast(_collisions(spark, tables_dir))


def factor_severity_bootstrap_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap intervals of each factor's lethal percentage."""
    return M.factor_severity_bootstrap_intervals(_cleaned(spark, tables_dir))


# Ordered reports, as the published result files are sorted.

def sort_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly lethal report in year, week order."""
    return R.weekly_lethal_accidents(_cleaned(spark, tables_dir)).orderBy(*X.SORT_WEEKLY)


def sort_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor report in factor order."""
    return R.factor_severity(_cleaned(spark, tables_dir)).orderBy(*X.SORT_FACTORS)


def sort_borough_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borough report in year, week, borough order."""
    return R.borough_weekly_stats(_cleaned(spark, tables_dir)).orderBy(*X.SORT_BOROUGH_WEEKLY)


def reaggregate_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly-lethal report summed up from the borough-weekly report."""
    return R.weekly_lethal_from_borough_weekly(R.borough_weekly_stats(_cleaned(spark, tables_dir)))


def report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and lethal totals of the three reports, cached and uncached."""
    return R.report_set_summary(_cleaned(spark, tables_dir))


# Single steps of the load and report pipeline.

def filter_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report-layer columns of the records with a date."""
    return T.dated_records(_collisions(spark, tables_dir))


def fill_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated record's key and borough, missing boroughs defaulted."""
    return T.borough_filled(_collisions(spark, tables_dir))


def casualty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated record's key with its injured and killed totals."""
    return T.casualties(_collisions(spark, tables_dir))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten report columns of the dated records (the cleaned table, not stored)."""
    return _cleaned(spark, tables_dir)


def factor_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of the first factor slot alone."""
    return T.first_slot_mentions(_cleaned(spark, tables_dir))


def unpivot_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of all five factor slots."""
    return factor_mentions(spark, tables_dir)


def dedup_accident_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (collision key, factor) pairs."""
    return accident_factor_pairs(spark, tables_dir)


def lethal_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated record's killed count and lethal flag."""
    return T.lethal_flags(_cleaned(spark, tables_dir))


def week_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated record's ISO week."""
    return T.week_numbers(_cleaned(spark, tables_dir))


def calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated record's calendar year."""
    return T.calendar_years(_cleaned(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of cleaned records."""
    return T.cleaned_row_count(_cleaned(spark, tables_dir))


def count_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per borough, year and week."""
    return T.accidents_per_borough_week(_cleaned(spark, tables_dir))


def count_lethal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lethal accidents per borough, year and week."""
    return T.lethal_per_borough_week(_cleaned(spark, tables_dir))


def sum_casualties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injured and killed sums per borough, year and week."""
    return T.casualties_per_borough_week(_cleaned(spark, tables_dir))


def lethal_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lethal share per borough, year and week."""
    return T.lethal_ratio_per_borough_week(_cleaned(spark, tables_dir))


def death_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths as a percentage of casualties per borough, year and week."""
    return T.death_percentage_per_borough_week(_cleaned(spark, tables_dir))


def lethal_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The L / (N + L) lethal percentage per borough, year and week."""
    return T.lethal_percentage_per_borough_week(_cleaned(spark, tables_dir))


def csv_sink_single_file(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the sorted borough report as one CSV file; describe what was written."""
    return T.single_csv_file(_cleaned(spark, tables_dir), _store(spark, store_dir, "single_csv"))


# Matching, history, associations, trends and clusters.

def same_collision_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of keys whose records likelier than not describe one collision, reported twice."""
    return N.same_collision_candidates(_collisions(spark, tables_dir))


def street_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street names that are probably misspellings of a commoner one."""
    return N.street_name_matches(_collisions(spark, tables_dir))


def collision_validity_intervals(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store each record's values with the period in which they held; `plans.history.records_on` answers any day from it."""
    history = H.collision_validity_intervals(_collisions(spark, tables_dir), read_revisions(spark, tables_dir))
    return write_table(history, _store(spark, store_dir, "collision_history"))


def lethality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of factors, vehicles and hour that often go with deaths."""
    return A.lethality_rules(_collisions(spark, tables_dir))


def adjusted_factor_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much likelier death is when a factor is named, crude and among collisions alike in borough, hour and vehicle."""
    return A.adjusted_factor_risk(_collisions(spark, tables_dir))


def weekly_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a borough's number of accidents moved to a new lasting level."""
    return Y.weekly_level_shifts(_collisions(spark, tables_dir))


def street_risk_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streets by lethal risk, those with few accidents drawn towards the common level."""
    return Y.street_risk_ranking(_collisions(spark, tables_dir))


def factor_keys_any_period(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None, store_dir: str | None = None) -> DataFrame:
    """Store a sketch per factor and week; answer `ranges` (by default the year up to each week) from the stored sketches."""
    collisions = _collisions(spark, tables_dir)
    sketches = write_table(Y.weekly_factor_sketches(collisions), _store(spark, store_dir, "factor_sketches"))
    return Y.factor_keys_in_ranges(sketches, Y.weekly_ranges(collisions) if ranges is None else ranges)


def expected_final_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per month known so far, and expected once all late records are in."""
    records = scan_typed(_lines(spark, tables_dir), keep=["exported_at"]).where(F.col(S.DATE).isNotNull())
    return Y.expected_final_accidents(records)


def crash_site_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense areas of collisions of any shape, with their lethal ones."""
    return K.crash_site_clusters(_collisions(spark, tables_dir))


def near_repeat_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a collision makes another one nearby likelier in the days after it."""
    return K.near_repeat_test(_collisions(spark, tables_dir))
