"""Ready-to-run jobs: each reads the school tables from a Parquet folder and runs one operator.

Every function takes ``(spark, data_dir)`` and returns a DataFrame, using the
school's standard parameters below. Jobs that store a table write it below
the session's shared folder (see ``sources.storage``), in a folder of their
own per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..operators import analytics, billing, ingest, integrity, lookups, pricing, rentals, reports, requestlog, scheduling, timetable
from ..sources import storage
from ..streaming import commands
from . import nightly, process_log, sql_surface, stored
from .store import Store
from ..sources.tables import School

# Standard parameters: the export moment of the data, the report year, the
# workload threshold and the report month.
AS_OF = dt.datetime(2025, 6, 1, 0, 0, 0)
REPORT_YEAR = 2024
WORKLOAD_THRESHOLD = 8
SINCE = dt.datetime(2025, 5, 1)
HOUSEHOLD_MAX = 6


def _t(spark: SparkSession, data_dir: str) -> School:
    return School.load(spark, data_dir)


def lesson_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lesson_summary(_t(spark, data_dir), AS_OF)


def lessons_for_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lessons_for_year(_t(spark, data_dir), REPORT_YEAR, AS_OF)


def lessons_by_subtype_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lessons_by_subtype(_t(spark, data_dir), REPORT_YEAR)


def sibling_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sibling_histogram(_t(spark, data_dir))


def sibling_histogram_with_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sibling_histogram_with_zero(_t(spark, data_dir))


def instructor_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.instructor_workload(_t(spark, data_dir), WORKLOAD_THRESHOLD, AS_OF)


def instructor_lessons_since_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.instructor_lessons_since(_t(spark, data_dir), SINCE)


def ensemble_seats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ensemble_seats(_t(spark, data_dir), AS_OF)


def ensemble_seats_long_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ensemble_seats_long(_t(spark, data_dir), AS_OF)


def flatten_lessons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.flatten_lessons(_t(spark, data_dir))


def price_lessons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_lessons_report(_t(spark, data_dir))


def unpriced_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.unpriced_sessions(_t(spark, data_dir))


def prices_as_known_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.prices_as_known_at(_t(spark, data_dir), dt.date(2024, 6, 1), dt.datetime(2024, 3, 1))


def price_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.price_changes(_t(spark, data_dir))


def instructor_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.instructor_by_name(_t(spark, data_dir))


def student_by_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.student_by_identity(_t(spark, data_dir))


def student_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.student_by_name(_t(spark, data_dir))


def resolve_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.resolve_names(_t(spark, data_dir))


def with_settings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.with_settings(_t(spark, data_dir))


def pick_qualified_instructor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.pick_qualified_instructor(_t(spark, data_dir))


def pick_free_instructor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.pick_free_instructor(_t(spark, data_dir))


def pick_qualified_free_instructor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.pick_qualified_free_instructor(_t(spark, data_dir))


def find_ensemble_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_ensemble_session(_t(spark, data_dir))


def find_group_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.find_group_session(_t(spark, data_dir))


def open_rental_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.open_rental_counts(_t(spark, data_dir))


def pick_item_by_brand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.pick_item_by_brand(_t(spark, data_dir))


def pick_item_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.pick_item(_t(spark, data_dir))


def _everyone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletion requests for every stored person: the blocked ones are reported, the rest cascade."""
    return _t(spark, data_dir).person.select(F.col("id").alias("person_id"))


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_unique(_t(spark, data_dir))


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_not_null(_t(spark, data_dir))


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_t(spark, data_dir))


def check_sibling_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_sibling_order(_t(spark, data_dir))


def check_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_lengths(_t(spark, data_dir))


def double_rented_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.double_rented_items(_t(spark, data_dir))


def overlong_leases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.overlong_leases(_t(spark, data_dir))


def over_limit_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.over_limit_students(_t(spark, data_dir))


def crowded_individual_lessons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.crowded_individual_lessons(_t(spark, data_dir))


def session_capacity_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.session_capacity_violations(_t(spark, data_dir))


def instructor_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.instructor_overlaps(_t(spark, data_dir))


def student_overlaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.student_overlaps(_t(spark, data_dir))


def reversed_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.reversed_sessions(_t(spark, data_dir))


def blocked_deletes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.blocked_deletes(_t(spark, data_dir), _everyone(spark, data_dir))


def _apply(spark: SparkSession, data_dir: str, name: str, job) -> DataFrame:
    """Run a write job on the exported tables and append what it adds in a store of its own; return the outcome."""
    return Store(spark, data_dir, storage.new_run_dir(spark, name)).apply(name, job)


def add_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_students", ingest.add_students)


def add_instructors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_instructors", ingest.add_instructors)


def add_instructor_instruments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_instructor_instruments", ingest.add_instructor_instruments)


def link_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "link_contacts", ingest.link_contacts)


def add_default_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_default_prices", ingest.add_default_prices)


def add_skill_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_skill_prices", ingest.add_skill_prices)


def add_instrument_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_instrument_prices", ingest.add_instrument_prices)


def add_rental_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_rental_prices", ingest.add_rental_prices)


def add_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "add_stock", ingest.add_stock)


def discover_siblings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "discover_siblings", ingest.discover_siblings)


def household_sizes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.household_sizes(_t(spark, data_dir), HOUSEHOLD_MAX)


def book_group_lessons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "book_group_lessons", ingest.book_group_lessons)


def book_ensembles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "book_ensembles", ingest.book_ensembles)


def return_instruments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "return_instruments", ingest.return_instruments)


def rent_instruments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "rent_instruments", rentals.rent_instruments)


def rental_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.rental_stock(_t(spark, data_dir), AS_OF)


def overdue_rentals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.overdue_rentals(_t(spark, data_dir), AS_OF)


def rental_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rentals.rental_charges(_t(spark, data_dir), AS_OF)


def book_individual_lessons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "book_individual_lessons", scheduling.book_individual_lessons)


def schedule_group_lessons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "schedule_group_lessons", scheduling.schedule_group_lessons)


def schedule_ensembles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "schedule_ensembles", scheduling.schedule_ensembles)


# Discount rate, invoice month and pay rates per course type used by the billing jobs.
DISCOUNT_RATE = "0.1000"
BILLING_MONTH = dt.date(2025, 5, 1)
PAY_RATES = {"individual": "450.00", "group": "600.00", "ensemble": "750.00"}


def sibling_discounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.sibling_discounts(_t(spark, data_dir), DISCOUNT_RATE)


def student_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.student_invoices(_t(spark, data_dir), BILLING_MONTH, DISCOUNT_RATE)


def instructor_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.instructor_payments(_t(spark, data_dir), BILLING_MONTH, PAY_RATES)


def sibling_families_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.sibling_families(_t(spark, data_dir))


def store_lesson_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "lesson_summary")
    return stored.store_lesson_summary(_t(spark, data_dir), AS_OF, f"{run}/lesson_summary")


def stored_lessons_for_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "lesson_summary")
    stored.store_lesson_summary(_t(spark, data_dir), AS_OF, f"{run}/lesson_summary")
    return stored.stored_lessons_for_year(spark, f"{run}/lesson_summary", REPORT_YEAR)


def lesson_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "price_history")
    return stored.write_price_history(_t(spark, data_dir), AS_OF, f"{run}/price_history")


# The previous run of the incremental history covered sessions before this moment.
HISTORY_PREVIOUS_RUN = dt.datetime(2025, 1, 1)


def append_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs: everything before the previous run's moment, then up to ``AS_OF``."""
    run = storage.new_run_dir(spark, "price_history")
    t = _t(spark, data_dir)
    path = f"{run}/price_history"
    stored.append_price_history(t, None, HISTORY_PREVIOUS_RUN, path)
    return stored.append_price_history(t, stored.high_water_mark(spark, path), AS_OF, path)


def store_ensemble_seats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "ensemble_seats")
    return stored.store_ensemble_seats(_t(spark, data_dir), AS_OF, f"{run}/ensemble_seats")


def audit_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "violations")
    return stored.write_violations(_t(spark, data_dir), f"{run}/violations")


def cascade_delete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    ids = _everyone(spark, data_dir)
    run = storage.new_run_dir(spark, "cascade_delete")
    for name, df in integrity.tables_after_cascade(t, ids).items():
        df.write.mode("error").parquet(f"{run}/{name}")
    return integrity.cascade_delete(t, ids)


def repair_siblings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "sibling")
    integrity.repair_siblings(_t(spark, data_dir)).write.mode("error").parquet(f"{run}/sibling")
    return spark.read.parquet(f"{run}/sibling")


def validate_request_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "request_log")
    return requestlog.split_request_log(_t(spark, data_dir), run)


def process_request_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "process_request_log")
    return process_log.process_request_log(_t(spark, data_dir), run)


def nightly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh, then a restarted refresh of the same night, which skips every finished step."""
    run = storage.new_run_dir(spark, "nightly")
    t = _t(spark, data_dir)
    first = nightly.nightly_refresh(t, AS_OF, run)
    second = nightly.nightly_refresh(t, AS_OF, run)
    return first.unionByName(second)


def school_sql_surface_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_surface.lessons_for_year_sql(_t(spark, data_dir), REPORT_YEAR, AS_OF)


def _await(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_request_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the de-duplicating stream, then restart it on the same checkpoint (it writes nothing new)."""
    run = storage.new_run_dir(spark, "stream_dedup")
    for _ in range(2):
        _await(commands.start_request_dedup(spark, data_dir, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema("seq long, received_at timestamp_ntz, action string").parquet(f"{run}/out")


def stream_request_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "stream_counts")
    for _ in range(2):
        _await(commands.start_request_counts(spark, data_dir, f"{run}/out", f"{run}/checkpoint"))
    return commands.read_changelog(spark, f"{run}/out", ["action", "hour"])


def stream_session_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "stream_bookings")
    for _ in range(2):
        _await(commands.start_session_bookings(spark, data_dir, f"{run}/out", f"{run}/checkpoint"))
    return commands.read_changelog(spark, f"{run}/out", ["session_id"])


def stream_rental_admission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "stream_rentals")
    t = _t(spark, data_dir)
    _await(commands.start_rental_admission(t, data_dir, f"{run}/out", f"{run}/checkpoint"))
    return commands.flush_rental_admission(t, f"{run}/out")


def approx_active_students_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_active_students(_t(spark, data_dir))


def approx_booking_lead_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_booking_lead_quantiles(_t(spark, data_dir))


def forecast_ensemble_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_ensemble_demand(_t(spark, data_dir), AS_OF)


def rental_return_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rental_return_risk(_t(spark, data_dir), AS_OF)


def assign_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for every row the command log would create, by table: above all stored ids, shared by parent and child."""
    return ingest.planned_ids(_t(spark, data_dir))


def supersede_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price list after applying the accepted price commands of the log bitemporally."""
    t = _t(spark, data_dir)
    return pricing.supersede_prices(t, ingest.all_price_changes(t))


def ensemble_fill_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ensemble_fill_rates(_t(spark, data_dir), AS_OF)


def instructor_schedule_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return timetable.instructor_schedule_gaps(_t(spark, data_dir))


def reassign_instructors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, "reassign_instructors", lambda t: timetable.reassign_instructors(t, AS_OF))


def student_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_retention(_t(spark, data_dir), AS_OF)


def post_monthly_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = storage.new_run_dir(spark, "charges")
    return stored.post_monthly_charges(_t(spark, data_dir), AS_OF, f"{run}/charges")
