"""Jobs over a folder of Parquet tables, one function per job.

Each function takes a SparkSession and the folder holding the input tables
(``user_rows``, ``doc_export_lines``, ``doc_changes`` and others) and returns
the job's result as a DataFrame. Jobs that load a table write it under a fresh
folder of the session's checkpoint root and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userloom.functions import jsontypes as J
from userloom.functions.rules import keyed_age
from userloom.operators import age_model as M
from userloom.operators import changes as CH
from userloom.operators import clean as C
from userloom.operators import profile as PR
from userloom.operators.email_places import personal_data_index as email_places
from userloom.operators.email_repairs import suggest_email_repairs as email_repairs
from userloom.operators.entities import merge_entity_groups
from userloom.operators.entities import user_entity_groups as entity_groups
from userloom.operators.extracts import extract_diff
from userloom.operators.field_changes import document_field_changes as field_changes
from userloom.operators.last_valid import last_valid_document_users as last_valid_users
from userloom.operators.matching import near_duplicate_users as near_duplicates
from userloom.operators.pseudonyms import pseudonymized_users as pseudonyms
from userloom.operators.reverts import revert_change_window as reverts
from userloom.operators.user_base import daily_user_base as daily_base
from userloom.plans import audit as A
from userloom.plans import jobs as JOBS
from userloom.plans import refresh as RF
from userloom.plans import upkeep as U
from userloom.session import dealt_out, scratch_path, table_path
from userloom.sinks import relational as SR
from userloom.sinks import warehouse as W
from userloom.sinks.evolving import load_schema_autodetect as load_autodetected
from userloom.sinks.keyed import create_keyed, merge_keyed, read_keyed
from userloom.sinks.preview import preview_lines as render_preview
from userloom.sources import documents as D
from userloom.sources import relational as REL
from userloom.streaming import jobs as S

# A fixed secret makes runs over test tables repeatable; production runs pass their own.
PSEUDONYM_SECRET = "repeatable"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def user_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The relational users table."""
    return _table(spark, folder, "user_rows")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The document export, one row per delivered line."""
    return D.read_export_lines(spark, table_path(folder, "doc_export_lines"))


# Relational rules -----------------------------------------------------------

def bind_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """user_rows with its three columns named name, email, age by position."""
    return C.bind_by_position(user_rows(spark, folder))


def default_blank_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each relational name beside its repaired form."""
    return C.default_blank_name(user_rows(spark, folder))


def is_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Each relational email with the loose validity flag."""
    return C.is_valid_email(user_rows(spark, folder))


def default_invalid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Each relational email beside its repaired form."""
    return C.default_invalid_email(user_rows(spark, folder))


def nullify_invalid_age(spark: SparkSession, folder: str) -> DataFrame:
    """Each relational age beside its repaired form."""
    return C.nullify_invalid_age(user_rows(spark, folder))


def conform_user_record(spark: SparkSession, folder: str) -> DataFrame:
    """user_rows as exactly name, email and a bigint age."""
    return C.conform_user_record(user_rows(spark, folder))


def clean_relational_users(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired relational users, one row per stored row."""
    return C.clean_relational_users(user_rows(spark, folder))


def relational_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the relational users table."""
    return REL.relational_scan(spark, table_path(folder, "user_rows"))


def relational_batched_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The relational users table read as eight ranges of about equal size."""
    return REL.relational_batched_scan(spark, table_path(folder, "user_rows"), partitions=8)


# Document reading -------------------------------------------------------------

def document_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct documents of the export, kept whole."""
    return D.document_scan(export_lines(spark, folder))


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines that are not one JSON object, with the reason, written
    to their own table and read back."""
    quarantine = scratch_path(spark, "quarantine")
    JOBS.write_quarantine(export_lines(spark, folder), quarantine)
    return W.read_table(spark, quarantine)


def document_bucketed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 8 balanced, ordered key ranges of _id."""
    return D.document_bucketed_scan(export_lines(spark, folder), buckets=8)


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level name and email of each document with their JSON types."""
    return D.extract_fields(export_lines(spark, folder))


def type_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Document name and email kept only when they are JSON strings."""
    return D.type_guard(export_lines(spark, folder))


def document_field_type_census(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per top-level key and JSON type."""
    return D.field_type_census(export_lines(spark, folder))


def synthesize_age(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's keyed age (seed 42, 0 to 80)."""
    docs = D.documents(export_lines(spark, folder))
    return docs.select("export_file", "line_no", "_id", keyed_age("_id", 42, 0, 80).alias("age"))


def exclude_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that survive the excluded-domain drop, with repaired email."""
    docs = C.repair_document_fields(D.user_documents(export_lines(spark, folder)))
    return C.exclude_email_domain(docs).select("export_file", "line_no", "_id", "email")


def excluded_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dropped for the excluded domain, for audit."""
    docs = C.repair_document_fields(D.user_documents(export_lines(spark, folder)))
    return C.excluded_by_domain(docs).select(
        "export_file", "line_no", "_id", "name", "email", "received_at")


def clean_document_users(spark: SparkSession, folder: str) -> DataFrame:
    """Document users: repaired, excluded domain dropped, keyed age."""
    return JOBS.document_users(export_lines(spark, folder))


# Loads ------------------------------------------------------------------------

def relational_users_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Relational branch loaded into a fresh warehouse table, read back."""
    return JOBS.relational_users_to_warehouse(
        spark, user_rows(spark, folder), scratch_path(spark, "users"))


def document_users_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Document branch loaded into a fresh warehouse table, read back."""
    return JOBS.document_users_to_warehouse(
        spark, export_lines(spark, folder), scratch_path(spark, "users"))


def consolidate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Both branches loaded together into one warehouse table, read back."""
    return JOBS.consolidate_users(
        spark, user_rows(spark, folder), export_lines(spark, folder),
        scratch_path(spark, "users"))


def preview_users(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the consolidation: labelled JSON lines, nothing written."""
    return JOBS.consolidate_users(
        spark, user_rows(spark, folder), export_lines(spark, folder),
        scratch_path(spark, "users"), dry_run=True)


def preview_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The previous warehouse content rendered as labelled JSON lines."""
    return render_preview(_table(spark, folder, "prior_user_load"))


def load_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned relational users replacing a table that held the prior load."""
    target = scratch_path(spark, "users")
    prior = _table(spark, folder, "prior_user_load").select("name", "email", "age")
    W.load_overwrite(prior, target)
    W.load_overwrite(C.clean_relational_users(user_rows(spark, folder)), target)
    return W.read_table(spark, target)


def load_create_if_needed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned relational users loaded into a table created by the load."""
    target = scratch_path(spark, "users")
    created = W.load_create_if_needed(C.clean_relational_users(user_rows(spark, folder)), target)
    return W.read_table(spark, target).withColumn("created", F.lit(created))


def load_schema_autodetect(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned relational users written as JSON records, then loaded with a
    schema inferred from those records."""
    records = scratch_path(spark, "records")
    W.write_json_records(C.clean_relational_users(user_rows(spark, folder)), records)
    return load_autodetected(spark, records, scratch_path(spark, "users")) \
        .select("name", "email", "age")


def seed_relational_users(spark: SparkSession, folder: str) -> DataFrame:
    """user_rows bulk-loaded into a freshly created typed users table."""
    target = scratch_path(spark, "relational-users")
    SR.seed_relational_users(user_rows(spark, folder), target)
    return REL.relational_scan(spark, target)


# Change feed ------------------------------------------------------------------

def change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events with redeliveries removed."""
    return CH.dedup_change_events(delivered_change_events(spark, folder))


def delivered_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events as delivered, redeliveries included. Jobs that only
    take each document's last or first event use these directly: a
    redelivered event is equal to the original, so ``max``/``min`` give the
    same answer and the separate de-duplication shuffle is saved."""
    return dealt_out(_table(spark, folder, "doc_changes"))


def dedup_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per committed change."""
    return change_events(spark, folder)


def apply_document_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current users collection: snapshot with the change feed applied."""
    return CH.apply_document_changes(export_lines(spark, folder),
                                     delivered_change_events(spark, folder))


def document_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every document with its validity interval."""
    return CH.document_version_history(export_lines(spark, folder), change_events(spark, folder))


def deleted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose latest change deletes them."""
    return CH.deleted_documents(export_lines(spark, folder),
                                delivered_change_events(spark, folder))


def changes_for_unknown_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to documents that were never exported nor inserted before."""
    return CH.changes_for_unknown_documents(export_lines(spark, folder),
                                            change_events(spark, folder))


def late_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Changes received more than an hour after their commit."""
    return CH.late_change_events(change_events(spark, folder))


def most_changed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents with the most committed changes."""
    return CH.most_changed_documents(change_events(spark, folder), k=10)


def upsert_document_users(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed document users after merging the change feed into the snapshot.

    The cleaned snapshot starts the keyed state; the feed is merged into it
    by doc_id, and the published table (live documents only) is replaced
    from the merged state and read back. The state keeps deleted and
    excluded documents with their version, so a later, older event cannot
    bring them back.
    """
    target = scratch_path(spark, "document-users")
    state = _keyed_state(spark, folder)
    W.load_overwrite(CH.live_users(read_keyed(spark, state, CH.STATE_SCHEMA)), target)
    return W.read_table(spark, target)


def _keyed_state(spark: SparkSession, folder: str) -> str:
    """Path of the keyed table: the snapshot with the change feed merged in."""
    state = scratch_path(spark, "document-users-state")
    create_keyed(CH.snapshot_state(export_lines(spark, folder)), state)
    merge_keyed(spark, state, CH.STATE_SCHEMA, delivered_change_events(spark, folder), CH.merge_changes)
    return state


def incremental_document_users(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts and deletes for documents changed since 2026-03-01 UTC."""
    since = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return CH.incremental_document_users(delivered_change_events(spark, folder), since)


# Profiles ---------------------------------------------------------------------

def consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated users with their source, as the load would write them."""
    return JOBS.consolidated_users(user_rows(spark, folder), export_lines(spark, folder))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users per email domain and source."""
    return PR.email_domain_counts(consolidated(spark, folder))


def top_email_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The ten email domains with most users."""
    return PR.top_email_domains(consolidated(spark, folder), k=10)


def approx_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy email domains from a one-pass sketch."""
    return PR.approx_top_domains(consolidated(spark, folder))


def users_sharing_email(spark: SparkSession, folder: str) -> DataFrame:
    """Emails held by more than one user row."""
    return PR.users_sharing_email(consolidated(spark, folder))


def email_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Emails stored in several case or padding variants."""
    return PR.email_case_collisions(consolidated(spark, folder))


def cross_source_email_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Emails present in both sources."""
    return PR.cross_source_email_overlap(consolidated(spark, folder))


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Users per source and ten-year age bin."""
    return PR.age_histogram(consolidated(spark, folder))


def approx_distinct_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct emails per source."""
    return PR.approx_distinct_emails(consolidated(spark, folder))


def approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated age quartiles and 90th percentile per source."""
    return PR.approx_age_quantiles(consolidated(spark, folder))


def relational_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Relational rows stored more than once."""
    return PR.relational_duplicate_rows(user_rows(spark, folder))


def email_invalid_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Why emails fail the check, per source."""
    docs = D.documents(export_lines(spark, folder),
                       email_type=J.field_type("doc", "email"),
                       email_value=J.string_field("doc", "email"))
    return PR.email_invalid_kinds(user_rows(spark, folder), docs)


def export_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: deliveries, repeats, malformed lines, documents."""
    return PR.export_file_stats(D.parsed_lines(export_lines(spark, folder)))


def cleansing_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What each repair or drop rule touched, per source."""
    return A.cleansing_rule_counts(user_rows(spark, folder), export_lines(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row of a consolidation load accounted for, per source."""
    target = scratch_path(spark, "users")
    quarantine = scratch_path(spark, "quarantine")
    rows, lines = user_rows(spark, folder), export_lines(spark, folder)
    JOBS.consolidate_users(spark, rows, lines, target, quarantine=quarantine)
    return A.load_reconciliation(spark, rows, lines, target, quarantine)


def load_diff_against_prior(spark: SparkSession, folder: str) -> DataFrame:
    """User rows whose number of copies changed since the previous load."""
    prior = _table(spark, folder, "prior_user_load").select("name", "email", "age")
    new = consolidated(spark, folder).select("name", "email", "age")
    return A.load_diff_against_prior(prior, new)


def pseudonymized_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users of the previous and the new load with tokens for people."""
    prior = _table(spark, folder, "prior_user_load").select(F.lit("prior").alias("dataset"), "email", "age")
    new = consolidated(spark, folder).select(F.col("source").alias("dataset"), "email", "age")
    return pseudonyms(prior.unionByName(new), PSEUDONYM_SECRET)


# Streaming ----------------------------------------------------------------------
# The table file in the folder is the landing area: the stream picks it up as
# its first (and here only) file; later files landing beside it would follow.

def _landing(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Stream the table ``name``: its own folder when it is stored as one,
    else its single file, picked out of ``folder`` by name."""
    path = table_path(folder, name)
    if W.is_folder(spark, path):
        return S.read_landing(spark, path, schema)
    return S.read_landing(spark, folder, schema, file_glob=f"{name}.parquet")


def stream_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines ingested as a stream; the appended users read back."""
    target = scratch_path(spark, "ingested-users")
    S.stream_document_ingest(_landing(spark, folder, "doc_export_lines", D.LINES_SCHEMA),
                             target, scratch_path(spark, "quarantine"),
                             scratch_path(spark, "ingest-checkpoint"))
    return S.ingested_users(spark, target)


def stream_change_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed merged as a stream into the keyed users table."""
    state = scratch_path(spark, "keyed-users")
    S.initialize_keyed_users(spark, export_lines(spark, folder), state)
    S.stream_change_upsert(spark, _landing(spark, folder, "doc_changes", S.EVENTS_SCHEMA),
                           state, scratch_path(spark, "upsert-checkpoint"))
    return S.keyed_users(spark, state)


def stream_cleansing_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day counters of malformed lines and repairs, kept by a stream."""
    target = scratch_path(spark, "counters")
    S.stream_cleansing_counters(_landing(spark, folder, "doc_export_lines", D.LINES_SCHEMA),
                                target, scratch_path(spark, "counters-checkpoint"))
    return S.cleansing_counters(spark, target)


def change_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Committed changes per hour and op, late arrivals in their own hour."""
    target = scratch_path(spark, "hourly")
    S.stream_change_counts_hourly(_landing(spark, folder, "doc_changes", S.EVENTS_SCHEMA),
                                  target, scratch_path(spark, "hourly-checkpoint"))
    return S.change_counts_hourly(spark, target)


def windowed_change_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly change counts emitted once per closed hour under a watermark."""
    target = scratch_path(spark, "windowed")
    S.stream_windowed_change_counts(_landing(spark, folder, "doc_changes", S.EVENTS_SCHEMA),
                                    target, scratch_path(spark, "windowed-checkpoint"))
    return S.windowed_change_counts(spark, target)


# Entities -----------------------------------------------------------------------

def user_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and emails grouped into connected entities."""
    return entity_groups(user_rows(spark, folder), export_lines(spark, folder),
                  change_events(spark, folder))


def refresh_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Entity groups of the earlier relational extract and the export, stored, with
    the present extract and the change feed merged in."""
    stored = scratch_path(spark, "entity-groups")
    events = delivered_change_events(spark, folder)
    W.load_overwrite(entity_groups(_table(spark, folder, "user_rows_before"), export_lines(spark, folder),
                                   events.limit(0)), stored)
    W.load_overwrite(merge_entity_groups(W.read_table(spark, stored), user_rows(spark, folder), events), stored)
    return W.read_table(spark, stored)


def near_duplicate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated users that likely describe the same person."""
    return near_duplicates(consolidated(spark, folder))


def age_imputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Document users with ages learned from relational users (the same
    address, else the email domain) instead of random draws."""
    model = M.train_age_model(JOBS.relational_users(user_rows(spark, folder)))
    return M.predict_ages(JOBS.document_users(export_lines(spark, folder)), model)


def email_domain_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Email domain shares of the previous load against the new one."""
    prior = _table(spark, folder, "prior_user_load").select("name", "email", "age")
    return PR.email_domain_drift(prior, consolidated(spark, folder))


def export_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file, documents whose name, email or domain rule fired."""
    return PR.export_file_quality(D.user_documents(export_lines(spark, folder)))


def document_channel_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document channel (its own 'source' field), documents whose name,
    email or domain rule fired."""
    docs = D.documents(export_lines(spark, folder),
                       channel=J.string_field("doc", "source"),
                       name=J.string_field("doc", "name"),
                       email=J.string_field("doc", "email"))
    return PR.document_channel_quality(docs)


def relational_extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Relational user rows added and removed since the earlier extract."""
    return extract_diff(_table(spark, folder, "user_rows_before"), user_rows(spark, folder))


def deduplicated_users(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources loaded with one row per person, read back."""
    return JOBS.deduplicated_users(spark, user_rows(spark, folder), export_lines(spark, folder),
                                   scratch_path(spark, "people"))


def documents_to_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Whole documents loaded into a typed table, read back."""
    return JOBS.documents_to_typed_table(spark, export_lines(spark, folder), scratch_path(spark, "typed"))


def load_evolving_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of a table loaded from the export, then from the later full export."""
    later = D.read_export_lines(spark, table_path(folder, "doc_reexport_lines"))
    return JOBS.load_evolving_schema(spark, [export_lines(spark, folder), later], scratch_path(spark, "evolving"))


def suggest_email_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Likely addresses behind the invalid emails of both sources."""
    docs = D.user_documents(export_lines(spark, folder)).select("email")
    return email_repairs(user_rows(spark, folder).select("email").unionByName(docs))


# Upkeep -------------------------------------------------------------------------

def document_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that each committed change added, removed or altered."""
    return field_changes(export_lines(spark, folder), delivered_change_events(spark, folder))


def revert_change_window(spark: SparkSession, folder: str) -> DataFrame:
    """Field values that undo the document changes of 2026-02-01 to 2026-02-07 UTC."""
    since, until = (dt.datetime(2026, 2, day, tzinfo=dt.timezone.utc) for day in (1, 8))
    return reverts(export_lines(spark, folder), delivered_change_events(spark, folder), since, until)


def last_valid_document_users(spark: SparkSession, folder: str) -> DataFrame:
    """Document users loaded with their last valid name and email, read back."""
    target = scratch_path(spark, "last-valid-users")
    W.load_overwrite(last_valid_users(export_lines(spark, folder), delivered_change_events(spark, folder)), target)
    return W.read_table(spark, target)


def daily_user_base(spark: SparkSession, folder: str) -> DataFrame:
    """Live, reachable, new and deleted user documents for each day."""
    return daily_base(export_lines(spark, folder), delivered_change_events(spark, folder))


def personal_data_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in the retained tables that holds an email address."""
    tables = lambda *names: {name: dealt_out(_table(spark, folder, name)) for name in names}
    return email_places(tables("user_rows", "user_rows_before", "prior_user_load"),
                        tables("doc_export_lines", "doc_lines_resent", "doc_reexport_lines"), tables("doc_changes"))


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Document load, then its quarantined lines loaded from the lines sent again."""
    users, quarantine = scratch_path(spark, "users"), scratch_path(spark, "quarantine")
    JOBS.document_users_to_warehouse(spark, export_lines(spark, folder), users, quarantine=quarantine)
    resent = D.read_export_lines(spark, table_path(folder, "doc_lines_resent"))
    return U.replay_quarantine(spark, resent, users, quarantine, scratch_path(spark, "replayed"))


def resync_document_users(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections that make the keyed users equal to the later full export."""
    lines = D.read_export_lines(spark, table_path(folder, "doc_reexport_lines"))
    return U.resync_document_users(spark, lines, _keyed_state(spark, folder),
                                   scratch_path(spark, "quarantine"), scratch_path(spark, "corrections"))


def erase_deleted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Records of deleted documents, erased from retained copies of the
    export, its quarantine and the change feed."""
    export, quarantine, changes = (scratch_path(spark, f"retained-{n}") for n in ("export", "quarantine", "changes"))
    W.load_overwrite(export_lines(spark, folder), export)
    JOBS.write_quarantine(export_lines(spark, folder), quarantine)
    W.load_overwrite(delivered_change_events(spark, folder), changes)
    return U.erase_deleted_documents(spark, export, quarantine, changes, scratch_path(spark, "erased"))


def checked_users_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the new consolidated load against the named table that holds
    the previous one; the table is replaced if all pass."""
    versions = scratch_path(spark, "published-users")
    table = f"users_{versions.rsplit('-', 1)[1]}"
    W.StagedTable(_table(spark, folder, "prior_user_load").select("name", "email", "age"),
                  versions).publish(table)
    return U.publish_checked_users(spark, consolidated(spark, folder), table, versions)


def refresh_consolidated_users(spark: SparkSession, folder: str) -> DataFrame:
    """The named consolidated table, loaded from the earlier extract and the
    export, after the changes of both sources."""
    versions = scratch_path(spark, "consolidated-users")
    table = f"consolidated_{versions.rsplit('-', 1)[1]}"
    before = _table(spark, folder, "user_rows_before")
    RF.create_consolidated_users(before, export_lines(spark, folder), table, versions, "before")
    RF.refresh_consolidated_users(spark, table, versions, extract_diff(before, user_rows(spark, folder)),
                                  delivered_change_events(spark, folder), "before", "now")
    return spark.table(table)
