"""Individual cleansing steps and data quality reports."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow import orders
from changeflow.functions.times import instant
from changeflow.operators import drift, profiles, quality, spellings
from changeflow.operators.changes import (
    LOG_POSITION,
    MESSAGE_POSITION,
    get_net_changes,
    upserts,
)
from changeflow.operators.drift import Feature
from changeflow.operators.envelope import parse_changes
from changeflow.operators.quality import Rule
from changeflow.orders import CLEANSER
from changeflow.schemas import RAW_ORDER
from changeflow.sources.datasets import read, read_topic

RUN_TIME = datetime(2025, 3, 3, tzinfo=UTC)

# Makes the status check case-insensitive, but rejects blank names, non-finite amounts and
# missing timestamps.
PROPOSED_RULES = (
    *orders.RULES[:-1],
    Rule("Invalid status value", f"upper(status) NOT IN {orders.STATUSES}"),
    Rule("Blank customer_name", "customer_name = ''"),
    Rule("Amount is not finite", "amount >= double('inf')"),
    Rule("Missing updated_at", "updated_at IS NULL"),
)
AMOUNT_BANDS = (0, 25, 50, 100, 200, 500, 1000, 10000)


def current_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, non-deleted orders after applying all CDC messages, without writing tables.

    Runs the whole pipeline as one query with a single shuffle: parse, keep the latest change per
    order, drop deletes, standardize and validate.
    """
    changes = parse_changes(read_topic(spark, data_dir, "order_messages"), RAW_ORDER)
    active_df = upserts(get_net_changes(changes, orders.KEYS, MESSAGE_POSITION)).select(
        *orders.COLUMNS
    )
    return quality.valid_rows(CLEANSER.judge(CLEANSER.standardize(active_df)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim Bronze names and statuses and parse timestamps. Unparseable timestamps become null."""
    return CLEANSER.standardize(read(spark, data_dir, "bronze_orders"))


def reject_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each standardized Bronze row with the first rule it fails, or null if it is valid."""
    return CLEANSER.judge(standardize(spark, data_dir))


def stamp_ingested_at(
    spark: SparkSession, data_dir: str, ingested_at: datetime = RUN_TIME
) -> DataFrame:
    """Add the same ingestion timestamp to every validated Bronze row, valid or rejected."""
    return reject_reason(spark, data_dir).withColumn(
        "ingested_at", instant(ingested_at)
    )


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that pass every rule, in the Silver schema."""
    return quality.valid_rows(stamp_ingested_at(spark, data_dir))


def split_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze rows that fail a rule, in the rejected table's schema."""
    return quality.rejected_rows(stamp_ingested_at(spark, data_dir))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each upsert in the change log and label it with the first rule it fails.

    Validates against ``orders.RULES``. Returns one row per ``seq``, with a null ``reject_reason``
    for valid rows.
    """
    upserts_df = upserts(read(spark, data_dir, "order_change_log")).select(
        "seq", *orders.COLUMNS
    )
    return CLEANSER.judge(CLEANSER.standardize(upserts_df.distinct()))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch to the latest version per order, adding a ``versions`` count.

    Versions are ordered by the source's ``updated_at``, with ``seq`` as the tie-breaker. Rows with
    a null id are not duplicates of each other, so all of them are kept.
    """
    change_log = read(spark, data_dir, "order_change_log")
    upserts_df = CLEANSER.standardize(
        upserts(change_log).select("seq", "batch_id", *orders.COLUMNS)
    )
    return quality.get_latest_with_version_counts(
        upserts_df, orders.KEYS, CLEANSER.version, LOG_POSITION
    )


def silver_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile upsert counts per batch, to distinguish missing rows from superseded ones.

    An upsert is superseded by a newer version or a later delete in the same batch. Otherwise it is
    valid or rejected. The three counts sum to ``input_rows``.
    """
    return quality.count_batch_outcomes(
        read(spark, data_dir, "order_change_log"), CLEANSER, LOG_POSITION
    )


def rule_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per rule and batch, including those masked by an earlier rule.

    ``failed_first`` matches the reason recorded in the rejected table. ``failed_only`` counts the
    rows that fail this rule and no other.
    """
    return quality.count_rule_failures(
        _get_standardized_upserts(spark, data_dir), orders.RULES, per=["batch_id"]
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposed: Sequence[Rule] = PROPOSED_RULES
) -> DataFrame:
    """Dry-run proposed rules against the current Bronze orders.

    Returns one row per pair of current and proposed validation result, with the order count, the
    lowest id as an example, and the ``effect`` of the change.
    """
    current_df = orders.validate_latest_orders(read(spark, data_dir, "bronze_orders"))
    return quality.compute_rule_impact(current_df, CLEANSER, proposed)


def batch_drift_report(
    spark: SparkSession, data_dir: str, threshold: float = drift.DRIFT_THRESHOLD
) -> DataFrame:
    """Flag batches whose amount, status or reject reason distribution drifts from earlier batches.

    Row-level rules cannot detect a source that starts sending amounts in cents or stops completing
    orders. Returns one row per batch and feature, with its population stability index (PSI).
    """
    features = {
        "amount": Feature.banded(col("amount"), AMOUNT_BANDS),
        "status": Feature(col("status"), orders.STATUSES),
        "verdict": Feature(
            col("reject_reason"), [rule.reason for rule in orders.RULES]
        ),
    }
    return drift.compute_batch_drift(
        CLEANSER.judge(_get_standardized_upserts(spark, data_dir)), features, threshold
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the Bronze columns as a basis for writing validation rules.

    Returns one row per column with its null count and exact distinct count. String columns also
    get counts of blank and padded values, the maximum length and the most frequent value.
    """
    return profiles.column_profile(read(spark, data_dir, "bronze_orders"))


def customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of customer names in Silver, which split per-customer totals.

    Returns each variant with the most frequent spelling as its suggested replacement.
    """
    return spellings.find_spelling_variants(
        read(spark, data_dir, "silver_orders"), "customer_name"
    )


def _get_standardized_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct upserts in the change log, standardized for validation."""
    upserts_df = CLEANSER.standardize(
        upserts(read(spark, data_dir, "order_change_log"))
    )
    return upserts_df.select("seq", "batch_id", *orders.KEYS, *orders.VALUES).distinct()
