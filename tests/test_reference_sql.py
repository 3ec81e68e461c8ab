"""Reports over the sf0.01 tables against the DuckDB reference SQL, row for row."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.plans import alert_jobs, flow_jobs, ingest_jobs, threshold_jobs, wallet_jobs
from ledgerflow.plans import reference_sql as sql
from tests.conftest import tables

SCALE = "sf0.01"

CASES = [
    (ingest_jobs.dedup_messages, sql.DEDUP_MESSAGES_SQL),
    (ingest_jobs.ingest_transactions, sql.INGEST_TRANSACTIONS_SQL),
    (ingest_jobs.message_rejects, sql.MESSAGE_REJECTS_SQL),
    (ingest_jobs.label_dimension, sql.LABEL_DIMENSION_SQL),
    (ingest_jobs.labeled_transactions, sql.LABELED_TRANSACTIONS_SQL),
    (flow_jobs.flow_volume, sql.FLOW_VOLUME_SQL),
    (flow_jobs.flow_volume_json, sql.FLOW_VOLUME_JSON_SQL),
    (flow_jobs.flow_volume_daily, sql.FLOW_VOLUME_DAILY_SQL),
    (flow_jobs.flow_volume_strict_nulls, sql.FLOW_VOLUME_STRICT_NULLS_SQL),
    (flow_jobs.flow_volume_replay, sql.FLOW_VOLUME_REPLAY_SQL),
    (flow_jobs.flow_first_report, sql.FLOW_FIRST_REPORT_SQL),
    (flow_jobs.label_pair_totals, sql.LABEL_PAIR_TOTALS_SQL),
    (flow_jobs.history_flow_volume, sql.HISTORY_FLOW_VOLUME_SQL),
    (threshold_jobs.percentile_threshold, sql.PERCENTILE_THRESHOLD_SQL),
    (threshold_jobs.trailing_median_value, sql.TRAILING_MEDIAN_VALUE_SQL),
    (threshold_jobs.daily_thresholds, sql.DAILY_THRESHOLDS_SQL),
    (threshold_jobs.threshold_refresh, sql.THRESHOLD_REFRESH_SQL),
    (alert_jobs.large_transaction_alerts, sql.LARGE_TRANSACTION_ALERTS_SQL),
    (alert_jobs.alerts_p99, sql.ALERTS_P99_SQL),
    (alert_jobs.replayed_large_transaction_alerts, sql.REPLAYED_LARGE_TRANSACTION_ALERTS_SQL),
    (alert_jobs.historical_large_transactions, sql.HISTORICAL_LARGE_TRANSACTIONS_SQL),
    (ingest_jobs.reject_summary, sql.REJECT_SUMMARY_SQL),
    (flow_jobs.unlabelled_share, sql.UNLABELLED_SHARE_SQL),
    (alert_jobs.alert_counts_by_label, sql.ALERT_COUNTS_BY_LABEL_SQL),
    (alert_jobs.alert_sender_context, sql.ALERT_SENDER_CONTEXT_SQL),
    (flow_jobs.label_pair_daily_top, sql.LABEL_PAIR_DAILY_TOP_SQL),
    (flow_jobs.late_message_report, sql.LATE_MESSAGE_REPORT_SQL),
    (flow_jobs.flow_volume_by_address, sql.FLOW_VOLUME_BY_ADDRESS_SQL),
    (alert_jobs.alert_backtest, sql.ALERT_BACKTEST_SQL),
    (alert_jobs.split_transfer_alerts, sql.SPLIT_TRANSFER_ALERTS_SQL),
    (wallet_jobs.address_balances, sql.ADDRESS_BALANCES_SQL),
    (wallet_jobs.wallet_owners, sql.WALLET_OWNERS_SQL),
]


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return str(value)
    return value


def rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for name in ("tx_messages", "chain_transactions", "address_labels"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{tables(SCALE)}/{name}.parquet'")
    return con


@pytest.mark.parametrize("report,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_equals_reference(spark, duck, report, reference):
    got = rows(report(spark, tables(SCALE)).collect())
    expected = rows(duck.sql(reference).fetchall())
    assert len(got) == len(expected)
    assert got == expected
