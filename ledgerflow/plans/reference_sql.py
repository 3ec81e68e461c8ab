"""Reference SQL, in DuckDB's dialect, stating what several reports return.

Each constant is a complete query over views named after the tables (``tx_messages``,
``chain_transactions``, ``address_labels``). The tests run these with DuckDB and compare the
Spark reports with them row for row. They restate the rules independently of the Spark code:
windows are enumerated per row, percentiles are read from a global sort, and so on.
"""

from __future__ import annotations

# Fields of a transaction payload read as BIGINT.
_LONG_FIELDS = [
    "transaction_index",
    "gas",
    "gas_price",
    "receipt_cumulative_gas_used",
    "receipt_gas_used",
    "receipt_status",
    "block_number",
    "block_timestamp",
]
_TEXT_FIELDS = [
    "type",
    "hash",
    "nonce",
    "from_address",
    "from_address_label",
    "to_address",
    "to_address_label",
    "input",
    "receipt_contract_address",
    "receipt_root",
    "block_hash",
]
_ALL_FIELDS = [
    "type", "hash", "nonce", "transaction_index", "from_address", "from_address_label",
    "to_address", "to_address_label", "value", "gas", "gas_price", "input",
    "receipt_cumulative_gas_used", "receipt_gas_used", "receipt_contract_address", "receipt_root",
    "receipt_status", "block_number", "block_hash", "block_timestamp",
]


def _text(name: str) -> str:
    return f"json_extract_string(obj, '$.{name}') AS t_{name}"


def _long_ok(name: str) -> str:
    return (
        f"(t_{name} IS NULL OR (regexp_full_match(t_{name}, '-?[0-9]+') "
        f"AND TRY_CAST(t_{name} AS BIGINT) IS NOT NULL))"
    )


def _typed(name: str) -> str:
    if name == "value":
        return "CAST(t_value AS DECIMAL(38,0)) AS value"
    if name in _LONG_FIELDS:
        return f"CAST(t_{name} AS BIGINT) AS {name}"
    return f"t_{name} AS {name}"


_NUMERIC_REASON = "\n".join(
    [
        "      WHEN NOT (t_value IS NULL OR (regexp_full_match(t_value, '-?[0-9]+') "
        "AND length(ltrim(t_value, '-')) <= 38)) THEN 'not an integer or too wide: value'"
    ]
    + [f"      WHEN NOT {_long_ok(n)} THEN 'not an integer or too wide: {n}'" for n in _LONG_FIELDS]
)

DEDUP_MESSAGES_SQL = """
SELECT item_id, publish_time, payload FROM (
  SELECT item_id, publish_time, payload,
         row_number() OVER (PARTITION BY item_id ORDER BY publish_time, payload) AS rn
  FROM tx_messages WHERE item_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT item_id, publish_time, payload FROM tx_messages WHERE item_id IS NULL
"""

# Every deduplicated message with its typed fields, event time and reason (null when accepted).
JUDGED_MESSAGES_SQL = f"""
WITH dedup AS ({DEDUP_MESSAGES_SQL}),
valid AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS pj FROM dedup),
objects AS (SELECT *, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS obj FROM valid),
texts AS (
  SELECT item_id, publish_time, payload, obj,
         {", ".join(_text(n) for n in _ALL_FIELDS)},
         json_extract_string(obj, '$.timestamp') AS t_timestamp
  FROM objects),
timed AS (
  SELECT *, TRY_CAST(coalesce(t_timestamp, t_block_timestamp) AS DECIMAL(38,6)) AS ts_num FROM texts),
stamped AS (
  SELECT *, CASE WHEN ts_num BETWEEN -62135596800 AND 253402300799
                 THEN to_timestamp(CAST(trunc(ts_num) AS BIGINT)) END AS event_time
  FROM timed),
judged AS (
  SELECT *, CASE
      WHEN obj IS NULL THEN 'payload is not one JSON object'
{_NUMERIC_REASON}
      WHEN event_time IS NULL THEN 'no usable event time'
      WHEN event_time < publish_time - INTERVAL 12 HOUR
        THEN 'event time more than the allowed skew before publish time'
    END AS reason
  FROM stamped)
SELECT * FROM judged
"""

INGEST_TRANSACTIONS_SQL = f"""
SELECT item_id, publish_time, event_time, {", ".join(_typed(n) for n in _ALL_FIELDS)}
FROM ({JUDGED_MESSAGES_SQL}) WHERE reason IS NULL
"""

MESSAGE_REJECTS_SQL = f"""
SELECT item_id, publish_time, payload, reason FROM ({JUDGED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

CLEAN_LABELS_SQL = """
SELECT address, label FROM address_labels
WHERE address IS NOT NULL AND address <> '' AND label IS NOT NULL AND label <> ''
"""

LABEL_DIMENSION_SQL = f"""
SELECT address, min(label) AS label FROM ({CLEAN_LABELS_SQL}) GROUP BY address
"""

LABELED_TRANSACTIONS_SQL = f"""
WITH t AS ({INGEST_TRANSACTIONS_SQL}), d AS ({LABEL_DIMENSION_SQL})
SELECT t.item_id, t.publish_time, t.event_time, t.hash, t.from_address,
       coalesce(f.label, 'unknown') AS from_address_label, t.to_address,
       coalesce(r.label, 'unknown') AS to_address_label, t.value, t.block_number
FROM t LEFT JOIN d f ON t.from_address = f.address LEFT JOIN d r ON t.to_address = r.address
"""

# Rows the flow reports count: non-null value, event time at most 15 minutes past publish time.
_COUNTED_SQL = f"""
SELECT * FROM ({LABELED_TRANSACTIONS_SQL})
WHERE value IS NOT NULL AND event_time <= publish_time + INTERVAL 15 MINUTE
"""


def _windowed_sql(rows: str, size: int, slide: int, extra_where: str = "",
                  keys: str = "from_address_label, to_address_label") -> str:
    """Each row copied into every window containing it, then summed per window and pair."""
    per_row = size // slide
    return f"""
WITH r AS ({rows}),
w AS (
  SELECT (floor(epoch(event_time) / {slide}) - i) * {slide} AS window_start, *
  FROM r, range(0, {per_row}) AS g(i))
SELECT strftime(to_timestamp(CAST(window_start + {size - 1} AS BIGINT)) AT TIME ZONE 'UTC',
                '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       CAST(sum(value) AS DECIMAL(38,0)) AS volume, {keys}
FROM w {extra_where}
GROUP BY window_start, {keys}
"""


FLOW_VOLUME_SQL = _windowed_sql(_COUNTED_SQL, 300, 15)
FLOW_VOLUME_TUMBLING_SQL = _windowed_sql(_COUNTED_SQL, 300, 300)
FLOW_VOLUME_DAILY_SQL = _windowed_sql(_COUNTED_SQL, 86400, 21600)
FLOW_VOLUME_BY_ADDRESS_SQL = _windowed_sql(
    _COUNTED_SQL, 300, 15, keys="from_address, from_address_label, to_address_label"
)
FLOW_VOLUME_REPLAY_SQL = _windowed_sql(
    _COUNTED_SQL, 300, 15, "WHERE publish_time < to_timestamp(window_start + 300 + 3600)"
)

FLOW_VOLUME_STRICT_NULLS_SQL = f"""
WITH r AS (SELECT * FROM ({LABELED_TRANSACTIONS_SQL})
           WHERE event_time <= publish_time + INTERVAL 15 MINUTE),
w AS (SELECT (floor(epoch(event_time) / 15) - i) * 15 AS window_start, *
      FROM r, range(0, 20) AS g(i))
SELECT strftime(to_timestamp(CAST(window_start + 299 AS BIGINT)) AT TIME ZONE 'UTC',
                '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       CAST(sum(value) AS DECIMAL(38,0)) AS volume, from_address_label, to_address_label
FROM w GROUP BY window_start, from_address_label, to_address_label
HAVING count(*) = count(value)
"""

FLOW_FIRST_REPORT_SQL = f"""
WITH r AS ({_COUNTED_SQL}),
w AS (SELECT (floor(epoch(event_time) / 15) - i) * 15 AS window_start, *
      FROM r, range(0, 20) AS g(i)),
kept AS (SELECT * FROM w WHERE publish_time < to_timestamp(window_start + 300 + 3600)),
firsts AS (SELECT *, min(publish_time) OVER (
             PARTITION BY window_start, from_address_label, to_address_label) AS first_publish
           FROM kept)
SELECT strftime(to_timestamp(CAST(window_start + 299 AS BIGINT)) AT TIME ZONE 'UTC',
                '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       CAST(sum(value) AS DECIMAL(38,0)) AS volume, from_address_label, to_address_label
FROM firsts WHERE publish_time < first_publish + INTERVAL 5 MINUTE
GROUP BY window_start, from_address_label, to_address_label
"""

LABEL_PAIR_TOTALS_SQL = f"""
SELECT from_address_label, to_address_label, CAST(sum(value) AS DECIMAL(38,0)) AS volume
FROM ({_COUNTED_SQL}) GROUP BY from_address_label, to_address_label
"""

HISTORY_FLOW_VOLUME_SQL = _windowed_sql(
    f"""
    WITH d AS ({LABEL_DIMENSION_SQL})
    SELECT h.block_timestamp AS event_time, h.value,
           coalesce(f.label, 'unknown') AS from_address_label,
           coalesce(r.label, 'unknown') AS to_address_label
    FROM chain_transactions h LEFT JOIN d f ON h.from_address = f.address
         LEFT JOIN d r ON h.to_address = r.address
    WHERE h.value IS NOT NULL""",
    300,
    15,
)

FLOW_VOLUME_JSON_SQL = f"""
SELECT '{{"timestamp":' || to_json(timestamp) || ',"volume":' || CAST(volume AS VARCHAR)
       || ',"from_address_label":' || to_json(from_address_label)
       || ',"to_address_label":' || to_json(to_address_label) || '}}' AS payload
FROM ({FLOW_VOLUME_SQL})
"""


def _percentile_sql(rows: str, group: str, scaled_fraction: int) -> str:
    """Exact percentile per ``grp`` of ``rows(grp, v)`` with HUGEINT arithmetic.

    ``scaled_fraction`` is the fraction times 10^10; ranks come from a sort per group.
    """
    return f"""
ranked AS (SELECT {group} AS grp, v, row_number() OVER (PARTITION BY {group} ORDER BY v) - 1 AS r
           FROM ({rows})),
params AS (SELECT grp, (count(*) - 1) * CAST({scaled_fraction} AS HUGEINT) AS hh FROM ranked GROUP BY grp),
pick AS (SELECT grp, hh // 10000000000 AS fl, hh % 10000000000 AS k FROM params),
result AS (
  SELECT pick.grp, CAST(lo.v + ((hi.v - lo.v) * k) // 10000000000 AS DECIMAL(38,0)) AS percentile_value
  FROM pick JOIN ranked lo ON lo.grp = pick.grp AND lo.r = pick.fl
  JOIN ranked hi ON hi.grp = pick.grp AND hi.r = pick.fl + CASE WHEN k > 0 THEN 1 ELSE 0 END)
"""


_AS_OF = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def _trailing_sql(as_of: str, days: int) -> str:
    return f"""
SELECT value, block_timestamp FROM chain_transactions
WHERE block_timestamp < {as_of}
  AND CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) > CAST({as_of} AT TIME ZONE 'UTC' AS DATE) - {days}
"""


TRAILING_HISTORY_SQL = _trailing_sql(_AS_OF, 7)


def _threshold_row_sql(scaled_fraction: int, percentile_literal: str) -> str:
    rows = f"SELECT 0 AS g, CAST(value AS HUGEINT) AS v FROM ({TRAILING_HISTORY_SQL}) WHERE value IS NOT NULL"
    return f"""
WITH {_percentile_sql(rows, "g", scaled_fraction)}
SELECT {_AS_OF} AS as_of, {percentile_literal} AS percentile,
       CAST(7 AS BIGINT) AS percentile_period_days, percentile_value FROM result
"""


PERCENTILE_THRESHOLD_SQL = _threshold_row_sql(9999000000, "CAST(99.99 AS DECIMAL(4,2))")
TRAILING_MEDIAN_VALUE_SQL = _threshold_row_sql(5000000000, "CAST(50 AS DECIMAL(2,0))")

# Trailing rows of every as-of instant in ``instants(as_of)``, tagged with that instant.
def _scheduled_rows_sql(instants: str) -> str:
    return f"""
SELECT i.as_of AS g, CAST(h.value AS HUGEINT) AS v
FROM ({instants}) i JOIN chain_transactions h
  ON h.block_timestamp < i.as_of
 AND CAST(h.block_timestamp AT TIME ZONE 'UTC' AS DATE) > CAST(i.as_of AT TIME ZONE 'UTC' AS DATE) - 7
WHERE h.value IS NOT NULL
"""


_DAILY_INSTANTS = """
SELECT CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS as_of FROM (
  SELECT unnest(generate_series(
    min(CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)) + 7,
    max(CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)) + 1, INTERVAL 1 DAY)) AS d
  FROM chain_transactions)
"""

DAILY_THRESHOLDS_SQL = f"""
WITH {_percentile_sql(_scheduled_rows_sql(_DAILY_INSTANTS), "g", 9999000000)}
SELECT grp AS as_of, CAST(99.99 AS DECIMAL(4,2)) AS percentile, CAST(7 AS BIGINT) AS percentile_period_days,
       percentile_value FROM result
"""

_REFRESH_INSTANTS = """
SELECT to_timestamp(s) AS as_of FROM (
  SELECT unnest(range(
    CAST(floor(min(epoch(publish_time)) / 43200) * 43200 AS BIGINT),
    CAST(floor(max(epoch(publish_time)) / 43200) * 43200 AS BIGINT) + 1, 43200)) AS s
  FROM tx_messages)
"""

THRESHOLD_REFRESH_SQL = f"""
WITH {_percentile_sql(_scheduled_rows_sql(_REFRESH_INSTANTS), "g", 9999000000)}
SELECT grp AS effective_at, percentile_value FROM result
"""

_ALERT_COLUMNS = ", ".join(_ALL_FIELDS)


def _alerts_sql(threshold_sql: str, percentile_literal: str) -> str:
    return f"""
WITH t AS ({INGEST_TRANSACTIONS_SQL}), th AS ({threshold_sql})
SELECT {_ALERT_COLUMNS}, {percentile_literal} AS percentile, th.percentile_value,
       CAST(7 AS BIGINT) AS percentile_period_days, CAST(38261 AS BIGINT) AS percentile_period_blocks
FROM t, th WHERE t.value IS NOT NULL AND t.value > th.percentile_value
"""


LARGE_TRANSACTION_ALERTS_SQL = _alerts_sql(PERCENTILE_THRESHOLD_SQL, "CAST(99.99 AS DECIMAL(4,2))")
ALERTS_P99_SQL = _alerts_sql(
    _threshold_row_sql(9900000000, "CAST(99 AS DECIMAL(2,0))"), "CAST(99 AS DECIMAL(2,0))"
)
ALERTS_FIXED_THRESHOLD_SQL = _alerts_sql(
    "SELECT CAST('1000000000000000000000' AS DECIMAL(38,0)) AS percentile_value",
    "CAST(99.99 AS DECIMAL(4,2))",
)

LABELED_LARGE_TRANSACTIONS_SQL = f"""
WITH a AS ({LARGE_TRANSACTION_ALERTS_SQL}), d AS ({LABEL_DIMENSION_SQL})
SELECT type, hash, nonce, transaction_index, from_address,
       coalesce(f.label, 'unknown') AS from_address_label, to_address,
       coalesce(r.label, 'unknown') AS to_address_label, value, gas, gas_price, input,
       receipt_cumulative_gas_used, receipt_gas_used, receipt_contract_address, receipt_root,
       receipt_status, block_number, block_hash, block_timestamp, percentile, percentile_value,
       percentile_period_days, percentile_period_blocks
FROM a LEFT JOIN d f ON a.from_address = f.address LEFT JOIN d r ON a.to_address = r.address
"""

REPLAYED_LARGE_TRANSACTION_ALERTS_SQL = f"""
WITH t AS ({INGEST_TRANSACTIONS_SQL}), th AS ({THRESHOLD_REFRESH_SQL})
SELECT {_ALERT_COLUMNS}, CAST(99.99 AS DECIMAL(4,2)) AS percentile, th.percentile_value,
       CAST(7 AS BIGINT) AS percentile_period_days, CAST(38261 AS BIGINT) AS percentile_period_blocks
FROM t JOIN th ON th.effective_at = to_timestamp(floor(epoch(t.publish_time) / 43200) * 43200)
WHERE t.value IS NOT NULL AND t.value > th.percentile_value
"""

_HISTORY_DAY_INSTANTS = """
SELECT CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS as_of FROM (
  SELECT unnest(generate_series(
    min(CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)),
    max(CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)), INTERVAL 1 DAY)) AS d
  FROM chain_transactions)
"""

HISTORICAL_LARGE_TRANSACTIONS_SQL = f"""
WITH {_percentile_sql(_scheduled_rows_sql(_HISTORY_DAY_INSTANTS), "g", 9999000000)}
SELECT h.hash, h.block_timestamp, h.value, result.percentile_value
FROM chain_transactions h JOIN result
  ON result.grp = CAST(CAST(h.block_timestamp AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
WHERE h.value IS NOT NULL AND h.value > result.percentile_value
"""

REJECT_SUMMARY_SQL = f"""
SELECT date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, reason,
       count(*) AS messages
FROM ({MESSAGE_REJECTS_SQL}) GROUP BY ALL
"""

UNLABELLED_SHARE_SQL = f"""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS transactions,
       CAST(sum(value) AS DECIMAL(38,0)) AS volume,
       count(*) FILTER (WHERE from_address_label = 'unknown' OR to_address_label = 'unknown')
         AS unlabelled_transactions,
       CAST(coalesce(sum(value) FILTER (WHERE from_address_label = 'unknown' OR to_address_label = 'unknown'), 0)
            AS DECIMAL(38,0)) AS unlabelled_volume
FROM ({_COUNTED_SQL}) GROUP BY ALL
"""

ALERT_COUNTS_BY_LABEL_SQL = f"""
SELECT CAST(to_timestamp(block_timestamp) AT TIME ZONE 'UTC' AS DATE) AS day, from_address_label,
       count(*) AS alerts, CAST(sum(value) AS DECIMAL(38,0)) AS volume
FROM ({LABELED_LARGE_TRANSACTIONS_SQL}) GROUP BY ALL
"""

LABEL_PAIR_DAILY_TOP_SQL = f"""
WITH daily AS (
  SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, from_address_label, to_address_label,
         CAST(sum(value) AS DECIMAL(38,0)) AS volume
  FROM ({_COUNTED_SQL}) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume DESC, from_address_label, to_address_label) AS rank
  FROM daily)
SELECT day, rank, from_address_label, to_address_label, volume FROM ranked WHERE rank <= 10
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM ({_COUNTED_SQL})),
w AS (SELECT rid, publish_time, value, (floor(epoch(event_time) / 15) - i) * 15 AS window_start
      FROM r, range(0, 20) AS g(i)),
per_row AS (
  SELECT rid, any_value(publish_time) AS publish_time, any_value(value) AS value,
         count(*) FILTER (WHERE publish_time >= to_timestamp(window_start + 300 + 3600)) AS missed
  FROM w GROUP BY rid)
SELECT date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS late_messages, count(*) FILTER (WHERE missed = 20) AS dropped_messages,
       CAST(sum(value * missed) AS DECIMAL(38,0)) AS missed_volume
FROM per_row WHERE missed > 0 GROUP BY ALL
"""

ALERT_SENDER_CONTEXT_SQL = f"""
WITH t AS ({INGEST_TRANSACTIONS_SQL}), th AS ({PERCENTILE_THRESHOLD_SQL}), d AS ({LABEL_DIMENSION_SQL}),
a AS (
  SELECT row_number() OVER () AS alert, t.hash, t.event_time, t.from_address, t.value
  FROM t, th WHERE t.value > th.percentile_value),
h AS (
  SELECT DISTINCT block_hash, hash, from_address, to_address, value, block_timestamp
  FROM chain_transactions WHERE value IS NOT NULL),
p AS (
  SELECT a.alert, coalesce(f.label, 'unknown') AS from_address_label,
         coalesce(r.label, 'unknown') AS to_address_label, CAST(sum(h.value) AS DECIMAL(38,0)) AS volume
  FROM a JOIN h ON h.from_address = a.from_address AND (a.hash IS NULL OR h.hash IS DISTINCT FROM a.hash)
    AND h.block_timestamp >= a.event_time - INTERVAL 24 HOUR AND h.block_timestamp < a.event_time
  LEFT JOIN d f ON h.from_address = f.address LEFT JOIN d r ON h.to_address = r.address
  GROUP BY ALL)
SELECT a.hash, a.event_time, a.from_address, a.value, p.from_address_label, p.to_address_label,
       coalesce(p.volume, CAST(0 AS DECIMAL(38,0))) AS volume
FROM a LEFT JOIN p ON a.alert = p.alert
"""

_LATEST_SQL = """
SELECT * FROM chain_transactions
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY block_number DESC, block_hash) = 1
"""

ADDRESS_BALANCES_SQL = f"""
WITH t AS (
  SELECT CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE) AS block_date, from_address,
         coalesce(to_address, receipt_contract_address) AS receiver,
         CASE WHEN receipt_status = 0 OR value IS NULL THEN 0 ELSE CAST(value AS HUGEINT) END AS moved,
         coalesce(CAST(receipt_gas_used AS HUGEINT) * gas_price, 0) AS fee
  FROM ({_LATEST_SQL})),
e AS (
  SELECT from_address AS address, block_date, 0 AS received, moved AS sent, fee FROM t
  UNION ALL SELECT receiver, block_date, moved, 0, 0 FROM t WHERE receiver IS NOT NULL),
d AS (
  SELECT address, block_date, CAST(sum(CAST(received AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS received,
         CAST(sum(CAST(sent AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS sent,
         CAST(sum(CAST(fee AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS fees
  FROM e GROUP BY ALL)
SELECT *, CAST(sum(received - sent - fees) OVER (PARTITION BY address ORDER BY block_date) AS DECIMAL(38,0)) AS balance_change
FROM d
"""

WALLET_OWNERS_SQL = f"""
WITH RECURSIVE d AS ({LABEL_DIMENSION_SQL}),
p AS (
  SELECT DISTINCT h.from_address AS payer, h.to_address AS deposit
  FROM chain_transactions h JOIN d r ON h.to_address = r.address AND r.label = 'exchange_deposit'
  WHERE h.value > 0 AND coalesce(h.receipt_status, 1) <> 0 AND h.from_address NOT IN (SELECT address FROM d)),
own AS (SELECT * FROM p WHERE deposit IN (SELECT deposit FROM p GROUP BY deposit HAVING count(*) <= 10)),
reach AS (
  SELECT DISTINCT payer AS address, payer AS other FROM p
  UNION SELECT reach.address, b.payer FROM reach JOIN own a ON a.payer = reach.other JOIN own b ON b.deposit = a.deposit)
SELECT address, min(other) AS owner, count(*) AS wallets FROM reach GROUP BY address
"""

SPLIT_TRANSFER_ALERTS_SQL = f"""
WITH th AS ({PERCENTILE_THRESHOLD_SQL}),
t AS (
  SELECT from_address, epoch_us(event_time) AS moment, CAST(value AS HUGEINT) AS value
  FROM ({INGEST_TRANSACTIONS_SQL}), th
  WHERE from_address IS NOT NULL AND value <= percentile_value AND event_time <= publish_time + INTERVAL 15 MINUTE
  QUALIFY hash IS NULL OR row_number() OVER (PARTITION BY from_address, hash ORDER BY event_time, value DESC) = 1),
m AS (SELECT from_address, moment, CAST(sum(value) AS DECIMAL(38,0)) AS v, count(*) AS n FROM t GROUP BY ALL),
w AS (
  SELECT from_address, moment, sum(v) OVER upto AS volume, sum(n) OVER upto AS transactions,
         coalesce(sum(v) OVER earlier, 0) AS before
  FROM m WINDOW
    upto AS (PARTITION BY from_address ORDER BY moment RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
    earlier AS (PARTITION BY from_address ORDER BY moment RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING))
SELECT from_address, make_timestamptz(moment) AS event_time, CAST(volume AS DECIMAL(38,0)) AS volume,
       CAST(transactions AS BIGINT) AS transactions, percentile_value
FROM w, th WHERE volume > percentile_value AND before <= percentile_value
"""


def _backtest_sql(scaled_fraction: int, percentile: str) -> str:
    day = "CAST(block_timestamp AT TIME ZONE 'UTC' AS DATE)"
    rows = f"""
SELECT struct_pack(day := i.day, days := p.days) AS g, CAST(h.value AS HUGEINT) AS v
FROM (SELECT DISTINCT {day} AS day FROM chain_transactions) i CROSS JOIN (VALUES (3), (7), (14)) p(days)
JOIN (SELECT {day} AS day, value FROM chain_transactions) h ON h.day < i.day AND h.day > i.day - p.days
WHERE h.value IS NOT NULL
"""
    return f"""
SELECT * FROM (
  WITH {_percentile_sql(rows, "g", scaled_fraction)}
  SELECT r.grp.day AS block_date, CAST({percentile} AS DECIMAL(4,2)) AS percentile,
         CAST(r.grp.days AS BIGINT) AS percentile_period_days, r.percentile_value, count(h.value) AS alerts
  FROM result r LEFT JOIN chain_transactions h
    ON CAST(h.block_timestamp AT TIME ZONE 'UTC' AS DATE) = r.grp.day AND h.value > r.percentile_value
  GROUP BY ALL)
"""


ALERT_BACKTEST_SQL = " UNION ALL ".join(
    [_backtest_sql(9900000000, "99"), _backtest_sql(9990000000, "99.9"), _backtest_sql(9999000000, "99.99")]
)
