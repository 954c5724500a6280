"""Reference SQL for the batch queries, written for DuckDB over the same tables.

Each constant states, in plain SQL over views named after the tables, what
one query returns.  The test suite runs both and compares the results; the
constants document the semantics independently of the Spark plans.
"""

# Distinct log records decoded into the scoring features.
_FEATURES_CTE = r"""
recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS log_timestamp, try(decode(value)) AS t
  FROM trade_log
),
valid AS (
  SELECT *, CASE WHEN json_valid(t) THEN t END AS vt FROM recs
),
objs AS (
  SELECT topic, "partition", "offset", log_timestamp, vt AS t FROM valid WHERE json_type(vt) = 'OBJECT'
),
typed AS (
  SELECT topic, "partition", "offset", log_timestamp,
    CASE WHEN json_type(t, '$.symbol') = 'VARCHAR' THEN json_extract_string(t, '$.symbol') END AS symbol,
    CASE WHEN json_type(t, '$.trade_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(t, '$.trade_id') AS BIGINT) END AS trade_id,
    CASE WHEN json_type(t, '$.trade_time') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(t, '$.trade_time') AS BIGINT) END AS trade_time,
    CASE WHEN json_type(t, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract(t, '$.price') AS DOUBLE)
         WHEN json_type(t, '$.price') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(t, '$.price'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN TRY_CAST(trim(json_extract_string(t, '$.price')) AS DOUBLE) END AS price0,
    CASE WHEN json_type(t, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract(t, '$.quantity') AS DOUBLE)
         WHEN json_type(t, '$.quantity') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(t, '$.quantity'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN TRY_CAST(trim(json_extract_string(t, '$.quantity')) AS DOUBLE) END AS quantity0,
    CASE WHEN json_type(t, '$.is_buyer_maker') = 'BOOLEAN'
         THEN CAST(json_extract(t, '$.is_buyer_maker') AS BOOLEAN) END AS is_buyer_maker
  FROM objs
),
features AS (
  SELECT topic, "partition", "offset", log_timestamp, symbol, trade_id, trade_time,
    price0 AS price,
    CASE WHEN isfinite(quantity0) THEN quantity0 END AS quantity,
    is_buyer_maker,
    make_timestamp((trade_time - trade_time % 1000) * 1000) AS event_time,
    CAST(CAST(make_timestamp(trade_time * 1000) AS DATE) AS VARCHAR) AS row_date
  FROM typed
  WHERE symbol IS NOT NULL AND isfinite(price0) AND trade_time IS NOT NULL
)"""

TRADE_FEATURES_SQL = "WITH " + _FEATURES_CTE + r"""
SELECT topic, "partition", "offset", symbol, trade_id, trade_time, price, quantity, is_buyer_maker,
       event_time, row_date
FROM features"""

# The two stacked row frames (101 and 51 rows) per symbol.
_SCORED_CTE = _FEATURES_CTE + r""",
stats AS (
  SELECT *,
    avg(price) OVER w AS adapted_mean,
    stddev_samp(price) OVER w AS adapted_std
  FROM features
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_time, trade_id NULLS FIRST, topic, "partition", "offset"
               ROWS BETWEEN 100 PRECEDING AND CURRENT ROW)
),
zs AS (
  SELECT *, (price - adapted_mean) / NULLIF(adapted_std, 0) AS z_score FROM stats
),
scored AS (
  SELECT *,
    20 * abs(z_score) AS risk_score,
    3 * avg(abs(z_score)) OVER (PARTITION BY symbol
                                ORDER BY trade_time, trade_id NULLS FIRST, topic, "partition", "offset"
                                ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS dynamic_threshold,
    avg(abs(z_score)) OVER (PARTITION BY symbol
                            ORDER BY trade_time, trade_id NULLS FIRST, topic, "partition", "offset"
                            ROWS BETWEEN 50 PRECEDING AND CURRENT ROW) AS mean_abs_z
  FROM zs
)"""

ROLLING_PRICE_STATS_SQL = "WITH " + _SCORED_CTE + r"""
SELECT topic, "partition", "offset", symbol, trade_id, trade_time, price, adapted_mean, adapted_std FROM scored"""

Z_SCORES_SQL = "WITH " + _SCORED_CTE + r"""
SELECT topic, "partition", "offset", symbol, trade_id, trade_time, price, adapted_mean, adapted_std, z_score
FROM scored"""

RISK_INDICATORS_SQL = "WITH " + _SCORED_CTE + r"""
SELECT topic, "partition", "offset", symbol, trade_id, trade_time, price, z_score, risk_score, dynamic_threshold,
       event_time, row_date
FROM scored"""

RISK_LEVELS_SQL = "WITH " + _SCORED_CTE + r"""
SELECT topic, "partition", "offset", symbol, trade_id, trade_time, price, risk_score, dynamic_threshold, event_time,
  CASE WHEN risk_score > 100 THEN 'CRITICAL: Market Outlier'
       WHEN risk_score > dynamic_threshold THEN 'WARNING: Unusual Volatility'
       ELSE 'NORMAL' END AS risk_level
FROM scored"""

_ALERTS_CTE = _SCORED_CTE + r""",
alerts AS (
  SELECT *, event_time AS window_start, 'EXPERT_ONLINE_ML_ANOMALY' AS alert_type,
    CASE WHEN risk_score > 100 THEN 'CRITICAL: Market Outlier' ELSE 'WARNING: Unusual Volatility' END AS risk_level
  FROM scored WHERE risk_score > dynamic_threshold
)"""

ANOMALY_ALERTS_SQL = "WITH " + _ALERTS_CTE + r"""
SELECT topic, "partition", "offset", symbol, trade_id, row_date, window_start, alert_type, risk_level,
       'Risk=' || CAST(risk_score AS VARCHAR) || ', Z=' || CAST(z_score AS VARCHAR) AS description
FROM alerts"""

ALERT_COUNTS_SQL = "WITH " + _ALERTS_CTE + r"""
SELECT symbol, row_date, risk_level, count(*) AS alerts, max(risk_score) AS max_risk_score
FROM alerts GROUP BY ALL"""

ALERT_RATE_BY_MULTIPLIER_SQL = "WITH " + _SCORED_CTE + r"""
SELECT symbol, m.multiplier, count(*) AS scored,
       count(*) FILTER (WHERE risk_score > m.multiplier * mean_abs_z) AS alerts,
       count(*) FILTER (WHERE risk_score > m.multiplier * mean_abs_z) / count(*) AS alert_rate
FROM scored, (VALUES (3.0::DOUBLE), (60.0::DOUBLE)) m(multiplier)
GROUP BY symbol, m.multiplier"""

LATE_TRADE_ROWS_SQL = "WITH " + _FEATURES_CTE + r""",
ordered AS (
  SELECT *, max(event_time) OVER (ORDER BY log_timestamp, topic, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM features
)
SELECT topic, "partition", "offset", symbol, event_time, m - INTERVAL 1 SECOND AS watermark,
       epoch_ms(m) - epoch_ms(event_time) AS lag_ms
FROM ordered WHERE event_time <= m - INTERVAL 1 SECOND"""

# Table-writer coercion of every distinct log record.
_OUTCOMES_CTE = r"""
recs AS (
  SELECT DISTINCT topic, "partition", "offset", value, try(decode(value)) AS raw FROM trade_log
),
valid AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS vt FROM recs
),
parsed AS (
  SELECT topic, "partition", "offset", value, coalesce(json_type(vt) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(vt) = 'OBJECT' THEN vt END AS t
  FROM valid
),
fields AS (
  SELECT topic, "partition", "offset", value, is_obj,
    CASE WHEN is_obj THEN json_type(t, '$.symbol') END AS ks,
    CASE WHEN is_obj THEN json_type(t, '$.price') END AS kp,
    CASE WHEN is_obj THEN json_type(t, '$.quantity') END AS kq,
    CASE WHEN is_obj THEN json_type(t, '$.trade_time') END AS kt,
    CASE WHEN is_obj THEN json_type(t, '$.is_buyer_maker') END AS km,
    CASE WHEN is_obj THEN json_type(t, '$.trade_id') END AS ki,
    t
  FROM parsed
),
vals AS (
  SELECT topic, "partition", "offset", value, is_obj,
    CASE WHEN ks IS NULL THEN 'UNKNOWN' WHEN ks = 'VARCHAR' THEN upper(json_extract_string(t, '$.symbol')) END AS symbol,
    CASE WHEN kp IS NULL THEN 0.0
         WHEN kp IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(t, '$.price') AS DOUBLE)
         WHEN kp = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.price'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN TRY_CAST(trim(json_extract_string(t, '$.price')) AS DOUBLE) END AS price0,
    CASE WHEN kq IS NULL THEN 0.0
         WHEN kq IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract(t, '$.quantity') AS DOUBLE)
         WHEN kq = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.quantity'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           THEN TRY_CAST(trim(json_extract_string(t, '$.quantity')) AS DOUBLE) END AS quantity0,
    CASE WHEN kt IS NULL THEN 1778000000000
         WHEN kt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.trade_time') AS BIGINT)
         WHEN kt = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.trade_time'), '\s*[+-]?[0-9]+\s*')
           THEN TRY_CAST(trim(json_extract_string(t, '$.trade_time')) AS BIGINT) END AS trade_time,
    CASE WHEN km IS NULL OR km = 'NULL' THEN 0
         WHEN km = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(t, '$.is_buyer_maker') AS BOOLEAN) THEN 1 ELSE 0 END
         WHEN km IN ('BIGINT', 'UBIGINT') AND CAST(json_extract(t, '$.is_buyer_maker') AS VARCHAR) IN ('0', '1')
           THEN CAST(CAST(json_extract(t, '$.is_buyer_maker') AS VARCHAR) AS INTEGER)
         WHEN km = 'VARCHAR' AND lower(json_extract_string(t, '$.is_buyer_maker')) = 'true' THEN 1
         WHEN km = 'VARCHAR' AND lower(json_extract_string(t, '$.is_buyer_maker')) = 'false' THEN 0
         ELSE -1 END AS flag,
    CASE WHEN ki IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.trade_id') AS BIGINT) END AS trade_id
  FROM fields
),
outcomes AS (
  SELECT *,
    CASE WHEN isfinite(price0) THEN price0 END AS price,
    CASE WHEN isfinite(quantity0) THEN quantity0 END AS quantity,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN symbol IS NULL THEN 'bad_symbol'
         WHEN NOT coalesce(isfinite(price0), false) OR NOT coalesce(isfinite(quantity0), false)
              OR trade_time IS NULL THEN 'bad_number'
         WHEN flag < 0 THEN 'bad_flag' END AS reject_reason
  FROM vals
)"""

# The fixed trade time used for records without one, in the coercion SQL above.
REFERENCE_NOW_MS = 1778000000000

COERCED_TRADES_SQL = "WITH " + _OUTCOMES_CTE + r"""
SELECT topic, "partition", "offset", symbol, price, quantity, flag AS is_buyer_maker, trade_time,
       make_timestamp(trade_time * 1000) AS "timestamp", trade_id,
       CAST(CAST(make_timestamp(trade_time * 1000) AS DATE) AS VARCHAR) AS trade_date
FROM outcomes WHERE reject_reason IS NULL"""

COERCE_REJECTS_SQL = "WITH " + _OUTCOMES_CTE + r"""
SELECT topic, "partition", "offset", value, reject_reason FROM outcomes WHERE reject_reason IS NOT NULL"""

INGEST_COUNTS_SQL = "WITH " + _OUTCOMES_CTE + r"""
SELECT topic, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS records FROM outcomes GROUP BY ALL"""

DEDUP_LOG_TRADES_SQL = "WITH " + _OUTCOMES_CTE + r"""
SELECT symbol, trade_id,
  arg_min(price, (topic, "partition", "offset")) AS price,
  arg_min(quantity, (topic, "partition", "offset")) AS quantity,
  arg_min(flag, (topic, "partition", "offset")) AS is_buyer_maker,
  arg_min(make_timestamp(trade_time * 1000), (topic, "partition", "offset")) AS "timestamp",
  count(*) AS copies
FROM outcomes WHERE reject_reason IS NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id"""

LOG_TABLE_RECONCILIATION_SQL = "WITH " + _OUTCOMES_CTE + r""",
log_side AS (
  SELECT symbol, CAST(CAST(make_timestamp(trade_time * 1000) AS DATE) AS VARCHAR) AS trade_date, count(*) AS log_rows
  FROM outcomes
  WHERE reject_reason IS NULL AND topic IN (SELECT topic FROM subscriptions WHERE group_id = 'tick-table-writer')
  GROUP BY ALL
),
table_side AS (
  SELECT symbol, CAST(CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS VARCHAR) AS trade_date,
         count(*) AS table_rows
  FROM trades GROUP BY ALL
)
SELECT coalesce(l.symbol, t.symbol) AS symbol, coalesce(l.trade_date, t.trade_date) AS trade_date,
       coalesce(log_rows, 0) AS log_rows, coalesce(table_rows, 0) AS table_rows,
       coalesce(log_rows, 0) - coalesce(table_rows, 0) AS difference
FROM log_side l FULL OUTER JOIN table_side t ON l.symbol = t.symbol AND l.trade_date = t.trade_date"""

TOPIC_MESSAGE_COUNTS_SQL = r"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset" FROM trade_log),
counts AS (SELECT topic, count(*) AS messages FROM recs GROUP BY topic),
names AS (SELECT topic FROM topics UNION SELECT topic FROM counts)
SELECT n.topic, coalesce(c.messages, 0) AS messages FROM names n LEFT JOIN counts c USING (topic)"""

UNREAD_TOPICS_SQL = r"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM trade_log)
SELECT topic, count(*) AS records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM recs WHERE topic NOT IN (SELECT topic FROM subscriptions) GROUP BY topic"""

SUBSCRIBED_RECORDS_SQL = r"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM trade_log)
SELECT s.group_id, r.topic, r."partition", r."offset", r.key, r.value
FROM recs r JOIN (SELECT DISTINCT group_id, topic FROM subscriptions) s ON r.topic = s.topic"""

TOPIC_HEAD_SQL = r"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", key, value FROM trade_log),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "offset", "partition") AS position FROM recs)
SELECT topic, CAST(position AS INTEGER) AS position, "partition", "offset", key, value FROM ranked WHERE position <= 5"""

# ---------------------------------------------------------------- trade table

TRADES_PER_SYMBOL_SQL = "SELECT symbol, count(*) AS trades FROM trades GROUP BY symbol"

TRADES_PER_MINUTE_SQL = r"""
SELECT make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS time, count(*) AS trades_count
FROM trades GROUP BY 1"""

TRADES_IN_RANGE_SQL = "SELECT count(*) AS trades FROM trades"

VOLATILITY_PER_MINUTE_SQL = r"""
SELECT symbol, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS time, count(*) AS trades,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE stddev_samp(price) END AS volatility
FROM trades GROUP BY 1, 2"""

MINUTE_MARKET_METRICS_SQL = r"""
SELECT symbol, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS time, count(*) AS trades,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE stddev_samp(price) END AS volatility,
       sum(quantity) AS volume,
       sum(quantity) FILTER (WHERE is_buyer_maker = 1) AS buy_volume,
       -sum(quantity) FILTER (WHERE is_buyer_maker = 0) AS sell_volume
FROM trades GROUP BY 1, 2"""

BUY_SELL_PRESSURE_SQL = r"""
SELECT symbol, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS time,
       sum(quantity) FILTER (WHERE is_buyer_maker = 1) AS buy_volume,
       -sum(quantity) FILTER (WHERE is_buyer_maker = 0) AS sell_volume
FROM trades GROUP BY 1, 2"""

VOLUME_5M_SQL = r"""
SELECT symbol, make_timestamp(epoch_us("timestamp") // 300000000 * 300000000) AS time, sum(quantity) AS volume
FROM trades GROUP BY 1, 2"""

VOLUME_1H_SQL = r"""
SELECT symbol, make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS time, sum(quantity) AS volume,
       sum(quantity) / 12 AS volume_per_5m
FROM trades GROUP BY 1, 2"""

VOLUME_5M_VS_HOURLY_SQL = r"""
WITH five AS (
  SELECT symbol, epoch_us("timestamp") // 300000000 * 300000000 AS us, sum(quantity) AS volume
  FROM trades GROUP BY 1, 2
), hour AS (
  SELECT symbol, epoch_us("timestamp") // 3600000000 * 3600000000 AS us, sum(quantity) / 12 AS per5
  FROM trades GROUP BY 1, 2
)
SELECT f.symbol, make_timestamp(f.us) AS time, f.volume AS volume_5m, h.per5 AS hourly_per_5m,
       CASE WHEN h.per5 = 0 THEN NULL ELSE f.volume / h.per5 END AS ratio
FROM five f JOIN hour h ON f.symbol = h.symbol AND f.us // 3600000000 * 3600000000 = h.us"""

WHALE_TRADES_SQL = r"""
SELECT symbol, "timestamp" AS time, trade_id, price, quantity, price * quantity AS notional
FROM trades WHERE isfinite(price * quantity) AND price * quantity > 50000
ORDER BY time, symbol, trade_id NULLS FIRST"""

WHALE_COUNTS_SQL = r"""
SELECT symbol, CAST(CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS VARCHAR) AS trade_date,
       count(*) AS whales, sum(price * quantity) AS notional, max(price * quantity) AS largest
FROM trades WHERE isfinite(price * quantity) AND price * quantity > 50000 GROUP BY 1, 2"""

LATEST_PRICE_SQL = r"""
SELECT symbol, "timestamp" AS time, trade_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY "timestamp" DESC, trade_id DESC NULLS LAST, price DESC) AS rn
  FROM trades)
WHERE rn = 1"""

TRADE_TABLE_PARTITIONS_SQL = r"""
SELECT CAST(CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS VARCHAR) AS trade_date, count(*) AS "rows",
       count(DISTINCT symbol) AS symbols, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM trades GROUP BY 1"""

TABLE_DUPLICATES_SQL = r"""
SELECT symbol, price, quantity, is_buyer_maker, "timestamp", trade_id, count(*) AS copies
FROM trades GROUP BY ALL HAVING count(*) >= 2"""

PRICE_SUMMARY_BY_DAY_SQL = r"""
SELECT symbol, CAST(CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS VARCHAR) AS trade_date,
  arg_min(price, ("timestamp", coalesce(trade_id, -9223372036854775808), price)) AS first_price,
  arg_max(price, ("timestamp", coalesce(trade_id, -9223372036854775808), price)) AS last_price,
  min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, count(*) AS trades,
  sum(quantity) AS volume
FROM trades GROUP BY 1, 2"""

PRESSURE_IMBALANCE_SQL = r"""
SELECT symbol, make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS time,
  coalesce(sum(quantity) FILTER (WHERE is_buyer_maker = 1), 0) AS buy_volume,
  0 - coalesce(sum(quantity) FILTER (WHERE is_buyer_maker = 0), 0) AS sell_volume,
  coalesce(sum(quantity) FILTER (WHERE is_buyer_maker = 1), 0)
    - coalesce(sum(quantity) FILTER (WHERE is_buyer_maker = 0), 0) AS net,
  count(*) AS trades
FROM trades GROUP BY 1, 2"""

TOP_SYMBOLS_BY_NOTIONAL_SQL = r"""
WITH per AS (
  SELECT CAST(CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS VARCHAR) AS trade_date, symbol,
         sum(price * quantity) AS notional, count(*) AS trades
  FROM trades WHERE isfinite(price * quantity) GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY notional DESC, symbol) AS position FROM per
)
SELECT trade_date, CAST(position AS INTEGER) AS position, symbol, notional, trades FROM ranked WHERE position <= 10"""

SERIES_SUMMARY_SQL = r"""
SELECT symbol, 'price' AS series,
  arg_max(price, ("timestamp", coalesce(trade_id, -9223372036854775808))) AS last,
  min(price) AS min, max(price) AS max, avg(price) AS mean, sum(price) AS sum, count(*) AS count
FROM trades GROUP BY symbol
UNION ALL
SELECT symbol, 'quantity' AS series,
  arg_max(quantity, ("timestamp", coalesce(trade_id, -9223372036854775808))) AS last,
  min(quantity), max(quantity), avg(quantity), sum(quantity), count(*)
FROM trades GROUP BY symbol"""

_BANDS_CTE = r"""
vol AS (
  SELECT symbol, make_timestamp(epoch_us("timestamp") // 60000000 * 60000000) AS time,
         CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE stddev_samp(price) END AS volatility
  FROM trades GROUP BY 1, 2
),
banded AS (
  SELECT v.symbol, v.time, v.volatility,
    CASE WHEN v.volatility IS NULL OR isnan(v.volatility) THEN NULL
         ELSE coalesce(
           (SELECT arg_max(color, value) FROM band_steps s
            WHERE s.panel = 'volatility' AND s.symbol = v.symbol AND s.value <= v.volatility),
           (SELECT min(color) FROM band_steps s
            WHERE s.panel = 'volatility' AND s.symbol = v.symbol AND s.value IS NULL)) END AS band
  FROM vol v
)"""

VOLATILITY_BANDS_SQL = "WITH " + _BANDS_CTE + "\nSELECT symbol, time, volatility, band FROM banded"

VOLATILITY_BAND_MINUTES_SQL = "WITH " + _BANDS_CTE + r"""
SELECT symbol, CAST(CAST(time AS DATE) AS VARCHAR) AS trade_date, band, count(*) AS minutes FROM banded GROUP BY ALL"""

LAST_PRICE_BANDS_SQL = "WITH latest AS (" + LATEST_PRICE_SQL + r""")
SELECT l.symbol, l.time, l.price,
  CASE WHEN isnan(l.price) THEN NULL
       ELSE coalesce(
         (SELECT arg_max(color, value) FROM band_steps s
          WHERE s.panel = 'last_price' AND s.symbol = l.symbol AND s.value <= l.price),
         (SELECT min(color) FROM band_steps s
          WHERE s.panel = 'last_price' AND s.symbol = l.symbol AND s.value IS NULL)) END AS band
FROM latest l"""

DUPLICATE_FRAMES_SQL = r"""
SELECT value, count(*) AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM exchange_frames GROUP BY value HAVING count(*) >= 2"""
