-- value_drift_job: reference result in DuckDB SQL over the raw tables. Every hour is compared with every earlier admission.
WITH d AS (SELECT DISTINCT line_id, channel, arrival_ts, line FROM number_lines),
v AS (
  SELECT line_id, channel, arrival_ts, CAST(TRY_CAST(line AS INTEGER) AS BIGINT) AS value
  FROM d WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL
),
i AS (
  SELECT *, epoch_us(arrival_ts) // 3600000000 AS hour, row_number() OVER (PARTITION BY channel ORDER BY arrival_ts, line_id) AS idx
  FROM v
),
a AS (
  SELECT channel, hour, idx, value, CASE WHEN idx <= 1000 THEN idx - 1
    ELSE CAST('0x' || substr(md5('42:slot:' || idx), 1, 13) AS BIGINT) % 1000 END AS slot
  FROM i WHERE idx <= 1000
    OR CAST('0x' || substr(md5('42:admit:' || idx), 1, 13) AS BIGINT) / 4503599627370496.0 < CAST(1000 AS DOUBLE) / idx
),
hours AS (SELECT channel, hour, count(*) AS n_values FROM i GROUP BY 1, 2),
held AS (
  SELECT h.channel, h.hour, a.slot, arg_max(a.value, a.idx) AS value
  FROM hours h JOIN a ON a.channel = h.channel AND a.hour < h.hour GROUP BY 1, 2, 3
),
points AS (
  SELECT channel, hour, value, 1 AS own, 0 AS sampled FROM i UNION ALL SELECT channel, hour, value, 0, 1 FROM held
),
shares AS (
  SELECT channel, hour, sampled,
    CAST(sum(own) OVER upto AS DOUBLE) / sum(own) OVER whole AS own_share,
    CAST(sum(sampled) OVER upto AS DOUBLE) / nullif(sum(sampled) OVER whole, 0) AS sample_share
  FROM points WINDOW whole AS (PARTITION BY channel, hour), upto AS (PARTITION BY channel, hour ORDER BY value)
),
gaps AS (
  SELECT channel, hour, CAST(sum(sampled) AS BIGINT) AS n_sample, max(abs(own_share - sample_share)) AS value_gap
  FROM shares GROUP BY 1, 2
)
SELECT h.channel, make_timestamp(h.hour * 3600000000) AS hour_start, n_values, n_sample, value_gap
FROM hours h JOIN gaps g ON g.channel = h.channel AND g.hour = h.hour
