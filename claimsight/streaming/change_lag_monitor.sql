-- Events, events later than 60 s and worst lag per table and arrival minute.
WITH ev AS (
  SELECT DISTINCT ON (_seq) * FROM change_events ORDER BY _seq, received_at
)
SELECT source_table, date_trunc('minute', received_at) AS minute, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(_ts) > 60000000) AS late_events,
       max((epoch_us(received_at) - epoch_us(_ts)) / 1000000.0) AS max_lag_seconds
FROM ev GROUP BY 1, 2
