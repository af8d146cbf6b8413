-- uses: paid_periods
WITH reached AS (
    SELECT *, max(end_date) OVER (PARTITION BY user_id ORDER BY start_date, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM paid_periods
), numbered AS (
    SELECT *, count(*) FILTER (reach IS NULL OR start_date >= reach + INTERVAL 11 DAY)
                  OVER (PARTITION BY user_id ORDER BY start_date, id) AS spell_no
    FROM reached
)
SELECT user_id, spell_no, min(start_date) AS spell_start, max(end_date) AS spell_end,
       count(*) AS period_count,
       count(*) FILTER (start_date < reach) AS overlapping_periods,
       date_diff('microsecond', lag(max(end_date)) OVER (PARTITION BY user_id ORDER BY spell_no),
                 min(start_date)) // 86400000000 AS gap_days,
       spell_end + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30' AS ended
FROM numbered
GROUP BY user_id, spell_no
