-- uses: paid_periods
WITH followed AS (
    SELECT *, lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date, id) AS next_start
    FROM paid_periods
), first_flags AS (
    SELECT * FROM outreach_flags
    WHERE flagged_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_subscription_id ORDER BY flagged_on, priority NULLS LAST) = 1
), flagged AS (
    SELECT priority, coalesce(next_start < end_date + INTERVAL 11 DAY, false)::INT AS renewed,
           (SELECT coalesce(nullif(translate(trim(c.offer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'), ''), 'none') AS plain
            FROM outreach_contacts c
            WHERE c.user_subscription_id = id AND contacted_at BETWEEN flagged_on AND end_date
            ORDER BY contacted_at, plain LIMIT 1) AS offer
    FROM followed JOIN first_flags ON user_subscription_id = id
    WHERE end_date + INTERVAL 11 DAY <= TIMESTAMP '2024-06-30'
      AND (cancelled_at <= flagged_on) IS NOT TRUE
), left_alone AS (
    SELECT * FROM flagged WHERE offer IS NULL
), reached AS (
    SELECT *,
           coalesce((SELECT avg(renewed) FROM left_alone l
                     WHERE l.priority IS NOT DISTINCT FROM f.priority),
                    (SELECT avg(renewed) FROM left_alone)) AS expected
    FROM flagged f
    WHERE offer IS NOT NULL
)
SELECT grouping(reached.offer) = 1 AS is_total, coalesce(reached.offer, 'all') AS offer,
       count(*) AS contacted, avg(renewed) AS renewal_rate,
       (SELECT count(*) FROM left_alone) AS uncontacted,
       (SELECT avg(renewed) FROM left_alone) AS baseline_rate,
       avg(expected) AS expected_rate, avg(renewed) / nullif(avg(expected), 0) AS lift
FROM reached
GROUP BY ROLLUP (reached.offer)
