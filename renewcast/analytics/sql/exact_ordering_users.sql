-- uses: in_period_orders
SELECT span_label, count(*) AS order_count, count(DISTINCT user_id) AS users
FROM (SELECT user_id,
             unnest([strftime(schedule_on, '%Y-%m'),
                     strftime(schedule_on, '%Y-Q') || quarter(schedule_on),
                     strftime(schedule_on, '%Y'),
                     'all']) AS span_label
      FROM in_period_orders
      WHERE status IN (5, 10))
GROUP BY span_label
