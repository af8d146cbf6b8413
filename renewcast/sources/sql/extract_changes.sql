-- uses: extract_ingest
WITH exported AS (
    SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY run_at) AS export_no
    FROM extract_ingest
    QUALIFY row_number() OVER (PARTITION BY region, run_at, id ORDER BY line_id DESC) = 1
), compared AS (
    SELECT region, export_no, id,
           CASE WHEN a.line_id IS NULL THEN 'added'
                WHEN b.line_id IS NULL THEN 'missing'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL),
               if(a.start_date IS DISTINCT FROM b.start_date, 'start_date', NULL),
               if(a.end_date IS DISTINCT FROM b.end_date, 'end_date', NULL),
               if(a.cancelled_at IS DISTINCT FROM b.cancelled_at, 'cancelled_at', NULL),
               if(a.is_trial IS DISTINCT FROM b.is_trial, 'is_trial', NULL),
               if(a.subscription_id IS DISTINCT FROM b.subscription_id, 'subscription_id', NULL),
               if(a.promo_id IS DISTINCT FROM b.promo_id, 'promo_id', NULL)) AS differing
    FROM (SELECT * REPLACE (export_no + 1 AS export_no) FROM exported) a
    FULL JOIN exported b USING (region, export_no, id)
)
SELECT region, run_at, id, change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
JOIN (SELECT DISTINCT region, export_no, run_at FROM exported) USING (region, export_no)
WHERE export_no > 1 AND differing <> ''
