-- Every export line with its eight typed values and its outcome.
WITH cut AS (
    SELECT *,
           string_split(header_line, ',') AS names,
           regexp_full_match(data_line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_formed,
           regexp_extract_all(data_line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields,
           ['id', 'user_id', 'start_date', 'end_date', 'cancelled_at', 'is_trial',
            'subscription_id', 'promo_id'] AS wanted
    FROM extract_lines
), picked AS (
    SELECT *,
           [nullif(regexp_replace(fields[list_position(names, name)], '^"(.*)"$', '\1', 's'), '')
            FOR name IN wanted] AS texts
    FROM cut
), parsed AS (
    SELECT *,
           [try_cast(nullif(regexp_extract(t, '^(-?[0-9]+)(\.0)?$', 1), '') AS BIGINT)
            FOR t IN texts] AS numbers,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                  AND t NOT LIKE '0000%' THEN try_cast(t AS TIMESTAMP) END
            FOR t IN texts] AS times
    FROM picked
), typed AS (
    SELECT *, numbers[1] AS id, numbers[2] AS user_id, times[3] AS start_date, times[4] AS end_date,
           times[5] AS cancelled_at, try_cast(numbers[6] AS INT) AS is_trial,
           numbers[7] AS subscription_id, numbers[8] AS promo_id
    FROM parsed
)
SELECT line_id, region, run_id, run_at, id, user_id, start_date, end_date, cancelled_at, is_trial,
       subscription_id, promo_id,
       CASE WHEN NOT list_has_all(names, wanted) THEN 'bad_header'
            WHEN well_formed IS NOT TRUE OR len(fields) <> len(names) THEN 'bad_shape'
            WHEN list_count(texts) > list_count([id, user_id, is_trial, subscription_id, promo_id])
                                     + list_count([start_date, end_date, cancelled_at])
                THEN 'bad_value'
            WHEN id IS NULL OR user_id IS NULL THEN 'missing_key'
            ELSE 'good' END AS outcome
FROM typed
