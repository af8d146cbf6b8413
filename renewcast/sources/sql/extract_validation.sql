-- uses: judged_lines
SELECT region, run_id, count(*) AS line_count,
       count(*) FILTER (outcome = 'good') AS good,
       count(*) FILTER (outcome = 'bad_header') AS bad_header,
       count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'missing_key') AS missing_key,
       count(DISTINCT id) FILTER (outcome = 'good' AND copies > 1) AS repeated_ids,
       bool_and(outcome = 'good') AS clean
FROM (SELECT *, count(*) OVER (PARTITION BY region, run_id, outcome, id) AS copies
      FROM judged_lines)
GROUP BY region, run_id
