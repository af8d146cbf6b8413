-- uses: extract_ingest
SELECT * EXCLUDE (line_id, run_id, run_at),
       min(run_at) OVER (PARTITION BY region, id) AS first_seen,
       run_at AS last_seen
FROM extract_ingest
QUALIFY row_number() OVER (PARTITION BY region, id ORDER BY run_at DESC, line_id DESC) = 1
