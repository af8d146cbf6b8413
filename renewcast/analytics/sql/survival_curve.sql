-- uses: membership_spells
WITH spells AS (
    SELECT CASE WHEN spell_no = 1 THEN 'first' ELSE 'comeback' END AS spell_kind, ended,
           date_diff('microsecond', spell_start, least(spell_end, TIMESTAMP '2024-06-30'))
               // 86400000000 AS duration_days
    FROM membership_spells
    WHERE spell_start <= TIMESTAMP '2024-06-30'
), counted AS (
    SELECT spell_kind, duration_days,
           (sum(count(*)) OVER (PARTITION BY spell_kind ORDER BY duration_days DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (ended) AS ended_spells,
           count(*) FILTER (NOT ended) AS censored_spells
    FROM spells
    GROUP BY spell_kind, duration_days
)
SELECT *, product(1 - ended_spells / at_risk) OVER (PARTITION BY spell_kind ORDER BY duration_days)
              AS survival
FROM counted
