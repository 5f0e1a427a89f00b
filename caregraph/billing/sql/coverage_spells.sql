WITH periods AS (
    SELECT DISTINCT upper(patient) AS patient, upper(payer) AS payer, start_date, coalesce(end_date, 'infinity') AS ends
    FROM payer_transitions WHERE patient IS NOT NULL AND payer IS NOT NULL AND ends > start_date
),
beginnings AS (
    SELECT DISTINCT patient, payer, start_date AS spell_start
    FROM periods this
    WHERE NOT EXISTS (SELECT * FROM periods other
                      WHERE other.patient = this.patient AND other.payer = this.payer
                        AND other.start_date < this.start_date AND other.ends >= this.start_date)
)
SELECT periods.patient, periods.payer, spell_start, nullif(max(ends), 'infinity') AS spell_end, count(*) AS n_periods,
       (epoch(spell_start)
        - epoch(lag(max(ends)) OVER (PARTITION BY periods.patient, periods.payer ORDER BY spell_start)))::BIGINT
            AS gap_seconds
FROM periods
ASOF JOIN beginnings ON periods.patient = beginnings.patient AND periods.payer = beginnings.payer
    AND start_date >= spell_start
GROUP BY periods.patient, periods.payer, spell_start
