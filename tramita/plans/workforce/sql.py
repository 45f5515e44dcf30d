"""DuckDB reference queries that the tests compare this package's job results against."""

from tramita.functions.sql import (
    parse_amount,
    lookup_label,
    parse_lenient_date,
    truncate_to_month,
)
from tramita.plans.authority.sql import CONTRACT_FILINGS, TERMINATION_FILINGS
from tramita.plans.compliance.sql import ROSTER_ROWS

STARTS = f"""
SELECT DISTINCT worker_key, {parse_lenient_date("fecha_ini_relaboral")} AS start_date
FROM ({CONTRACT_FILINGS}) WHERE flow = 'alta' AND worker_key IS NOT NULL AND start_date IS NOT NULL
"""

EMPLOYMENT_SPELLS = f"""
WITH starts AS (
    SELECT *, (row_number() OVER own)::INT AS spell_no, lead(start_date) OVER own AS next_start
    FROM ({STARTS}) WINDOW own AS (PARTITION BY worker_key ORDER BY start_date))
SELECT s.worker_key, start_date, spell_no, coalesce(min(event_date), next_start - 1) AS end_date,
    CASE WHEN count(event_date) > 0 THEN 'terminated' WHEN next_start IS NULL THEN 'open'
        ELSE 'superseded' END AS ending,
    first(descripcion_causal ORDER BY event_date, descripcion_causal NULLS LAST) AS causal
FROM starts s LEFT JOIN ({TERMINATION_FILINGS}) t ON t.worker_key = s.worker_key
    AND event_date >= start_date AND event_date < coalesce(next_start, DATE 'infinity')
GROUP BY s.worker_key, start_date, spell_no, next_start
"""

MONTHLY_TURNOVER = f"""
WITH spells AS MATERIALIZED ({EMPLOYMENT_SPELLS})
SELECT *, exits / nullif(headcount + exits, 0) AS turnover FROM (
    SELECT month,
        (SELECT count(*) FROM spells WHERE {truncate_to_month("start_date")} = month) AS starts,
        (SELECT count(*) FROM spells WHERE {truncate_to_month("end_date")} = month) AS exits,
        (SELECT count(*) FROM spells WHERE start_date <= last_day(month)
            AND (end_date IS NULL OR end_date > last_day(month))) AS headcount
    FROM (SELECT range::DATE AS month
        FROM range(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 MONTH)))
"""

CONTINUOUS_SERVICE = f"""
WITH marked AS (
    SELECT *, coalesce(start_date - lag(end_date) OVER own > 7, true) AS fresh
    FROM ({EMPLOYMENT_SPELLS}) WINDOW own AS (PARTITION BY worker_key ORDER BY start_date)),
chained AS (
    SELECT *, max(start_date) FILTER (fresh) OVER (PARTITION BY worker_key ORDER BY start_date)
        AS service_start
    FROM marked)
SELECT worker_key, service_start, last(end_date ORDER BY start_date) AS service_end,
    count(*)::INT AS contracts,
    sum(greatest(0, least(end_date, DATE '2025-10-14') - start_date + 1))::BIGINT AS days_employed
FROM chained GROUP BY worker_key, service_start
"""

TERMINATED_STILL_ON_ROSTER = f"""
SELECT tenant, worker_key, last_start, last_end, count(DISTINCT instalacion) AS sites,
    count(*) FILTER (faceid_enrolado = 'SI') > 0 AS enrolled
FROM ({ROSTER_ROWS})
JOIN (SELECT worker_key, max(event_date) AS last_end FROM ({TERMINATION_FILINGS})
    WHERE event_date < DATE '2025-10-15' GROUP BY ALL) USING (worker_key)
LEFT JOIN (SELECT worker_key, max(start_date) AS last_start FROM ({STARTS}) GROUP BY ALL)
    USING (worker_key)
WHERE last_start IS NULL OR last_start <= last_end GROUP BY ALL
"""

CONTRACT_TERMS_HISTORY = f"""
WITH stated AS (
    SELECT worker_key, event_date AS valid_from, flow, cargo,
        {parse_amount("c.sueldo_base")} AS sueldo_base, {lookup_label("turnos", "c.turnos")} AS turnos,
        {lookup_label("tipo_contrato", "c.tipo_contrato")} AS tipo_contrato
    FROM ({CONTRACT_FILINGS}) c WHERE worker_key IS NOT NULL AND event_date IS NOT NULL),
winners AS (
    SELECT *, (cargo, sueldo_base, turnos, tipo_contrato) AS terms FROM stated
    QUALIFY row_number() OVER (PARTITION BY worker_key, valid_from ORDER BY flow = 'anexo' DESC,
        cargo DESC NULLS LAST, sueldo_base DESC NULLS LAST, turnos DESC NULLS LAST,
        tipo_contrato DESC NULLS LAST) = 1),
changes AS (
    SELECT * FROM winners
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY worker_key ORDER BY valid_from))
SELECT worker_key, valid_from,
    lead(valid_from) OVER (PARTITION BY worker_key ORDER BY valid_from) AS valid_to,
    cargo, sueldo_base, turnos, tipo_contrato
FROM changes
"""

EXPIRING_CONTRACTS = f"""
WITH latest AS (
    SELECT worker_key, event_date AS last_event, {parse_lenient_date("fecha_fin_relaboral")} AS end_date
    FROM ({CONTRACT_FILINGS}) WHERE worker_key IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY worker_key
        ORDER BY event_date DESC, end_date DESC NULLS FIRST) = 1)
SELECT *, (end_date - DATE '2025-10-15')::INT AS days_left,
    if(days_left < 0, 'lapsed', 'expiring') AS status
FROM latest ANTI JOIN ({TERMINATION_FILINGS}) t
    ON t.worker_key = latest.worker_key AND t.event_date >= last_event
WHERE end_date <= DATE '2025-11-14'
"""

DECLARED_PAY_SUMMARY = f"""
SELECT month, district AS faena_comuna, count(*) AS hires, count(*) - count(base) AS unreadable_pay,
    sum(base) AS base_total, median(base) AS base_median, sum(untaxed) AS untaxed_total
FROM (
    SELECT {truncate_to_month("event_date")} AS month, {lookup_label("comuna", "faena_comuna")} AS district,
        {parse_amount("sueldo_base")} AS base,
        coalesce({parse_amount("monto_2")}, 0) + coalesce({parse_amount("monto_3")}, 0) AS untaxed
    FROM (SELECT DISTINCT * FROM ({CONTRACT_FILINGS}) WHERE flow = 'alta'))
GROUP BY month, district
"""
