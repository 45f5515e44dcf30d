"""DuckDB reference queries for the tests: each model's held-out rows and their true labels."""

from tramita.functions.sql import parse_amount
from tramita.plans.authority.sql import CONTRACT_FILINGS, TERMINATION_FILINGS
from tramita.plans.portal.sql import DOCUMENT_ROWS
from tramita.plans.results.sql import ATTEMPTS
from tramita.plans.workforce.sql import STARTS

HELD_OUT_REJECTIONS = f"""
SELECT c.flow, c.filing_id, NOT bool_or(a.success) AS rejected
FROM ({CONTRACT_FILINGS}) c LEFT JOIN (
    SELECT * FROM ({ATTEMPTS})
    QUALIFY rank() OVER (PARTITION BY flow, ledger_key ORDER BY fecha_carga) = 1) a
    ON a.flow = c.flow AND a.ledger_key = c.filing_id
WHERE c.worker_key IS NOT NULL AND c.event_date >= DATE '2025-05-01' GROUP BY ALL
"""

HELD_OUT_EARLY_EXITS = f"""
SELECT worker_key, start_date, CASE WHEN start_date <= DATE '2025-07-15' THEN EXISTS (
    SELECT 1 FROM ({TERMINATION_FILINGS}) t
    WHERE t.worker_key = s.worker_key AND t.event_date - s.start_date BETWEEN 0 AND 90)
    END AS left_early
FROM ({STARTS}) s WHERE start_date >= DATE '2025-01-01'
"""

HELD_OUT_BASE_PAY = f"""
SELECT DISTINCT filing_id, pay AS sueldo_base
FROM (SELECT *, {parse_amount("sueldo_base")} AS pay FROM ({CONTRACT_FILINGS}))
WHERE flow = 'alta' AND worker_key IS NOT NULL AND event_date >= DATE '2025-05-01' AND pay > 0
"""

HELD_OUT_DOCUMENT_NAMES = f"""
SELECT doc_name AS nombre_documento,
    CASE WHEN doc_type IS NOT NULL THEN coalesce(endpoint, 'otro') END AS label, count(*) AS n_rows
FROM ({DOCUMENT_ROWS})
WHERE report = 'folder_report' AND doc_name IS NOT NULL
    AND (doc_type IS NULL OR stamp IS NULL OR stamp >= TIMESTAMP '2025-09-01')
GROUP BY ALL
"""
