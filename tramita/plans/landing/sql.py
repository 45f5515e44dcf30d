"""DuckDB reference queries for the landing jobs, used to compute expected results in tests."""

from tramita.functions.sql import worker_key

PARSED_PULLS = """
SELECT *, items IS NOT NULL AND len(list_filter(items, lambda item:
        item IS NULL OR json_type(item) <> 'OBJECT')) = 0 AS readable,
    CASE report
        WHEN 'firmas' THEN ['rut', 'nombre_del_documento', 'tipo_del_documento',
            'firma_del_colaborador', 'flog']
        WHEN 'carpeta' THEN ['rut', 'tipo_documento', 'nombre_documento', 'flog']
        WHEN 'asistencia' THEN ['rut', 'cliente', 'instalacion', 'cecos', 'faceid_enrolado']
        WHEN 'transferencias' THEN ['instalacion', 'codcecoscr', 'nombre_archivo', 'flog']
        END AS wanted
FROM (
    SELECT *, CASE json_type(document) WHEN 'OBJECT' THEN [document]
        WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM report_pulls))
"""

PULL_OBJECTS = f"""
SELECT pull_id, tenant, report, pulled_at, wanted, unnest(items) AS item,
    unnest(range(len(items)))::INT AS pos
FROM ({PARSED_PULLS}) WHERE readable
"""

PULL_CELLS = f"""
SELECT *, translate(lower(raw_header), ' -áéíóúñ.%()°', '__aeioun') AS header FROM (
    SELECT * EXCLUDE (item), unnest(json_keys(item)) AS raw_header,
        unnest(json_extract_string(item, '$.*')) AS cell,
        unnest(range(len(json_keys(item)))) AS place
    FROM ({PULL_OBJECTS}))
"""

VALIDATED_PULLS = f"""
SELECT *, coalesce(readable AND wanted IS NOT NULL AND (
    len(items) = 0 OR (raw_headers = len(headers) AND list_has_all(headers, wanted))), false)
    AS usable
FROM ({PARSED_PULLS}) LEFT JOIN (
    SELECT pull_id, count(DISTINCT raw_header) AS raw_headers, list(DISTINCT header) AS headers
    FROM ({PULL_CELLS}) GROUP BY pull_id) USING (pull_id)
"""

_COLUMNS = """rut nombre_del_documento tipo_del_documento firma_del_colaborador tipo_documento
    nombre_documento cliente instalacion cecos faceid_enrolado codcecoscr nombre_archivo flog"""
_CELLS_AS_COLUMNS = ", ".join(
    f"last(cell ORDER BY place) FILTER (header = '{name}' AND header IN o.wanted) AS {name}"
    for name in _COLUMNS.split()
)

LAND_REPORT_PULLS = f"""
SELECT pull_id, pos, o.tenant, o.report, {_CELLS_AS_COLUMNS}
FROM ({PULL_OBJECTS}) o LEFT JOIN ({PULL_CELLS}) USING (pull_id, pos)
WHERE pull_id IN (SELECT pull_id FROM ({VALIDATED_PULLS}) WHERE usable)
GROUP BY pull_id, pos, o.tenant, o.report
"""

REPORT_HEADER_DRIFT = f"""
SELECT tenant, report, raw_header, header, count(*) AS pulls, min(pulled_at) AS first_seen,
    max(pulled_at) AS last_seen, expected, count(*) FILTER (alike > 1) AS collisions
FROM (
    SELECT *, count(*) OVER (PARTITION BY pull_id, header) AS alike FROM (
        SELECT DISTINCT pull_id, tenant, report, pulled_at, raw_header, header,
            coalesce(list_contains(wanted, header), false) AS expected
        FROM ({PULL_CELLS})))
GROUP BY ALL
"""

ROSTER_UPSERT = f"""
SELECT tenant, {worker_key("rut")} AS worker_key, instalacion, cliente, cecos, faceid_enrolado,
    pulled_at AS updated_at
FROM (
    SELECT * FROM roster_report
    UNION ALL BY NAME
    SELECT landed.*, pulled_at FROM ({LAND_REPORT_PULLS}) landed JOIN report_pulls USING (pull_id)
    WHERE landed.report = 'asistencia')
WHERE worker_key IS NOT NULL AND instalacion IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, worker_key, instalacion
    ORDER BY pulled_at DESC NULLS LAST, pull_id DESC, pos DESC, faceid_enrolado DESC NULLS LAST,
        cecos DESC NULLS LAST, cliente DESC NULLS LAST) = 1
"""
