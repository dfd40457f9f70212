"""DuckDB expressions of the cell grammars, for the reference SQL of the jobs.

They restate, in a second engine's SQL, the date grammar of
``functions.dates`` and the money grammar of ``functions.amounts``.
"""

_TRIM = r"regexp_replace({c}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"
_SLASH = r"^(\d{{1,2}})/(\d{{1,2}})/(\d{{4}}|\d{{2}})$"
_DASH = r"^(\d{{1,2}})-(\d{{1,2}})-(\d{{4}}|\d{{2}})$"
_ISO = r"^(\d{{4}})-(\d{{1,2}})-(\d{{1,2}})(T\d{{1,2}}:\d{{2}}(:\d{{2}}(\.\d{{1,9}})?)?(Z|[+-]\d{{2}}(:?\d{{2}})?)?)?$"


def _us(t: str, pattern: str) -> str:
    y = f"regexp_extract({t}, '{pattern}', 3)"
    year = (
        f"CASE WHEN length({y}) = 4 THEN {y} WHEN CAST({y} AS INTEGER) < 70 THEN '20' || {y} "
        f"ELSE '19' || {y} END"
    )
    return (
        f"{year} || '-' || lpad(regexp_extract({t}, '{pattern}', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({t}, '{pattern}', 2), 2, '0')"
    )


def date_sql(col: str) -> str:
    """DuckDB: text cell to DATE under the one date grammar, else NULL."""
    t = _TRIM.format(c=col)
    slash, dash, iso = _SLASH.format(), _DASH.format(), _ISO.format()
    text = (
        f"CASE WHEN regexp_matches({t}, '{slash}') THEN {_us(t, slash)} "
        f"WHEN regexp_matches({t}, '{dash}') THEN {_us(t, dash)} "
        f"WHEN regexp_matches({t}, '{iso}') THEN regexp_extract({t}, '{iso}', 1) || '-' || "
        f"lpad(regexp_extract({t}, '{iso}', 2), 2, '0') || '-' || lpad(regexp_extract({t}, '{iso}', 3), 2, '0') "
        f"END"
    )
    return f"CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"


def amount_sql(col: str, mode: str = "strict") -> str:
    """DuckDB: money text to DECIMAL(10,2) in strict or prefix mode."""
    kept = f"regexp_replace({col}, '[^0-9.\\-]', '', 'g')"
    if mode == "strict":
        number = f"CASE WHEN regexp_matches({kept}, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN {kept} END"
    else:
        number = f"nullif(regexp_extract({kept}, '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)', 0), '')"
    return f"TRY_CAST({number} AS DECIMAL(10,2))"


def us_date_text_sql(date_expr: str) -> str:
    """DuckDB: a DATE as M/D/YYYY without padding, '' when NULL."""
    return (
        f"coalesce(CAST(month({date_expr}) AS VARCHAR) || '/' || CAST(day({date_expr}) AS VARCHAR) || '/' || "
        f"lpad(CAST(year({date_expr}) AS VARCHAR), 4, '0'), '')"
    )


ROUTES = """
routes AS (
  SELECT file_name, received_at,
         CASE WHEN starts_with(lower(file_name), 'past') AND ends_with(lower(file_name), '.xlsx') THEN 'invoices'
              WHEN starts_with(lower(file_name), 'quote') AND ends_with(lower(file_name), '.csv') THEN 'quotes'
              WHEN starts_with(lower(file_name), 'upcoming') AND ends_with(lower(file_name), '.xlsx') THEN 'tests'
         END AS dataset
  FROM inbox_files
),
routed AS (
  SELECT file_name, received_at, dataset,
         CASE WHEN dataset IS NOT NULL THEN
           row_number() OVER (PARTITION BY dataset ORDER BY received_at, file_name) END AS snapshot_order
  FROM routes
)"""
