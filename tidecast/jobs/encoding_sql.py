"""DuckDB reference queries for the jobs in :mod:`tidecast.jobs.encoding`."""


def _code(col_name: str) -> str:
    return f"CASE WHEN {col_name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {col_name} NULLS LAST) - 1 END"


ONE_HOT_FLAGS_SQL = f"""
SELECT row_id, (count(DISTINCT supplier) OVER () + count(DISTINCT item_type) OVER ())::INT AS n_flags,
    list_filter([{_code("supplier")}, count(DISTINCT supplier) OVER () + {_code("item_type")}],
                lambda x: x IS NOT NULL)::INT[] AS set_flags,
    list_filter(['supplier_' || supplier, 'item_type_' || item_type], lambda x: x IS NOT NULL) AS set_names
FROM retail_months
"""

ORDINAL_CODES_SQL = f"""
SELECT row_id, coalesce({_code("supplier")}, -1) AS supplier_no, coalesce({_code("item_code")}, -1) AS item_code_no,
    coalesce({_code("item_type")}, -1) AS item_type_no
FROM retail_months
"""

_CLASS_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{target}' AS target_name, {target}::VARCHAR AS label,
        (row_number() OVER (ORDER BY {target}) - 1)::INT AS code,
            count(*) AS n_rows, (count(*) OVER ())::INT AS n_classes, min(count(*)) OVER () * 12 // 10 AS cap
        FROM user_activity WHERE {target} IS NOT NULL GROUP BY {target}"""
    for target in ("is_churner", "d3_come", "is_purchaser", "tier")
)

BALANCE_PLAN_SQL = f"SELECT *, least(n_rows, cap) AS n_kept FROM ({_CLASS_COUNTS_SQL})"
