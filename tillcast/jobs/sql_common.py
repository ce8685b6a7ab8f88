"""Building blocks of the DuckDB statements that describe what the jobs return.

The statements read views named like the tables (daily_sales, shop_directory, ...).
"""

# Valid feed rows with their parsed day: a day.month.year date that is a real day and
# both keys present.
VALID_ROWS_SQL = r"""
SELECT *, CAST(try_strptime(date, '%d.%m.%Y') AS DATE) AS ds
FROM daily_sales
WHERE regexp_full_match(date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
  AND try_strptime(date, '%d.%m.%Y') IS NOT NULL
  AND shop_id IS NOT NULL AND item_id IS NOT NULL
"""

# Valid rows, replays (rows equal in all seven columns) once.
DISTINCT_VALID_SQL = f"SELECT DISTINCT * FROM ({VALID_ROWS_SQL})"

UNITS_SQL = "CASE WHEN item_cnt_day IS NULL OR isnan(item_cnt_day) THEN 0.0 ELSE item_cnt_day END"


def escaped(expr: str) -> str:
    """SQL for a key's escaped text: '%' as '%25', then '/' as '%2F'."""
    return f"replace(replace(CAST({expr} AS VARCHAR), '%', '%25'), '/', '%2F')"


def panel_sql(n_periods: int = 34, rule: str = "=") -> str:
    """The dense daily panel of complete series."""
    return f"""
WITH d AS ({DISTINCT_VALID_SQL}),
comp AS (SELECT shop_id, item_id FROM d GROUP BY shop_id, item_id
         HAVING count(DISTINCT date_block_num) {rule} {n_periods}),
kept AS (SELECT d.* FROM d SEMI JOIN comp USING (shop_id, item_id)),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(ds) AS TIMESTAMP), CAST(max(ds) AS TIMESTAMP),
                                           INTERVAL 1 DAY)) AS DATE) AS ds FROM kept),
daily AS (SELECT shop_id, item_id, ds, sum({UNITS_SQL}) AS y FROM kept GROUP BY shop_id, item_id, ds)
SELECT c.shop_id, c.item_id, cal.ds, CAST(coalesce(daily.y, 0.0) AS DOUBLE) AS y, 'Total' AS total
FROM comp c CROSS JOIN cal
LEFT JOIN daily ON daily.shop_id = c.shop_id AND daily.item_id = c.item_id AND daily.ds = cal.ds
"""


PANEL_SQL = panel_sql()


def node_series_sql(panel: str = PANEL_SQL) -> str:
    """Node series of the Total -> shop -> item hierarchy over a panel statement."""
    return f"""
WITH panel AS ({panel})
SELECT 'Total/' || {escaped('shop_id')} || '/' || {escaped('item_id')} AS unique_id, 2 AS depth,
       total, shop_id, item_id, ds, y FROM panel
UNION ALL
SELECT 'Total/' || {escaped('shop_id')}, 1, 'Total', shop_id, CAST(NULL AS BIGINT), ds, sum(y)
FROM panel GROUP BY shop_id, ds
UNION ALL
SELECT 'Total', 0, 'Total', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), ds, sum(y) FROM panel GROUP BY ds
"""


NODE_SERIES_SQL = node_series_sql()
