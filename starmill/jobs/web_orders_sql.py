"""DuckDB SQL equivalents of the web order jobs."""

COLUMNS = "order_id, customer_id, status, order_date, modified_at, platform"

USABLE = (
    "SELECT * FROM order_feed WHERE order_id IS NOT NULL AND modified_at IS NOT NULL"
)


def latest_change_sql(key: str) -> str:
    order_by = "ORDER BY modified_at DESC, change_id DESC"
    return f"QUALIFY row_number() OVER (PARTITION BY {key} {order_by}) = 1"


CUT_OFFS = f"""
SELECT load_no,
       (SELECT max(modified_at) FROM ({USABLE}) WHERE load_no < loads.load_no) AS watermark
FROM (SELECT DISTINCT load_no FROM order_feed) AS loads"""

TAKEN = f"""
SELECT * FROM ({USABLE}) JOIN ({CUT_OFFS}) USING (load_no)
WHERE watermark IS NULL OR modified_at > watermark"""

RAW_ORDERS_UNION = f"SELECT DISTINCT {COLUMNS} FROM order_feed"

ORDERS_INCREMENTAL = f"SELECT {COLUMNS} FROM ({TAKEN}) {latest_change_sql('order_id')}"

ORDERS_FULL_REFRESH = (
    f"SELECT {COLUMNS} FROM ({USABLE}) {latest_change_sql('order_id')}"
)

ORDERS_INCREMENTAL_SCHEMA_SYNC = f"""
SELECT order_id, customer_id, status, order_date, modified_at,
       if(load_no > 2, platform, NULL) AS platform
FROM ({TAKEN}) {latest_change_sql("order_id")}"""

ORDERS_INCREMENTAL_RUN_LOG = f"""
WITH taken AS ({TAKEN}),
counts AS (
    SELECT *,
           (SELECT count(*) FROM order_feed WHERE load_no = loads.load_no) AS delivered,
           (SELECT count(*) FROM ({USABLE}) WHERE load_no = loads.load_no) AS usable,
           (SELECT count(*) FROM taken WHERE load_no = loads.load_no) AS rows_taken,
           (SELECT count(DISTINCT order_id) FROM taken WHERE load_no = loads.load_no) AS touched,
           (SELECT count(DISTINCT order_id) FROM taken WHERE load_no < loads.load_no) AS old_size,
           (SELECT count(DISTINCT order_id) FROM taken WHERE load_no <= loads.load_no) AS new_size
    FROM ({CUT_OFFS}) AS loads)
SELECT load_no, watermark, delivered AS rows_delivered, delivered - usable AS rows_ignored,
       rows_taken, new_size - old_size AS orders_inserted,
       touched - orders_inserted AS orders_updated, new_size AS table_rows
FROM counts"""

ORDERS_INCREMENTAL_DRIFT = f"""
SELECT order_id, if(kept.order_id IS NULL, 'missing', 'stale') AS drift,
       kept.modified_at AS stored_modified_at, kept.status AS stored_status,
       latest.modified_at AS latest_modified_at, latest.status AS latest_status
FROM ({ORDERS_FULL_REFRESH}) AS latest LEFT JOIN ({ORDERS_INCREMENTAL}) AS kept USING (order_id)
WHERE stored_modified_at IS DISTINCT FROM latest_modified_at
   OR stored_status IS DISTINCT FROM latest_status"""

ORDERS_SNAPSHOT = f"""
WITH offers AS (SELECT * FROM ({USABLE}) {latest_change_sql("order_id, load_no")})
SELECT {COLUMNS}, md5(concat(order_id, '|', modified_at)) AS scd_id,
       modified_at AS updated_at, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY order_id ORDER BY load_no) AS valid_to
FROM offers
WHERE NOT EXISTS (SELECT 1 FROM offers AS earlier
                  WHERE earlier.order_id = offers.order_id AND earlier.load_no < offers.load_no
                    AND earlier.modified_at >= offers.modified_at)"""

ORDERS_AS_OF = f"""
SELECT {COLUMNS} FROM ({ORDERS_SNAPSHOT})
WHERE valid_from <= DATE '2025-01-31' AND (valid_to IS NULL OR valid_to > DATE '2025-01-31')"""

ORDERS_STATUS_BY_DAY = f"""
SELECT date_day, status, count(*) AS order_count
FROM (SELECT DATE '2025-01-01' + CAST(range AS INTEGER) AS date_day FROM range(59))
JOIN ({ORDERS_SNAPSHOT}) ON valid_from <= date_day AND (valid_to IS NULL OR valid_to > date_day)
GROUP BY ALL"""
