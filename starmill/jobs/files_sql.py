"""DuckDB reference queries for the CSV loads. `f` lists a line's fields; empty fields are null."""

FIELDS = "list_transform(string_split(line, ','), lambda text: nullif(text, '')) AS f"


def _is_date(expr: str) -> str:
    return f"""(regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                AND {expr} >= '0001' AND try_cast({expr} AS DATE) IS NOT NULL)"""


def _is_number(expr: str, max_digits: int, fraction_pattern: str = "") -> str:
    return f"regexp_full_match({expr}, '-?[0-9]{{1,{max_digits}}}{fraction_pattern}')"


SIX_DECIMALS_PATTERN = r"(\.[0-9]{1,6})?"
ANY_DECIMALS_PATTERN = r"(\.[0-9]+)?"

VALIDATED_TRADE_LINES = f"""
SELECT *, CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN field_count <> 20 THEN NULL
            WHEN NOT {_is_number("f[8]", 12, SIX_DECIMALS_PATTERN)} THEN 8
            WHEN f[13] IS NOT NULL AND NOT {_is_date("f[13]")} THEN 13
            WHEN NOT {_is_number("f[15]", 12, SIX_DECIMALS_PATTERN)} THEN 15
            WHEN NOT {_is_number("f[16]", 12, SIX_DECIMALS_PATTERN)} THEN 16
            WHEN NOT {_is_number("f[17]", 12, SIX_DECIMALS_PATTERN)} THEN 17
            WHEN NOT {_is_number("f[18]", 12, SIX_DECIMALS_PATTERN)} THEN 18
            WHEN NOT {_is_number("f[19]", 9)} THEN 19
            WHEN NOT {_is_number("f[20]", 9)} THEN 20 END AS bad_field,
       field_count = 20 AND bad_field IS NULL AS is_valid
FROM (SELECT *, {FIELDS} FROM trade_lines WHERE line_no <> 1)"""

NUMBERED_BARS = f"""
SELECT f[1] AS isin, f[2] AS market_segment, f[3] AS underlying_symbol, f[4] AS underlying_isin,
       f[5] AS currency, f[6] AS security_type, f[7] AS maturity_date,
       try_cast(f[8] AS DECIMAL(18,6)) AS strike_price, f[9] AS put_or_call, f[10] AS mleg,
       f[11] AS contract_generation_number, f[12] AS security_id,
       try_cast(f[13] AS DATE) AS trade_date, f[14] AS trade_time,
       try_cast(f[15] AS DECIMAL(18,6)) AS start_price,
       try_cast(f[16] AS DECIMAL(18,6)) AS max_price,
       try_cast(f[17] AS DECIMAL(18,6)) AS min_price,
       try_cast(f[18] AS DECIMAL(18,6)) AS end_price,
       try_cast(f[19] AS INTEGER) AS number_of_contracts,
       try_cast(f[20] AS INTEGER) AS number_of_trades, file_name AS source_file_name, line_no
FROM ({VALIDATED_TRADE_LINES}) WHERE is_valid"""

EXTERNAL_TRADES_LOAD = f"SELECT * EXCLUDE (line_no) FROM ({NUMBERED_BARS})"

EXTERNAL_TRADES_REJECTS = f"""
SELECT file_name, line_no, line, field_count,
       CASE WHEN bad_field IS NULL THEN 'field_count' WHEN bad_field = 13 THEN 'bad_date'
            WHEN bad_field >= 19 THEN 'bad_integer' ELSE 'bad_decimal' END AS reason,
       bad_field
FROM ({VALIDATED_TRADE_LINES}) WHERE NOT is_valid"""

EXTERNAL_TRADES_REFRESH = f"""
WITH registered AS (
    SELECT file_name, min(refresh) AS registered_at
    FROM (SELECT file_name, max(landed_at) AS landed_at FROM trade_lines GROUP BY ALL)
    JOIN (VALUES (TIMESTAMP '2025-02-10'), (TIMESTAMP '2025-02-17'), (TIMESTAMP '2025-02-24'))
         AS refreshes (refresh) ON refresh >= landed_at
    GROUP BY ALL)
SELECT file_name, registered_at, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       CAST(coalesce(sum(try_cast(f[19] AS INTEGER)) FILTER (is_valid), 0) AS BIGINT) AS contracts
FROM registered LEFT JOIN ({VALIDATED_TRADE_LINES}) USING (file_name) GROUP BY ALL"""

VOLUMES = """
    CAST(sum(number_of_contracts) AS BIGINT) AS contracts,
    CAST(sum(number_of_trades) AS BIGINT) AS trades"""

TRADES_DAILY_BARS = f"""
SELECT security_id, trade_date,
       first(start_price ORDER BY trade_time, source_file_name, line_no)
           FILTER (start_price IS NOT NULL) AS open_price,
       max(max_price) AS high_price, min(min_price) AS low_price,
       last(end_price ORDER BY trade_time, source_file_name, line_no)
           FILTER (end_price IS NOT NULL) AS close_price,
       {VOLUMES}
FROM ({NUMBERED_BARS})
WHERE security_id IS NOT NULL AND trade_date IS NOT NULL AND trade_time IS NOT NULL GROUP BY ALL"""

SEED_ORDERS_LOAD = f"""
SELECT CAST(f[1] AS BIGINT) AS order_key, CAST(f[2] AS BIGINT) AS customer_key,
       f[3] AS status_code, CAST(f[4] AS BIGINT) AS total_price, CAST(f[5] AS DATE) AS order_date
FROM (SELECT {FIELDS} FROM upload_lines WHERE dataset = 'orders' AND line_no <> 1)
WHERE len(f) = 5
  AND (f[1] IS NULL OR {_is_number("f[1]", 18)}) AND (f[2] IS NULL OR {_is_number("f[2]", 18)})
  AND (f[4] IS NULL OR {_is_number("f[4]", 18)}) AND (f[5] IS NULL OR {_is_date("f[5]")})"""

SEED_RATES_LOAD = f"""
SELECT CAST(f[1] AS DATE) AS effective_date,
       CAST(CAST(f[2] AS DECIMAL(13,6)) AS DECIMAL(10,2)) AS rate,
       CAST(CAST(f[2] AS DECIMAL(13,6)) AS DECIMAL(38,0)) AS rate_whole
FROM (SELECT {FIELDS} FROM upload_lines WHERE dataset = 'rates' AND line_no <> 1)
WHERE len(f) = 2 AND (f[1] IS NULL OR {_is_date("f[1]")})
  AND (f[2] IS NULL OR {_is_number("f[2]", 7, SIX_DECIMALS_PATTERN)})"""

SEED_REJECTS = f"""
SELECT dataset, file_name, line_no, line, CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN flaw = 0 THEN 'field_count'
            WHEN dataset = 'orders' THEN if(flaw = 5, 'bad_date', 'bad_integer')
            ELSE if(flaw = 1, 'bad_date', 'bad_decimal') END AS reason,
       nullif(flaw, 0) AS bad_field
FROM (SELECT *, CASE dataset
          WHEN 'orders' THEN CASE WHEN len(f) <> 5 THEN 0
                                  WHEN NOT {_is_number("f[1]", 18)} THEN 1
                                  WHEN NOT {_is_number("f[2]", 18)} THEN 2
                                  WHEN NOT {_is_number("f[4]", 18)} THEN 4
                                  WHEN f[5] IS NOT NULL AND NOT {_is_date("f[5]")} THEN 5 END
          WHEN 'rates' THEN CASE WHEN len(f) <> 2 THEN 0
                                 WHEN f[1] IS NOT NULL AND NOT {_is_date("f[1]")} THEN 1
                                 WHEN NOT {_is_number("f[2]", 7, SIX_DECIMALS_PATTERN)} THEN 2 END
          END AS flaw
      FROM (SELECT *, {FIELDS} FROM upload_lines WHERE line_no <> 1))
WHERE flaw IS NOT NULL"""

SEED_TYPE_INFERENCE = f"""
WITH headers AS (
    SELECT dataset, string_split(arg_min(line, file_name), ',') AS titles
    FROM upload_lines WHERE line_no = 1 GROUP BY ALL),
cells AS (
    SELECT headers.dataset, position, titles[position] AS column_name, f[position] AS text,
           body.dataset AS has_line
    FROM (SELECT *, CAST(generate_subscripts(titles, 1) AS INTEGER) AS position FROM headers)
         AS headers
    LEFT JOIN (SELECT dataset, {FIELDS} FROM upload_lines WHERE line_no <> 1) AS body
           ON body.dataset = headers.dataset AND len(f) = len(titles))
SELECT dataset, position, column_name,
       CASE WHEN bool_and({_is_number("text", 18)}) THEN 'integer'
            WHEN bool_and({_is_number("text", 18, ANY_DECIMALS_PATTERN)}) THEN 'decimal'
            WHEN bool_and({_is_date("text")}) FILTER (text IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(text) AS value_count, count(has_line) - count(text) AS empty_count
FROM cells GROUP BY dataset, position, column_name"""
