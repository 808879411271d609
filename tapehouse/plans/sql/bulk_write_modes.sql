WITH steps(step_no, operation, writes, holds) AS (
    VALUES (1, 'fail', 'old', ['old']), (2, 'append', 'new', ['old', 'new']), (3, 'fail', NULL, ['old', 'new']),
           (4, 'replace', 'new', ['new']), (5, 'truncate', NULL, [])
),
aged AS (SELECT ticker, if(trade_date < '2025-01-01', 'old', 'new') AS age FROM raw_stocks)
SELECT step_no, operation, step_no <> 3 AS succeeded, count(*) FILTER (age = writes) AS rows_written,
       count(ticker) AS table_rows, count(DISTINCT ticker) AS table_tickers
FROM steps LEFT JOIN aged ON list_contains(holds, age)
GROUP BY step_no, operation
