-- The tip field as a number and, when it came as text, as that text.
SELECT page, record_index, CASE WHEN json_type(rec, '$.Tip_Amt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(rec->>'Tip_Amt' AS DOUBLE) WHEN json_type(rec, '$.Tip_Amt') = 'VARCHAR' AND regexp_full_match(rec->>'Tip_Amt', '\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*') THEN CAST(trim(rec->>'Tip_Amt') AS DOUBLE) END AS tip_amt,
       CASE WHEN json_type(rec, '$.Tip_Amt') = 'VARCHAR' THEN rec->>'Tip_Amt' END AS tip_amt_text
FROM @api_page_records@
