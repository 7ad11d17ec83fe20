-- 0 when the label is exactly 'spam' or '0', else 1 (NULL included).
SELECT msg_id, CASE WHEN label IN ('spam', '0') THEN 0 ELSE 1 END AS label_code FROM messages
