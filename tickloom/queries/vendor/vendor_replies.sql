-- Each response with its body as JSON, if that is one complete object.
SELECT response_id, symbol, http_status, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS reply
FROM (SELECT *, try_cast(body AS JSON) AS document FROM candle_responses)
