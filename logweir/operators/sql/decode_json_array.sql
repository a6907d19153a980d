SELECT message_id, len(types)::INT AS elements, len(list_filter(types, lambda t: t = 'OBJECT'))::INT AS objects
FROM (
    SELECT message_id, CASE WHEN json_valid("json") THEN "json"::JSON END AS payload,
        CASE json_type(payload) WHEN 'ARRAY' THEN json_type(payload, '$[*]') WHEN 'OBJECT' THEN ['OBJECT'] END AS types
    FROM access_messages
)
