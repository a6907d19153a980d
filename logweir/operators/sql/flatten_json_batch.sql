-- uses: message_records
SELECT message_id, element_index, event IS NOT NULL AS is_object, event ->> 'dl' AS dl
FROM message_records WHERE element_index IS NOT NULL
