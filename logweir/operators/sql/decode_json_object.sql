-- uses: message_records
SELECT message_id, event IS NOT NULL AS well_formed, event ->> 'prnm' AS prnm, event ->> 'xid' AS xid,
    event ->> 'fqdn' AS fqdn, event ->> 'uip' AS uip, event ->> 'http_method' AS http_method, event ->> 'dl' AS dl,
    event ->> 'http_ver' AS http_ver, event ->> 'dr' AS dr, event ->> 'ua' AS ua, event ->> 'residual' AS residual
FROM message_records WHERE feed = 'cache_messages'
