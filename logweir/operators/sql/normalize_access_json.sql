-- uses: request_events
SELECT request.* FROM request_events WHERE feed = 'access_messages'
