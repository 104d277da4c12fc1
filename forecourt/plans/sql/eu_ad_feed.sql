-- uses: export_messages
SELECT line_id, key, value FROM export_messages WHERE market = 'eu'
