SELECT * FROM stored_messages
