"""Writers: CSV folders, JSON Lines, the point store, the topic and the alert outbox and queue."""
