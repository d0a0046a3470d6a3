"""Control events: publishing, consuming, and the event-triggered ETL."""
