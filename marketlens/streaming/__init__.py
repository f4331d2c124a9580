"""Event stream decoding, hourly metrics and the live metric store."""
