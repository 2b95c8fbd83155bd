"""Column expressions over JSON payloads, dates and text."""
