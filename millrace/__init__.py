"""millrace: Spark jobs that turn raw operational landings into clean, linked tables.

Raw ERP extracts, operator logs, weather-alert web replies and engineering
diagrams arrive as keyed, versioned rows with free-form JSON or XML payloads.
The library maps them to typed events and an asset forest, links records to
assets by name, keeps event and asset tables current with upserts and a
hierarchy synchronisation, and reports on the result.  Every step is a
DataFrame transformation that Catalyst plans; nothing is collected to the
driver.
"""

__all__ = ["session", "catalog", "tables"]
