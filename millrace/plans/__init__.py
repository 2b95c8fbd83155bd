"""End-to-end jobs: raw rows to events and assets, alerts, diagrams and reports."""
