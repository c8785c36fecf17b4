"""Data quality checks for the position feed, and reconciliation against the timetable."""
