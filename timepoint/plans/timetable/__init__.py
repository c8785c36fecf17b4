"""Build and store a clean timetable from raw responses in the landing zone."""
