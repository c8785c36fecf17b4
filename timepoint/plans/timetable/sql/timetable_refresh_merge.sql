-- uses: timetable_import
WITH new_edition AS (SELECT * EXCLUDE (transport) FROM timetable_import)
SELECT *, 'added' AS change_kind FROM (FROM new_edition EXCEPT FROM timetable)
UNION ALL SELECT *, 'removed' FROM (FROM timetable EXCEPT FROM new_edition)
UNION ALL SELECT *, 'kept' FROM (FROM timetable INTERSECT FROM new_edition)
