-- Every timetable row with its clock in seconds, null if malformed, and its stop group.
SELECT *, split_part(stop_id, '/', 1) AS stop_group, if(line >= 100, 'bus', 'tram') AS transport,
       if(regexp_full_match(stop_time, '\d\d:[0-5]\d:[0-5]\d'),
          try_cast(stop_time[1:2] AS bigint) * 3600 + try_cast(stop_time[4:5] AS bigint) * 60
          + try_cast(stop_time[7:8] AS bigint), NULL) AS clock
FROM timetable
