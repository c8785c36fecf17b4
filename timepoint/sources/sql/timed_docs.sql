-- Every stored delay with the instant that its text names.
SELECT *,
       if(regexp_full_match(ts_text,
          '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
          try_cast(regexp_replace(ts_text, '\.\d+', '') AS timestamptz) AT TIME ZONE 'UTC',
             NULL) AS observed_at,
       hour(observed_at)::int AS hour_of_day,
       observed_at::date AS obs_date
FROM delay_docs
