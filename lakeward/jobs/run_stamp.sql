-- Each run's compact UTC start stamp against the stored one.
SELECT run_id, strftime(started_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') AS computed,
       coalesce(strftime(started_at AT TIME ZONE 'UTC', '%Y%m%dT%H%M%SZ') = stamp, false) AS matches
FROM ingest_runs
