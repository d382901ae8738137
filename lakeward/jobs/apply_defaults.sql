-- Candidate rows with the omitted timestamps defaulted to 2026-07-03 00:00 UTC.
SELECT candidate_id, metadata_json, TIMESTAMPTZ '2026-07-03 00:00:00+00' AS ingested_at,
       TIMESTAMPTZ '2026-07-03 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-07-03 00:00:00+00' AS updated_at
FROM candidate_files
