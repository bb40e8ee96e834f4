-- Stored enrichment rows created at or after 2026-06-24 00:00 UTC.
select * from hit_store where created_at_utc >= timestamptz '2026-06-24 00:00:00+00'
