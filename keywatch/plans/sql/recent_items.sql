-- Landed records created on or after 2026-06-26 (UTC dates).
select * from web_posts_raw
where regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
  and cast(timezone('UTC', try_cast(created_at_utc as timestamptz)) as date) >= date '2026-06-26'
