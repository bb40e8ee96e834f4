-- Newest stored threat row per category since 2026-06-24 00:00 UTC.
select * from (
  select *, cast(row_number() over (
    partition by category order by created_at_utc desc, id, keyword) as integer) as rn
  from hit_store
  where category is not null and created_at_utc >= timestamptz '2026-06-24 00:00:00+00'
) where rn = 1
