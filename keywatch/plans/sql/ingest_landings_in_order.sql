-- Per UTC landing day: records landed, distinct complete ids loaded, and how
-- many of those ids were new to the table the earlier days left.
with landed as (
  select *, cast(timezone('UTC', landed_at) as date) as landing_date from web_posts_raw
),
loaded as (
  select distinct landing_date, id from landed where id is not null and content is not null
),
first_day as (
  select id, min(landing_date) as first_date from loaded group by id
),
per_day as (
  select l.landing_date,
    count(*) as rows_loaded,
    count(*) filter (where l.landing_date = f.first_date and l.id not in (select id from post_store)) as new_ids
  from loaded l join first_day f on l.id = f.id
  group by l.landing_date
)
select d.landing_date, d.rows_landed,
  coalesce(p.rows_loaded, 0) as rows_loaded,
  coalesce(p.new_ids, 0) as new_ids,
  coalesce(p.rows_loaded, 0) - coalesce(p.new_ids, 0) as replaced_ids
from (select landing_date, count(*) as rows_landed from landed group by landing_date) d
left join per_day p on d.landing_date = p.landing_date
