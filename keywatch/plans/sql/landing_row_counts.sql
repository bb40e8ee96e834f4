-- Landed, complete and distinct records per UTC landing day.
select cast(timezone('UTC', landed_at) as date) as landing_date,
  count(*) as rows_landed,
  count(*) filter (where id is not null and content is not null) as rows_complete,
  count(distinct id) filter (where id is not null and content is not null) as distinct_ids
from web_posts_raw
group by 1
