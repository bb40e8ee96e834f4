-- Windows of a day in which at least three timely landed posts hit a category.
with typed as (
  select id, content, landed_at,
    case when regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then timezone('UTC', try_cast(created_at_utc as timestamptz)) end as created
  from (select * replace (timezone('UTC', landed_at::timestamptz) as landed_at) from web_posts_raw)
  where id is not null and content is not null
),
hits as (
  select distinct t.id, t.created, l.category
  from typed t join threat_terms l on t.content <> '' and contains(lower(t.content), lower(l.pattern))
  where t.landed_at - t.created between interval 0 hours and interval 48 hours
),
windows as (
  select id, category, time_bucket(interval 6 hours, created) - interval 6 hours * back.n as window_start
  from hits cross join range(4) back(n)
)
select category, timezone('UTC', window_start) as window_start,
  timezone('UTC', window_start + interval 24 hours) as window_end, count(distinct id) as posts
from windows group by category, window_start having count(distinct id) >= 3
