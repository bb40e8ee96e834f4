-- Hits that only one of two successive landed versions of a post has.
with typed as (
  select * replace (
    case when regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then try_cast(created_at_utc as timestamptz) end as created_at_utc)
  from web_posts_raw where id is not null and content is not null
),
versions as (
  select id, landed_at, content, lag(landed_at) over (partition by id order by landed_at) as before
  from (select * from typed qualify row_number() over (
    partition by id, landed_at order by created_at_utc desc nulls last, content desc) = 1)
),
hits as (
  select distinct v.id, v.landed_at, l.category, l.pattern as keyword
  from versions v join threat_terms l on v.content <> '' and contains(lower(v.content), lower(l.pattern))
)
select v.id, h.category, h.keyword, v.landed_at as changed_at, 'added' as change
from versions v join hits h on h.id = v.id and h.landed_at = v.landed_at
where v.before is not null and not exists (
  from hits o where o.id = v.id and o.landed_at = v.before and o.category = h.category and o.keyword = h.keyword)
union all
select v.id, h.category, h.keyword, v.landed_at, 'removed'
from versions v join hits h on h.id = v.id and h.landed_at = v.before
where not exists (
  from hits o where o.id = v.id and o.landed_at = v.landed_at and o.category = h.category and o.keyword = h.keyword)
