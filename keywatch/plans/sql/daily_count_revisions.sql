-- Threat counts of the whole posts table after each landing day, where they changed.
with typed as (
  select * replace (
    case when regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then try_cast(created_at_utc as timestamptz) end as created_at_utc),
    cast(landed_at as date) as day
  from web_posts_raw where id is not null and content is not null
),
versions as (
  select day, id, source, created_at_utc, content from typed qualify row_number() over (
    partition by id, day order by landed_at desc, created_at_utc desc nulls last, content desc, source desc nulls last) = 1
  union all
  select date '0001-01-01', id, source, created_at_utc, content from post_store
),
days as (select distinct cast(landed_at as date) as day from web_posts_raw union select date '0001-01-01'),
lex as (select distinct category, pattern, severity from threat_terms),
hits as (
  select v.id, v.day, cast(timezone('UTC', v.created_at_utc) as date) as event_date, v.source, l.category
  from versions v join lex l on v.content <> '' and contains(lower(v.content), lower(l.pattern))
),
current as (select d.day, v.id, max(v.day) as version from days d join versions v on v.day <= d.day group by all),
counts as (
  select c.day, h.event_date, h.source, h.category, count(*) as n
  from current c join hits h on h.id = c.id and h.day = c.version group by all
),
groups as (select distinct event_date, source, category from counts),
series as (
  select d.day, g.*, coalesce(c.n, 0) as new_count
  from days d cross join groups g left join counts c on c.day = d.day
    and c.event_date is not distinct from g.event_date and c.source is not distinct from g.source and c.category = g.category
)
select day as landing_date, event_date, source, category, old_count, new_count from (
  select *, lag(new_count) over (partition by event_date, source, category order by day) as old_count from series)
where old_count <> new_count
