-- Daily hit counts after loading the landed records into the posts table.
with typed as (
  select * replace (
    case when regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then try_cast(created_at_utc as timestamptz) end as created_at_utc)
  from web_posts_raw where id is not null and content is not null
),
batch as (
  select id, source, author, article_url, title, short_description, created_at_utc, tags, content,
    cast(timezone('UTC', created_at_utc) as date) as event_date
  from (select *, row_number() over (
          partition by id order by landed_at desc, created_at_utc desc nulls last, content desc,
            -- remaining ties: the greatest remaining columns, nulls last
            source desc nulls last, author desc nulls last, article_url desc nulls last,
            title desc nulls last, short_description desc nulls last, tags desc nulls last) as rn
        from typed) where rn = 1
),
posts as (
  select * from post_store where id not in (select id from batch)
  union all
  select * from batch
),
lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.created_at_utc, l.category
  from posts p join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select cast(timezone('UTC', created_at_utc) as date) as event_date, source, category, count(*) as threat_count
from enriched
group by all
order by event_date nulls first, source nulls first, category nulls first
