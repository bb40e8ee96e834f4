-- Cleaned landed posts that are new or differ from their stored row.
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
)
select b.*, case when p.id is null then 'insert' else 'update' end as change
from batch b left join post_store p on b.id = p.id
where p.id is null
   or b.source is distinct from p.source or b.author is distinct from p.author
   or b.article_url is distinct from p.article_url or b.title is distinct from p.title
   or b.short_description is distinct from p.short_description
   or b.created_at_utc is distinct from p.created_at_utc or b.tags is distinct from p.tags
   or b.content is distinct from p.content or b.event_date is distinct from p.event_date
