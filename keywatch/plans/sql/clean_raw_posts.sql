-- Landed records cleaned to one typed post per id.
with typed as (
  select * replace (
    case when regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then try_cast(created_at_utc as timestamptz) end as created_at_utc)
  from web_posts_raw where id is not null and content is not null
)
select id, source, author, article_url, title, short_description, created_at_utc, tags, content from (
  select *, row_number() over (
    partition by id order by landed_at desc, created_at_utc desc nulls last, content desc,
            -- remaining ties: the greatest remaining columns, nulls last
            source desc nulls last, author desc nulls last, article_url desc nulls last,
            title desc nulls last, short_description desc nulls last, tags desc nulls last) as rn
  from typed
) where rn = 1
