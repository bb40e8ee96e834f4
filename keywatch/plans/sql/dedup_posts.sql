-- One whole landed record per id, the most recently landed.
select * exclude (rn) from (
  select *, row_number() over (
    partition by id order by landed_at desc, created_at_utc desc nulls last, content desc nulls last,
    -- remaining ties: the greatest remaining columns, nulls last
    source desc nulls last, author desc nulls last, article_url desc nulls last, title desc nulls last,
    short_description desc nulls last, tags desc nulls last, chunk_file desc nulls last) as rn
  from web_posts_raw where id is not null
) where rn = 1
