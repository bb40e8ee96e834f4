-- Chunk files holding rows left by truncation.
select chunk_file,
  count(*) filter (where id is null and source is null and author is null and article_url is null and title is null
                   and short_description is null and created_at_utc is null and tags is null and content is null) as corrupt_rows,
  count(*) as total_rows
from web_posts_raw
group by chunk_file
having corrupt_rows > 0
