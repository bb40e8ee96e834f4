-- Every landed record, flagged when left by a truncated chunk file.
select *,
  (id is null and source is null and author is null and article_url is null and title is null
   and short_description is null and created_at_utc is null and tags is null and content is null) as corrupt
from web_posts_raw
