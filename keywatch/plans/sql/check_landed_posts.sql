-- Landed records per source, and how many fail each rule of the posts schema.
with failed as (
  select source,
    coalesce(not (starts_with(id, source || '__') and length(id) > length(source) + 2), true) as id_format,
    coalesce(id = source || '__0', false) as item_id,
    coalesce(not regexp_matches(article_url, '^https?://'), true) as full_link,
    coalesce(not regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
      or try_cast(created_at_utc as timestamptz) is null, true) as created_time,
    coalesce(length(content) <= 50, true) as min_length
  from web_posts_raw
),
long as (
  unpivot failed on id_format, item_id, full_link, created_time, min_length into name rule value fails
)
select source, rule, count(*) as total_records, count(*) filter (fails) as failed_records
from long group by source, rule
