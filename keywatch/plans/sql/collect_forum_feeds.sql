-- Raw post records of recent forum text posts.
with pages as (
  select crawl_id, feed, page, from_json(body->'data'->'children', '["json"]') as arr
  from listing_pages where source = 'threadboard'
),
items as (
  select crawl_id, feed, page, cast(i - 1 as integer) as pos, arr[i]->'data' as item
  from pages, unnest(range(1, coalesce(len(arr), 0) + 1)) as t(i)
),
parsed as (
  select crawl_id, feed, page, pos,
    item->>'id' as id, item->>'author' as author, item->>'title' as title,
    item->>'permalink' as permalink, item->>'selftext' as selftext,
    cast(item->>'created_utc' as double) as created_utc
  from items
)
select 'threadboard__' || coalesce(id, '0') as id, 'threadboard' as source,
  nullif(author, '') as author, permalink as article_url, title,
  cast(null as varchar) as short_description,
  timezone('UTC', make_timestamp(cast(round(created_utc * 1000000) as bigint))) as created_at_utc,
  [feed] as tags, selftext as content
from parsed
where selftext is not null and selftext <> '' and created_utc is not null and created_utc <> 0
  and cast(make_timestamp(cast(round(created_utc * 1000000) as bigint)) as date) >= date '2026-06-26'
