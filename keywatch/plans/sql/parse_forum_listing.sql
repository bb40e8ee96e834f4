-- Forum listing pages of every feed exploded to one row per listed post.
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
select * from parsed
