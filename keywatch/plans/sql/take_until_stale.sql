-- Per collection run, valid items listed before the first stale one.
with pages as (
  select crawl_id, page, from_json(body, '["json"]') as arr from listing_pages where source = 'articlehub'
),
items as (
  select crawl_id, page, cast(i - 1 as integer) as pos, arr[i] as item
  from pages, unnest(range(1, len(arr) + 1)) as t(i)
),
parsed as (
  select crawl_id, page, pos,
    item->>'type_of' as type_of, item->>'id' as id, item->>'url' as url, item->>'title' as title,
    item->>'description' as description, item->>'published_at' as published_at,
    from_json(item->'tag_list', '["varchar"]') as tag_list, item->'user'->>'name' as author
  from items
),
forum as (
  select crawl_id, page, cast(i - 1 as integer) as pos,
    (arr[i]->'data'->>'id') as id,
    (arr[i]->'data'->>'selftext') as selftext,
    try_cast(arr[i]->'data'->>'created_utc' as double) as created_utc
  from (
    select crawl_id, page, from_json(body->'data'->'children', '["json"]') as arr
    from listing_pages where source = 'threadboard'
  ), unnest(range(1, coalesce(len(arr), 0) + 1)) as t(i)
),
valid as (
  select 'articlehub' as source, crawl_id, page, pos, id,
    cast(timezone('UTC', case when regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then try_cast(published_at as timestamptz) end) as date) as day
  from parsed
  where type_of = 'article' and url is not null and url <> '' and published_at is not null and published_at <> ''
  union all
  select 'threadboard', crawl_id, page, pos, id,
    cast(make_timestamp(cast(round(created_utc * 1000000) as bigint)) as date)
  from forum
  where selftext is not null and selftext <> '' and created_utc is not null and created_utc <> 0
),
first_stale as (
  select crawl_id, min(page * 1000000 + pos) as first_key from valid
  where day < date '2026-06-26' group by crawl_id
)
select v.source, v.crawl_id, v.page, v.pos, v.id
from valid v left join first_stale f on v.crawl_id = f.crawl_id
where f.first_key is null or v.page * 1000000 + v.pos < f.first_key
