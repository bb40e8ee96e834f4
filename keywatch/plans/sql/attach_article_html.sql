-- Listed article-API items with a url matched to their fetched page.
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
)
select p.crawl_id, p.page, p.pos, p.url, h.fetched_at
from parsed p join article_html h on p.url = h.url
where p.url is not null and p.url <> ''
