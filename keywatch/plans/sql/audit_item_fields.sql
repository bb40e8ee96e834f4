-- Absent and empty counts per source and checked listing field.
with article_items as (
  select unnest(from_json(body, '["json"]')) as item from listing_pages where source = 'articlehub'
),
forum_items as (
  select unnest(from_json(body->'data'->'children', '["json"]'))->'data' as item
  from listing_pages where source = 'threadboard'
),
checks as (
  select 'articlehub' as source, f.field, i.item from article_items i,
    (select unnest(['type_of', 'id', 'url', 'title', 'description', 'published_at', 'tag_list', 'user']) as field) f
  union all
  select 'threadboard', f.field, i.item from forum_items i,
    (select unnest(['id', 'author', 'title', 'permalink', 'selftext', 'created_utc']) as field) f
),
typed as (
  select source, field, json_type(item, '$."' || field || '"') as t, item->>field as v, item->field as j from checks
)
select source, field,
  count(*) filter (where t is null) as absent_count,
  count(*) filter (where t = 'NULL'
                     or (t = 'VARCHAR' and v = '')
                     or (t in ('BIGINT', 'UBIGINT', 'DOUBLE') and try_cast(v as double) = 0)
                     or (t = 'ARRAY' and json_array_length(j) = 0)
                     or (t = 'OBJECT' and len(json_keys(j)) = 0)) as empty_count
from typed
group by source, field
