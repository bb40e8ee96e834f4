-- The lexicon table of the document named with_empty_category.
with docs as (
  select doc_id, name, body from lexicon_docs
  where json_valid(body) and json_type(body) = 'OBJECT'
),
cats as (
  select doc_id, name, unnest(json_keys(body)) as category, body from docs
),
lists as (
  select doc_id, name, category,
    from_json(json_extract(body, '$."' || category || '"'), '["json"]') as arr
  from cats
),
entries as (
  select doc_id, name, category, cast(i - 1 as integer) as pos,
    arr[i]->>'pattern' as pattern, arr[i]->>'severity' as severity
  from lists, unnest(range(1, coalesce(len(arr), 0) + 1)) as t(i)
)
select category, pattern, severity from entries
where name = 'with_empty_category' and pattern is not null and pattern <> ''
