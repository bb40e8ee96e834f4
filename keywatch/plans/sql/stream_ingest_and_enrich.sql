-- Enrichment table after streaming ingest and enrichment of changed posts:
-- ids loaded from the landed records carry the enrichment of their loaded
-- row; every other id keeps its stored rows.
with typed as (
  select * replace (
    case when regexp_full_match(created_at_utc, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
         then try_cast(created_at_utc as timestamptz) end as created_at_utc)
  from web_posts_raw where id is not null and content is not null
),
batch as (
  select id, source, content, created_at_utc
  from (select *, row_number() over (
          partition by id order by landed_at desc, created_at_utc desc nulls last, content desc,
            -- remaining ties: the greatest remaining columns, nulls last
            source desc nulls last, author desc nulls last, article_url desc nulls last,
            title desc nulls last, short_description desc nulls last, tags desc nulls last) as rn
        from typed) where rn = 1
),
lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select b.id, b.source, b.content, b.created_at_utc, l.category, l.pattern as keyword, l.severity
  from batch b left join lex l on b.content <> '' and contains(lower(b.content), lower(l.pattern))
)
select * from hit_store where id not in (select id from batch)
union all
select * from enriched
