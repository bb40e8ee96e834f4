-- Newest recent hit per category from fresh enrichment of the stored posts.
with lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.content, p.created_at_utc,
    l.category, l.pattern as keyword, l.severity
  from post_store p
  left join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select * from (
  select *, cast(row_number() over (
    partition by category order by created_at_utc desc, id, keyword) as integer) as rn
  from enriched
  where category is not null and created_at_utc >= timestamptz '2026-06-24 00:00:00+00'
) where rn = 1
