-- Stored enrichment merged row by row on (id, category, keyword), null-safe.
with lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.content, p.created_at_utc,
    l.category, l.pattern as keyword, l.severity
  from post_store p
  left join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select h.* from hit_store h
where not exists (
  select 1 from enriched e
  where e.id = h.id and e.category is not distinct from h.category and e.keyword is not distinct from h.keyword)
union all
select * from enriched
