-- Daily hit counts from fresh enrichment of the stored posts.
with lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.content, p.created_at_utc,
    l.category, l.pattern as keyword, l.severity
  from post_store p
  left join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select cast(timezone('UTC', created_at_utc) as date) as event_date, source, category, count(*) as threat_count
from enriched where category is not null
group by all
order by event_date nulls first, source nulls first, category nulls first
