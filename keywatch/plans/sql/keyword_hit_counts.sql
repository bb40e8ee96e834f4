-- Posts hit per distinct lexicon entry, zero included.
with lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.content, p.created_at_utc,
    l.category, l.pattern as keyword, l.severity
  from post_store p
  left join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select l.category, l.pattern as keyword, l.severity,
  (select count(*) from enriched e
    where e.category = l.category and e.keyword = l.pattern and e.severity is not distinct from l.severity) as posts_hit
from lex l
