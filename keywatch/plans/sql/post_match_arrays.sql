-- Each stored post with the ordered list of entries it hits.
with lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.content, p.created_at_utc,
    l.category, l.pattern as keyword, l.severity
  from post_store p
  left join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select p.id,
  coalesce(
    (select list({'category': e.category, 'keyword': e.keyword, 'severity': e.severity}
                 order by e.category, e.keyword, e.severity nulls first)
     from enriched e where e.id = p.id and e.category is not null),
    []::struct(category varchar, keyword varchar, severity varchar)[]) as matches
from post_store p
