-- Every stored post with each lexicon entry it contains, or one benign row.
with lex as (select distinct category, pattern, severity from threat_terms),
enriched as (
  select p.id, p.source, p.content, p.created_at_utc,
    l.category, l.pattern as keyword, l.severity
  from post_store p
  left join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
)
select * from enriched
