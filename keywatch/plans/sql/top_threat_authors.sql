-- Per source, the ten authors with the most stored posts hitting any entry.
with lex as (select distinct category, pattern, severity from threat_terms),
flagged as (
  select p.id, p.source, p.author,
    exists (select 1 from lex l where p.content <> '' and contains(lower(p.content), lower(l.pattern))) as threat
  from post_store p
),
per_author as (
  select source, author, count(*) filter (where threat) as threat_posts, count(*) as total_posts
  from flagged group by source, author
)
select * from (
  select source, author, threat_posts, total_posts,
    cast(row_number() over (partition by source order by threat_posts desc, author asc nulls last) as integer) as rank
  from per_author where threat_posts > 0
) where rank <= 10
