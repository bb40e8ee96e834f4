-- Ids whose stored hits differ from those of the current posts and lexicon.
with fresh as (
  select distinct p.id, t.category, t.pattern as keyword, t.severity
  from post_store p join threat_terms t on p.content <> '' and contains(lower(p.content), lower(t.pattern))
),
stored as (
  select distinct id, category, keyword, severity from hit_store where category is not null
),
missing as (select id, count(*) as n from (select * from fresh except select * from stored) group by id),
extra as (select id, count(*) as n from (select * from stored except select * from fresh) group by id),
ids as (select id from post_store union select id from hit_store),
problems as (
  select id,
    case when id not in (select id from post_store) then 'orphaned'
         when id not in (select id from hit_store) then 'never_enriched'
         when coalesce(m.n, 0) + coalesce(e.n, 0) > 0 then 'outdated' end as problem,
    coalesce(m.n, 0) as missing_hits, coalesce(e.n, 0) as extra_hits
  from ids left join missing m using (id) left join extra e using (id)
)
select * from problems where problem is not null
