-- Days far above the mean of the 28 calendar days before, days without a hit included.
with lex as (select distinct category, pattern, severity from threat_terms),
counts as (
  select cast(timezone('UTC', p.created_at_utc) as date) as event_date, p.source, l.category, count(*) as threat_count
  from post_store p join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
  where p.created_at_utc is not null group by all
),
days as (
  select c.event_date, c.source, c.category, c.threat_count, coalesce(b.threat_count, 0) as earlier
  from counts c cross join range(1, 29) back(n)
  left join counts b on b.source = c.source and b.category = c.category and b.event_date = c.event_date - back.n::int
),
baselines as (
  select event_date, source, category, threat_count, avg(earlier) as baseline_mean, stddev_pop(earlier) as spread
  from days group by all
),
scored as (
  select * exclude (spread), (threat_count - baseline_mean) / greatest(spread, 1) as score from baselines
)
select * from scored
where score > 3 and event_date >= (select min(event_date) + 28 from counts)
