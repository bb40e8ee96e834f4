-- Daily hit rows per category with the sum over the trailing seven days.
with lex as (select distinct category, pattern, severity from threat_terms),
hits as (
  select p.created_at_utc, l.category
  from post_store p join lex l on p.content <> '' and contains(lower(p.content), lower(l.pattern))
  where p.created_at_utc is not null
),
daily as (
  select cast(timezone('UTC', created_at_utc) as date) as event_date, category, count(*) as threat_count
  from hits group by all
)
select event_date, category, threat_count,
  sum(threat_count) over (partition by category order by event_date
                          range between interval 6 days preceding and current row) as threat_count_7d
from daily
order by category, event_date
