-- Share of distinct posts with a threat among all distinct posts per day and source.
select event_date, source, threat_count, total_events,
  ((2000 * threat_count + total_events) // (2 * total_events)) / 1000.0 as threat_ratio
from (
  select cast(timezone('UTC', created_at_utc) as date) as event_date, source,
    count(distinct id) filter (where category is not null) as threat_count,
    count(distinct id) as total_events
  from hit_store group by all
)
order by event_date nulls first, source nulls first
